"""Text expressions. Text is never trimmed, case-folded or normalized."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, when

UNKNOWN = "unknown"
NONE = "none"


def fill_unknown(value: Column | str) -> Column:
    return coalesce(value, lit(UNKNOWN))


def apply_mapping(
    value: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Build a CASE WHEN expression that looks up ``value`` in a small mapping to literals or columns."""
    case_expr = reduce(
        lambda acc, entry: acc.when(value == entry[0], entry[1]),
        mapping.items(),
        when(lit(False), default),
    )
    return case_expr.otherwise(default)


def first_null_column(column_names: Iterable[str]) -> Column:
    """Return the name of the first null column, or null if all are non-null."""
    return coalesce(*(when(col(name).isNull(), name) for name in column_names))


def decode_payload_text(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD. Return ``empty`` for a null or empty payload."""
    return when(length(payload) > 0, make_valid_utf8(payload.cast("string"))).otherwise(
        "empty"
    )
