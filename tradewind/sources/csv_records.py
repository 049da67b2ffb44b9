"""Strict parsing of landed CSV lines, one record per line.

Spark's CSV reader accepts stray quotes, padded numbers, scientific notation and loosely formatted dates.
Loads must reject those, so this module splits and validates lines with built-in expressions.

A record is well-formed if its field count matches the schema and each non-empty field is valid for its type.
A field either contains no double quotes or is fully quoted, with embedded quotes escaped by doubling.
Empty fields are null. Line 1 of each file is the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import DataType, StructType

from tradewind.functions.text import apply_mapping
from tradewind.functions.times import ISO_PATTERN
from tradewind.schemas import BIGINT, DOUBLE, INT, CSV_SCHEMAS, STRING, TIMESTAMP_NTZ

FILE_KEY = ["file_kind", "file_name"]

# Source metadata of a typed record. These columns are tie-breakers and are not propagated past staging.
LINEAGE_COLUMNS = ("record_id", "landed_at", "file_name")

# Regex for the accepted format of each non-string type.
_TYPE_PATTERNS = {
    INT: r"-?\d++",
    BIGINT: r"-?\d++",
    DOUBLE: r"-?\d++(?:\.\d++)?",
    TIMESTAMP_NTZ: ISO_PATTERN,
}

# Values up to this length that match their type's pattern are always in range, so validation can skip the cast.
_MAX_SAFE_LENGTHS = {INT: 9, BIGINT: 18, DOUBLE: 308, TIMESTAMP_NTZ: 0}

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = '[^",]*+'
_ANY_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_DELIMITED_FIELD_PATTERN = (
    rf'\G"?+((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?,'
)


def validate_lines(lines_df: DataFrame, file_kinds: Sequence[str]) -> DataFrame:
    """Filter lines to ``file_kinds``, adding a ``well_formed`` flag and the parsed ``fields`` of well-formed lines.

    A single regex validates the whole line. Casts are needed only to detect out-of-range numbers and
    invalid calendar dates.
    """
    file_kind = col("file_kind")
    matches_pattern = apply_mapping(
        file_kind,
        {
            name: col("line_text").rlike(_line_pattern(CSV_SCHEMAS[name]))
            for name in file_kinds
        },
    )
    # The explode blocks predicate pushdown, which would make downstream filters repeat the split for each field.
    fields = explode(array(when(is_data_row() & matches_pattern, _split_line())))
    in_range = apply_mapping(
        file_kind, {name: _all_in_range(CSV_SCHEMAS[name]) for name in file_kinds}
    )
    split_df = lines_df.filter(file_kind.isin(*file_kinds)).withColumn("fields", fields)
    return split_df.withColumn("well_formed", col("fields").isNotNull() & in_range)


def is_data_row() -> Column:
    return col("line_no") != 1


def is_malformed() -> Column:
    return is_data_row() & ~col("well_formed")


def select_typed_records(validated_df: DataFrame, file_kind: str) -> DataFrame:
    """Return the well-formed lines of ``file_kind`` as typed records with lineage columns."""
    fields = [
        typed_field(index, field.dataType).alias(field.name)
        for index, field in enumerate(CSV_SCHEMAS[file_kind])
    ]
    return validated_df.filter(
        (col("file_kind") == file_kind) & col("well_formed")
    ).select(*fields, *LINEAGE_COLUMNS)


def parse_valid_records(lines_df: DataFrame, file_kind: str) -> DataFrame:
    """Parse the records of ``file_kind``, skipping malformed lines."""
    return select_typed_records(validate_lines(lines_df, [file_kind]), file_kind)


def select_malformed_lines(
    validated_df: DataFrame, file_kinds: Sequence[str]
) -> DataFrame:
    """Return the lines that failed validation, with a ``reason`` column."""
    has_valid_quoting = col("line_text").rlike(
        rf"\A{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+\z"
    )
    malformed_df = validated_df.filter(is_malformed()).withColumn(
        "fields", when(has_valid_quoting, _split_line())
    )
    reason = apply_mapping(
        col("file_kind"),
        {
            file_kind: _malformed_reason(CSV_SCHEMAS[file_kind])
            for file_kind in file_kinds
        },
    )
    return malformed_df.withColumn("reason", reason).drop("fields", "well_formed")


def typed_field(index: int, data_type: DataType) -> Column:
    """Return a field of a validated line cast to ``data_type``, or null if it is empty."""
    return expr(
        f"CASE WHEN get(fields, {index}) != '' THEN {_field_value_sql(index, data_type)} END"
    )


def typed_field_by_name(file_kind: str, name: str) -> Column:
    """Return the named field for well-formed lines of ``file_kind``, or null for other file kinds."""
    field = typed_field(
        CSV_SCHEMAS[file_kind].names.index(name), CSV_SCHEMAS[file_kind][name].dataType
    )
    return when(col("file_kind") == file_kind, field).alias(name)


def _line_pattern(schema: StructType) -> str:
    patterns = [_TYPE_PATTERNS.get(field.dataType) for field in schema]
    return (
        r"\A"
        + ",".join(
            f'(?:{pattern}|"(?:{pattern})?"|)' if pattern else _ANY_FIELD_PATTERN
            for pattern in patterns
        )
        + r"\z"
    )


def _split_line() -> Column:
    line = col("line_text")
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(_DELIMITED_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _field_value_sql(index: int, data_type: DataType) -> str:
    field_sql = f"get(fields, {index})"
    return (
        f"""replace({field_sql}, '""', '"')"""
        if data_type == STRING
        else f"try_cast({field_sql} AS {data_type.simpleString()})"
    )


def _range_check_sql(index: int, data_type: DataType) -> str:
    value_sql = _field_value_sql(index, data_type)
    in_range_sql = (
        f"abs({value_sql}) < double('Infinity')"
        if data_type == DOUBLE
        else f"{value_sql} IS NOT NULL"
    )
    return f"(octet_length(get(fields, {index})) <= {_MAX_SAFE_LENGTHS[data_type]} OR {in_range_sql})"


def _all_in_range(schema: StructType) -> Column:
    range_checks = [
        _range_check_sql(index, field.dataType)
        for index, field in enumerate(schema)
        if field.dataType in _TYPE_PATTERNS
    ]
    return expr(" AND ".join(range_checks))


def _malformed_reason(schema: StructType) -> Column:
    type_error_clauses = [
        rf"WHEN NOT (get(fields, {index}) RLIKE r'\A(?:{pattern})?\z' AND {_range_check_sql(index, field.dataType)})"
        f" THEN '{field.name} is no {field.dataType.simpleString()}'"
        for index, field in enumerate(schema)
        if (pattern := _TYPE_PATTERNS.get(field.dataType))
    ]
    return expr(f"""CASE WHEN line_text IS NULL THEN 'the line is missing'
                 WHEN fields IS NULL THEN 'misplaced or unclosed quotes'
                 WHEN size(fields) != {len(schema)} THEN size(fields) || ' fields instead of {len(schema)}'
                 {" ".join(type_error_clauses)}
            END""")
