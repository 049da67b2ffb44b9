"""Deduplicate rows by key. These operators use aggregations, so hot keys are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` per key. Null keys form a group; nulls sort first."""
    return _select_row_per_key(max_by, df, key_cols, order_cols)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest ``order_cols`` per key. Null keys form a group; nulls sort first."""
    return _select_row_per_key(min_by, df, key_cols, order_cols)


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``event_id`` and ``columns`` once per event. Assumes redelivered events are exact duplicates."""
    return events.select("event_id", *columns).distinct()


def _select_row_per_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_fn(struct(*value_cols), struct(*order_cols)).alias("chosen")
    )
    return deduplicated.select(*key_cols, "chosen.*").select(*df.columns)
