"""Aggregates by time window, dimension and item, shared by all windowed reports.

Events are exploded into one narrow row (a facet) per dimension, so any number of breakdowns share a single
shuffle with partial aggregation. The aggregates are additive: results from several tables or micro-batches
can be unioned and re-aggregated, which lets batch and streaming jobs use the same report functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tradewind.functions.amounts import sum_or_zero
from tradewind.functions.text import NONE, apply_mapping, fill_unknown
from tradewind.functions.times import window_start

AGGREGATE_KEY = ["window_start", "dimension", "item"]

# Passed through from events to facets when present. Aggregation keeps its latest value.
ARRIVAL_TIME_COLUMN = "received_at"


def explode_facets(
    events: DataFrame,
    time: str,
    size: timedelta,
    dimensions: Mapping[str, str],
    **extra_measures: Column,
) -> DataFrame:
    """Return one row per event and dimension, with ``events`` = 1 and any ``extra_measures``.

    ``dimensions`` maps each dimension to the column that holds its items. Nulls become ``unknown``.
    """
    facets = [
        struct(lit(dimension).alias("dimension"), fill_unknown(column).alias("item"))
        for dimension, column in dimensions.items()
    ]
    measures = [
        value.alias(name)
        for name, value in {"events": lit(1), **extra_measures}.items()
    ]
    windowed = events.withColumn("window_start", window_start(time, size))
    return windowed.select(
        "window_start",
        inline(array(*facets)),
        *measures,
        *{ARRIVAL_TIME_COLUMN} & {*events.columns},
    )


def aggregate_facets(df: DataFrame) -> DataFrame:
    """Aggregate facets or partial aggregates into one row per window, dimension and item."""
    measures = [name for name in df.columns if name not in AGGREGATE_KEY]
    return df.groupBy(*AGGREGATE_KEY).agg(
        *(
            (F.max if name == ARRIVAL_TIME_COLUMN else F.sum)(name).alias(name)
            for name in measures
        )
    )


def rank_top_items(
    aggregates: DataFrame, score: Column, limits: Mapping[str, int]
) -> DataFrame:
    """Return the top items per window, with their ``rank_no``, for each dimension in ``limits``."""
    rank_no = row_number().over(
        Window.partitionBy("window_start", "dimension").orderBy(score.desc(), "item")
    )
    # The constant bound lets Spark drop all but the top items before the shuffle.
    within_limit = (col("rank_no") <= max(limits.values())) & (
        col("rank_no") <= apply_mapping(col("dimension"), limits)
    )
    return (
        aggregates.filter(col("dimension").isin(*limits))
        .withColumn("rank_no", rank_no)
        .filter(within_limit)
    )


def truncate_to_top_items(
    aggregates: DataFrame, score: Column, limits: Mapping[str, int]
) -> DataFrame:
    """Keep only the top items for the dimensions in ``limits``, leaving other dimensions unchanged."""
    other_dimensions = aggregates.filter(~col("dimension").isin(*limits))
    return other_dimensions.unionByName(
        rank_top_items(aggregates, score, limits).drop("rank_no")
    )


def total(dimension: str, measure: str = "events", item: str | None = None) -> Column:
    """Aggregate function: sum a measure over a dimension or one of its items, or return 0 if no rows match."""
    value = col(measure) if item is None else when(col("item") == item, col(measure))
    return sum_or_zero(_when_dimension(dimension, value))


def top_item_by(measure: str = "events") -> Column:
    """Aggregate function: return the item with the highest measure, breaking ties by the smallest item."""
    return F.min(_descending_sort_key(measure))["item"]


def top_item_in_dimension(dimension: str, measure: str = "events") -> Column:
    """Aggregate function: return a dimension's top item, or ``none`` if it has no items."""
    return coalesce(
        F.min(_when_dimension(dimension, _descending_sort_key(measure)))["item"],
        lit(NONE),
    )


def format_ranked_items(
    dimension: str, measure: str = "events", unit: str = ""
) -> Column:
    """Aggregate function: format a dimension's items as ``item=number``, highest first, or ``none`` if empty."""
    entries = transform(
        sort_array(
            collect_list(_when_dimension(dimension, _descending_sort_key(measure)))
        ),
        lambda entry: concat(
            entry["item"], lit("="), (-entry["negated"]).cast("string"), lit(unit)
        ),
    )
    return coalesce(nullif(array_join(entries, "  "), lit("")), lit(NONE))


def _descending_sort_key(measure: str) -> Column:
    return struct((-col(measure)).alias("negated"), "item")


def _when_dimension(dimension: str, value: Column) -> Column:
    return when(col("dimension") == dimension, value)
