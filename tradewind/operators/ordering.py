"""Skew-tolerant row numbers, running sums, lags and medians.

``Window.partitionBy(key)`` processes each group in a single task, or the whole table if there is no key.
That works for ordinary groups. Hot groups are instead range-partitioned by key and sort order into
similarly sized slices. Each slice is windowed independently, with a carry-in value from preceding slices.
Only a slice's first and last groups can cross its boundaries, so there are at most two carry-in values
per shuffle partition, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    max_by,
    median,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tradewind.functions.amounts import zero_if_null
from tradewind.operators.hot_groups import transform_skewed_groups, get_min_hot_rows
from tradewind.operators.joins import skew_join
from tradewind.session import materialize

_SLICE = "_slice"
_GROUP = "_group"
_POSITION = "_place"
_CARRY_IN = "_carried"

Order = Sequence[Column | str]


def with_row_number(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must be unique."""
    # Materialize because the input is read several times: to count, to sample range bounds, and to sort.
    df = materialize(df)
    if df.count() <= get_min_hot_rows(df.sparkSession):
        return df.withColumn(
            name, row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    position_columns = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    sliced = materialize(df.orderBy(*order_by).withColumns(position_columns))
    slice_stats = sliced.groupBy(_SLICE).agg(
        count("*").alias("size"), F.max(_POSITION).alias("last_place")
    )
    # An unpartitioned window is safe here: there is only one row per shuffle partition.
    last_row_number = F.sum("size").over(Window.orderBy(_SLICE))
    offsets = slice_stats.select(
        _SLICE, (last_row_number - col("last_place")).alias(_CARRY_IN)
    )
    return sliced.join(broadcast(offsets), _SLICE).select(
        *df.columns, (col(_POSITION) + col(_CARRY_IN)).alias(name)
    )


def with_running_sum(
    df: DataFrame, key: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per group, including the current row. ``value`` must not be null.

    Duplicate rows are dropped. After deduplication, ``order_by`` must be unique within a group.
    """
    running_window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return transform_skewed_groups(
        df,
        key,
        ordinary=lambda subset: subset.distinct().withColumn(
            name, F.sum(value).over(running_window)
        ),
        hot=lambda subset: _running_sum_in_slices(
            subset.distinct(), key, order_by, value, name
        ),
    )


def with_previous(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row, or null for a group's first row.

    Duplicate rows are dropped. After deduplication, ``order_by`` (ascending) must be unique within a group.
    """
    values = struct(*columns)
    previous_values = lag(values).over(Window.partitionBy(*key).orderBy(*order_by))
    return transform_skewed_groups(
        df,
        key,
        ordinary=lambda subset: subset.distinct().withColumn(
            "previous", previous_values
        ),
        hot=lambda subset: _previous_in_slices(
            subset.distinct(), key, order_by, values
        ),
    )


def exact_median(df: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's ``median``, averaging the two middle values for an even count.

    Spark's built-in ``median`` holds all of a group's values in one task's memory, so hot groups use
    cumulative value counts instead. Keys and values must not be null.
    """
    return transform_skewed_groups(
        df,
        key,
        ordinary=lambda subset: subset.groupBy(*key).agg(
            median(value_column).alias("median")
        ),
        hot=lambda subset: _median_in_slices(subset, key, value_column),
    )


def rank_top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``rank_no`` as the first column. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), *df.columns
    )


def _running_sum_in_slices(
    df: DataFrame, key: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    sliced = _with_carry_in(
        _assign_range_slices(df, key, order_by), F.sum(value), F.sum
    )
    running_window = (
        Window.partitionBy(_SLICE, _GROUP)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.select(
        *df.columns,
        (F.sum(value).over(running_window) + zero_if_null(_CARRY_IN)).alias(name),
    )


def _previous_in_slices(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], values: Column
) -> DataFrame:
    sliced = _with_carry_in(
        _assign_range_slices(df, key, order_by), max_by(values, struct(*order_by)), last
    )
    previous_in_slice = lag(values).over(
        Window.partitionBy(_SLICE, _GROUP).orderBy(*order_by)
    )
    return sliced.select(
        *df.columns, coalesce(previous_in_slice, _CARRY_IN).alias("previous")
    )


def _median_in_slices(
    df: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    value_counts = df.groupBy(*key, value_column).agg(count("*").alias("copies"))
    cumulative_counts = _running_sum_in_slices(
        value_counts, key, [value_column], col("copies"), "last_place"
    )
    group_sizes = cumulative_counts.groupBy(*key).agg(
        F.sum("copies").alias("group_size")
    )
    is_middle_value = col("group_size").between(
        (col("last_place") - col("copies")) * 2, col("last_place") * 2
    )
    return (
        skew_join(cumulative_counts, group_sizes, key)
        .filter(is_middle_value)
        .groupBy(*key)
        .agg(avg(value_column).alias("median"))
    )


def _assign_range_slices(
    df: DataFrame, key: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into slices, materialized because sampled range bounds can change on recomputation."""
    partitioned = df.repartitionByRange(*key, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    return materialize(partitioned.withColumn(_GROUP, struct(*key)))


def _with_carry_in(
    sliced: DataFrame, slice_agg: Column, combine: Callable[[str], Column]
) -> DataFrame:
    """Add the combined aggregate of each group's preceding slices to its rows, or null if there are none."""
    boundary_groups = sliced.groupBy(_SLICE).agg(
        explode(array(F.min(_GROUP), F.max(_GROUP))).alias(_GROUP)
    )
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        sliced.join(broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(slice_agg.alias(_CARRY_IN))
        .withColumn(_CARRY_IN, combine(_CARRY_IN).over(preceding_window))
    )
    return sliced.join(broadcast(carry_in), [_SLICE, _GROUP], "left")
