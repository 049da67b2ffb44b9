"""Reports on reserved stock and warehouse load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, explode, when

from tradewind.functions.amounts import zero_if_null, safe_divide, sum_or_zero
from tradewind.functions.times import window_start
from tradewind.operators.dedup import deduplicate_events
from tradewind.operators.joins import skew_join, union_all
from tradewind.plans.shop.orders import get_order_placements
from tradewind.session import materialize
from tradewind.sources.tables import read_table

_STOCK_KEY = ["warehouse_id", "product_id"]


def reserved_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units reserved, units released and the running balance by warehouse, product and day.

    An order reserves the quantity in its placement event. Its first delivery or cancellation at or after
    that time releases the original reservation, regardless of the values in the later event.
    """
    events = read_table(spark, data_dir, "order_events")
    placements = get_order_placements(events, *_STOCK_KEY, "quantity").drop("event_id")
    reservations = materialize(
        placements.filter(col("quantity") > 0).dropna(subset=_STOCK_KEY)
    )
    release_events = events.filter(col("status").isin("delivered", "cancelled"))
    releases = (
        skew_join(
            release_events.select("order_id", col("event_ts").alias("ended_at")),
            reservations,
            ["order_id"],
        )
        .filter(col("ended_at") >= col("event_ts"))
        .groupBy("order_id", *_STOCK_KEY, "quantity")
        .agg(F.min("ended_at").alias("event_ts"))
    )
    movements = union_all(
        [
            reservations.withColumnRenamed("quantity", "reserved"),
            releases.withColumnRenamed("quantity", "released"),
        ]
    )
    daily_totals = movements.groupBy(
        *_STOCK_KEY, col("event_ts").cast("date").alias("event_day")
    ).agg(
        sum_or_zero("reserved").alias("units_reserved"),
        sum_or_zero("released").alias("units_released"),
    )
    # Skew is not a concern for this window: after aggregation, even a hot key has only one row per day.
    cumulative_window = Window.partitionBy(*_STOCK_KEY).orderBy("event_day")
    return daily_totals.withColumn(
        "units_open",
        F.sum(col("units_reserved") - col("units_released")).over(cumulative_window),
    )


def warehouse_load_balance(
    spark: SparkSession, data_dir: str, tolerance: int = 2
) -> DataFrame:
    """Compare each warehouse's hourly event count with that hour's mean across all warehouses.

    A warehouse is overloaded above ``mean * tolerance`` and underused below ``mean / tolerance``.
    Idle warehouses appear in every hour in which any warehouse had an event.
    """
    warehouse_events = read_table(spark, data_dir, "order_events").filter(
        col("warehouse_id").isNotNull()
    )
    events = deduplicate_events(
        warehouse_events,
        "warehouse_id",
        window_start("event_ts", timedelta(hours=1)).alias("hour_start"),
    )
    hourly_counts = materialize(
        events.groupBy("hour_start", "warehouse_id").agg(
            count("*").alias("event_count")
        )
    )

    event_count = zero_if_null("event_count")
    hourly_total = col("hour_events")
    scaled_count = (
        event_count * hourly_counts.agg(count_distinct("warehouse_id")).scalar()
    )
    load_state = (
        when(scaled_count > hourly_total * tolerance, "overloaded")
        .when(scaled_count * tolerance < hourly_total, "underused")
        .otherwise("normal")
    )
    return (
        _build_warehouse_hour_grid(hourly_counts)
        .join(hourly_counts, ["hour_start", "warehouse_id"], "left")
        .select(
            "hour_start",
            "warehouse_id",
            event_count.alias("event_count"),
            safe_divide(scaled_count, hourly_total).alias("load_ratio"),
            load_state.alias("load_state"),
        )
    )


def _build_warehouse_hour_grid(hourly_counts: DataFrame) -> DataFrame:
    """Return one row per warehouse and active hour. Only the active-day list, bounded by the date range, is broadcast."""
    day = col("hour_start").cast("date")
    hourly_totals = hourly_counts.groupBy("hour_start", day.alias("day")).agg(
        F.sum("event_count").alias("hour_events")
    )
    warehouses = (
        hourly_counts.select("warehouse_id")
        .distinct()
        .withColumn("days", hourly_counts.agg(collect_set(day)).scalar())
    )
    return warehouses.select("warehouse_id", explode("days").alias("day")).join(
        hourly_totals, "day"
    )
