"""Windowed analytics and inventory summaries for the dashboards and the warehouse.

Each summary has two functions: one explodes batch or streaming events into facets, and the other
rolls the aggregated facets up to one row per window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tradewind.functions.amounts import divide_half_even, split_money_overflow
from tradewind.functions.text import NONE
from tradewind.functions.times import REPORT_WINDOW, window_start
from tradewind.operators.joins import union_all
from tradewind.operators.tallies import (
    explode_facets,
    top_item_in_dimension,
    aggregate_facets,
    total,
)
from tradewind.schemas import STRING
from tradewind.sources.tables import read_table

REPORTED_STATUSES = ("placed", "delivered", "cancelled")


def order_units() -> Column:
    """Return the quantity of an order event, defaulting to 1 when it is null."""
    return coalesce("quantity", lit(1))


def orders_by_status() -> list[Column]:
    return [
        total("status", item=status).alias(f"orders_{status}")
        for status in REPORTED_STATUSES
    ]


def units_by_status() -> list[Column]:
    return [
        total("status", "units", "placed").alias("units_ordered"),
        total("status", "units", "delivered").alias("units_delivered"),
        total("status", "units", "cancelled").alias("units_cancelled"),
    ]


def build_revenue_facets(
    orders: DataFrame, window_size: timedelta = REPORT_WINDOW
) -> DataFrame:
    exact_amount, overflow_amount = split_money_overflow("order_total")
    return explode_facets(
        orders,
        "event_ts",
        window_size,
        {"status": "status"},
        revenue=exact_amount,
        oversized_revenue=overflow_amount,
    )


def total_revenue() -> Column:
    """Return an aggregate expression for total revenue over aggregated ``build_revenue_facets`` output."""
    return (
        total("status", "revenue").cast("double") + total("status", "oversized_revenue")
    ).alias("total_revenue")


def build_analytics_facets(
    behavior: DataFrame, orders: DataFrame, window_size: timedelta = REPORT_WINDOW
) -> DataFrame:
    behavior_facets = explode_facets(
        behavior,
        "event_ts",
        window_size,
        {"action": "action", "product": "product_id", "category": "category"},
    )
    return union_all([behavior_facets, build_revenue_facets(orders, window_size)])


def analytics_summary(facet_totals: DataFrame) -> DataFrame:
    """Summarize traffic and revenue per window. Revenue includes order events of every status."""
    order_count = total("status")
    overflow_revenue = total("status", "oversized_revenue")
    avg_exact_revenue = divide_half_even(
        total("status", "revenue"), order_count, places=2
    )
    return facet_totals.groupBy("window_start").agg(
        total("action").alias("behavior_events"),
        top_item_in_dimension("action").alias("top_action"),
        top_item_in_dimension("product").alias("top_product"),
        top_item_in_dimension("category").alias("top_category"),
        order_count.alias("order_events"),
        (avg_exact_revenue + overflow_revenue / greatest(order_count, lit(1))).alias(
            "avg_order_value"
        ),
        total_revenue(),
        *orders_by_status(),
    )


def build_inventory_facets(
    orders: DataFrame, window_size: timedelta = REPORT_WINDOW, time: str = "event_ts"
) -> DataFrame:
    dimensions = {
        "status": "status",
        "product": "product_id",
        "category": "category",
        "warehouse": "warehouse_id",
    }
    return explode_facets(orders, time, window_size, dimensions, units=order_units())


def inventory_summary(facet_totals: DataFrame) -> DataFrame:
    """Summarize stock movement per window. Deliveries of earlier orders can push the fulfillment rate above 100%."""
    units_delivered = total("status", "units", "delivered")
    units_ordered = total("status", "units", "placed")
    return facet_totals.groupBy("window_start").agg(
        total("status").alias("order_events"),
        *units_by_status(),
        divide_half_even(units_delivered * 100, units_ordered, places=1).alias(
            "fulfillment_rate"
        ),
        top_item_in_dimension("warehouse").alias("top_warehouse"),
        top_item_in_dimension("product", "units").alias("top_product"),
        top_item_in_dimension("category", "units").alias("top_category"),
        *orders_by_status(),
    )


def fill_silent_windows(
    summary: DataFrame, window_size: timedelta = REPORT_WINDOW
) -> DataFrame:
    """Fill missing windows with zeros and ``none`` in each clock hour that has a summary row.

    Each row generates the windows up to the next row, which avoids joining to a time spine.
    ``window_size`` must divide an hour evenly.
    """
    hour = timedelta(hours=1)
    start = col("window_start")
    hour_window = Window.partitionBy("hour_start").orderBy(start)
    fill_start = when(
        lag(start).over(hour_window).isNull(), col("hour_start")
    ).otherwise(start)
    fill_end = (
        coalesce(lead(start).over(hour_window), col("hour_start") + hour) - window_size
    )
    exploded_df = (
        summary.withColumn("hour_start", window_start("window_start", hour))
        .withColumn("slots", sequence(fill_start, fill_end, lit(window_size)))
        .withColumn("slot", explode("slots"))
    )
    metric_cols = [
        when(col("slot") == start, col(field.name))
        .otherwise(NONE if field.dataType == STRING else 0)
        .alias(field.name)
        for field in summary.drop("window_start").schema
    ]
    return exploded_df.select(col("slot").alias("window_start"), *metric_cols)


def empty_window_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled summary of each hour with traffic, so charts and averages include empty windows."""
    action_facets = explode_facets(
        read_table(spark, data_dir, "behavior_events"),
        "event_ts",
        REPORT_WINDOW,
        {"action": "action"},
    )
    facet_totals = aggregate_facets(
        union_all(
            [
                action_facets,
                build_revenue_facets(read_table(spark, data_dir, "order_events")),
            ]
        )
    )
    summary = facet_totals.groupBy("window_start").agg(
        total("action").alias("behavior_events"),
        total("status").alias("order_events"),
        total_revenue(),
        top_item_in_dimension("action").alias("top_action"),
    )
    return fill_silent_windows(summary)
