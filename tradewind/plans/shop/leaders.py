"""Rankings that attribute each time window's totals to its top product or warehouse.

The ``rank_*`` functions take one row per window, so they also work on the data warehouse's fact tables.
The jobs compute those rows from the events and read only the columns that their ranking needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, desc_nulls_last, row_number

from tradewind.functions.amounts import percent, sum_or_zero, sum_money
from tradewind.functions.times import REPORT_WINDOW
from tradewind.operators.joins import union_all
from tradewind.operators.ordering import rank_top_n, with_row_number
from tradewind.operators.tallies import (
    top_item_by,
    explode_facets,
    top_item_in_dimension,
    aggregate_facets,
    total,
)
from tradewind.plans.shop.summaries import (
    build_revenue_facets,
    total_revenue,
    order_units,
)
from tradewind.sources.tables import read_table


def rank_by_revenue(window_stats: DataFrame) -> DataFrame:
    product_totals = window_stats.groupBy("top_product").agg(
        count("*").alias("window_count"), sum_money("total_revenue").alias("revenue")
    )
    return with_row_number(product_totals, [desc("revenue"), "top_product"], "rank_no")


def rank_by_fulfillment(window_stats: DataFrame) -> DataFrame:
    placed_count = sum_or_zero("orders_placed")
    delivered_count = sum_or_zero("orders_delivered")
    warehouse_totals = window_stats.groupBy("top_warehouse").agg(
        placed_count.alias("orders_placed"),
        delivered_count.alias("orders_delivered"),
        percent(delivered_count, placed_count).alias("fulfillment_rate"),
    )
    ranking = with_row_number(
        warehouse_totals,
        [desc_nulls_last("fulfillment_rate"), "top_warehouse"],
        "rank_no",
    )
    return ranking.withColumn("rank_no", col("rank_no").cast("int"))


def rank_by_cancellations(window_stats: DataFrame, limit: int) -> DataFrame:
    product_totals = window_stats.groupBy("top_product").agg(
        sum_or_zero("orders_cancelled").alias("total_cancelled")
    )
    return rank_top_n(product_totals, [desc("total_cancelled"), "top_product"], limit)


def rank_leaders(window_leaders: DataFrame, limit: int) -> DataFrame:
    leader_counts = window_leaders.groupBy("board", "leader").agg(
        count("*").alias("windows_as_top")
    )
    rank_no = row_number().over(
        Window.partitionBy("board").orderBy(desc("windows_as_top"), "leader")
    )
    ranking = leader_counts.select(
        "board", rank_no.alias("rank_no"), "leader", "windows_as_top"
    )
    return ranking.filter(col("rank_no") <= limit)


def revenue_by_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each window's total revenue to its most browsed product, and rank the products."""
    behavior_events = read_table(spark, data_dir, "behavior_events")
    product_facets = explode_facets(
        behavior_events, "event_ts", REPORT_WINDOW, {"product": "product_id"}
    )
    facet_totals = aggregate_facets(
        union_all(
            [
                product_facets,
                build_revenue_facets(read_table(spark, data_dir, "order_events")),
            ]
        )
    )
    window_stats = facet_totals.groupBy("window_start").agg(
        top_item_in_dimension("product").alias("top_product"), total_revenue()
    )
    return rank_by_revenue(window_stats)


def fulfillment_by_top_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by fulfillment rate (delivered / placed) over the windows in which each had the most events."""
    order_events = read_table(spark, data_dir, "order_events")
    status_flags = {
        status: (col("status") == status).cast("int")
        for status in ("placed", "delivered")
    }
    facet_totals = aggregate_facets(
        explode_facets(
            order_events,
            "event_ts",
            REPORT_WINDOW,
            {"warehouse": "warehouse_id"},
            **status_flags,
        )
    )
    window_stats = facet_totals.groupBy("window_start").agg(
        top_item_in_dimension("warehouse").alias("top_warehouse"),
        total("warehouse", "placed").alias("orders_placed"),
        total("warehouse", "delivered").alias("orders_delivered"),
    )
    return rank_by_fulfillment(window_stats)


def top_cancelled_products(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Attribute each window's cancellations to its top product by units, and return the top ``limit`` products."""
    order_events = read_table(spark, data_dir, "order_events")
    measures = {
        "units": order_units(),
        "cancelled": (col("status") == "cancelled").cast("int"),
    }
    facet_totals = aggregate_facets(
        explode_facets(
            order_events,
            "event_ts",
            REPORT_WINDOW,
            {"product": "product_id"},
            **measures,
        )
    )
    window_stats = facet_totals.groupBy("window_start").agg(
        top_item_in_dimension("product", "units").alias("top_product"),
        total("product", "cancelled").alias("orders_cancelled"),
    )
    return rank_by_cancellations(window_stats, limit)


def dashboard_leaders(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank products and warehouses by the number of windows in which they ranked first."""
    facets = union_all(
        explode_facets(
            read_table(spark, data_dir, table), "event_ts", REPORT_WINDOW, dimension
        )
        for table, dimension in [
            ("behavior_events", {"product": "product_id"}),
            ("order_events", {"warehouse": "warehouse_id"}),
        ]
    )
    window_leaders = (
        aggregate_facets(facets)
        .groupBy("window_start", col("dimension").alias("board"))
        .agg(top_item_by().alias("leader"))
    )
    return rank_leaders(window_leaders, limit)
