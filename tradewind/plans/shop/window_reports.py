"""Human-readable per-window reports with ranked lists for the analytics and inventory teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tradewind.functions.amounts import percent, safe_divide
from tradewind.operators.tallies import (
    truncate_to_top_items,
    format_ranked_items,
    total,
)
from tradewind.plans.shop.summaries import units_by_status

# Source column for each browsing dimension.
BROWSING_DIMENSIONS = {
    "action": "action",
    "product": "product_id",
    "category": "category",
    "device": "device",
    "country": "country",
}

# Fields required for an order event to be included in a stock report.
STOCK_FIELDS = ("status", "quantity", "product_id", "category", "warehouse_id")

# Maximum number of items reported per dimension. Unlisted dimensions have no limit.
TOP_N_LIMITS = {"product": 5, "category": 3, "country": 3}


def stock_score() -> Column:
    """Return the ranking metric: units for products and categories, event count for statuses and warehouses."""
    return when(col("dimension").isin("product", "category"), col("units")).otherwise(
        col("events")
    )


def build_traffic_report(facet_totals: DataFrame) -> DataFrame:
    """Report browsing activity, order statuses and revenue. Revenue is null for windows with no orders."""
    revenue = F.sum("revenue")
    return (
        truncate_to_top_items(facet_totals, col("events"), TOP_N_LIMITS)
        .groupBy("window_start")
        .agg(
            total("action").alias("behavior_events"),
            format_ranked_items("action").alias("actions"),
            format_ranked_items("product").alias("top_products"),
            format_ranked_items("category").alias("top_categories"),
            format_ranked_items("device").alias("devices"),
            format_ranked_items("country").alias("top_countries"),
            total("status").alias("order_events"),
            format_ranked_items("status").alias("statuses"),
            safe_divide(revenue, total("status")).alias("avg_order_value"),
            revenue.alias("total_revenue"),
        )
    )


def build_stock_report(facet_totals: DataFrame) -> DataFrame:
    """Report stock movement and warehouse activity. The fulfillment rate is null unless units were ordered."""
    units_delivered = total("status", "units", "delivered")
    units_ordered = total("status", "units", "placed")
    return (
        truncate_to_top_items(facet_totals, stock_score(), TOP_N_LIMITS)
        .groupBy("window_start")
        .agg(
            total("status").alias("order_events"),
            format_ranked_items("status").alias("statuses"),
            *units_by_status(),
            when(units_ordered > 0, percent(units_delivered, units_ordered)).alias(
                "fulfillment_rate"
            ),
            format_ranked_items("product", "units", unit="units").alias("top_products"),
            format_ranked_items("category", "units", unit="units").alias(
                "top_categories"
            ),
            format_ranked_items("warehouse").alias("warehouses"),
        )
    )
