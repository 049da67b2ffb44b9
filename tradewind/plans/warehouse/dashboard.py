"""Business dashboard metrics, computed directly from the exported files.

Exports are not deduplicated, so a record that landed twice is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat, count_if, desc, desc_nulls_last, lit

from tradewind.functions.amounts import percent, format_rupees, sum_or_zero
from tradewind.functions.text import apply_mapping
from tradewind.functions.times import format_time_of_day
from tradewind.operators.joins import union_all
from tradewind.operators.ordering import with_row_number
from tradewind.plans.shop.leaders import rank_leaders
from tradewind.plans.shop.summaries import REPORTED_STATUSES
from tradewind.plans.warehouse.raw import read_export
from tradewind.schemas import EXPORT_KINDS
from tradewind.session import run_in_parallel
from tradewind.sources.csv_records import validate_lines, typed_field_by_name
from tradewind.sources.tables import read_table

# Marker prefixed to each severity label, with a default for unknown severities.
SEVERITY_MARKERS = {"HIGH": "🔴", "MEDIUM": "🟠", "LOW": "🟡"}
DEFAULT_MARKER = "⚪"

# Fields plotted as time series for each export.
SERIES = {
    "analytics_summary": ["total_revenue", "avg_order_value", "behavior_events"],
    "inventory_summary": ["fulfillment_rate"],
}

# Source export for each leaderboard.
LEADERBOARD_SOURCES = {"product": "analytics_summary", "warehouse": "inventory_summary"}

_KPI_FIELDS = {
    "analytics_summary": ["behavior_events", "order_events", "total_revenue"],
    "inventory_summary": ["fulfillment_rate"],
    "fraud_alerts": ["severity"],
}


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs. The fulfillment rate is an unweighted mean over windows, including empty ones."""
    valid_lines = validate_lines(
        read_table(spark, data_dir, "csv_records", missing_ok=True), EXPORT_KINDS
    ).filter("well_formed")
    kind = col("file_kind")
    records = valid_lines.select(
        kind,
        *(
            typed_field_by_name(export, field)
            for export, fields in _KPI_FIELDS.items()
            for field in fields
        ),
    )
    return records.agg(
        count_if(kind == "analytics_summary").alias("analytics_rows"),
        sum_or_zero("behavior_events").alias("total_behavior_events"),
        sum_or_zero("order_events").alias("total_orders"),
        sum_or_zero("total_revenue").alias("total_revenue"),
        count_if(kind == "fraud_alerts").alias("total_alerts"),
        count_if(col("severity") == "HIGH").alias("high_alerts"),
        count_if(kind == "inventory_summary").alias("inventory_rows"),
        avg("fulfillment_rate").alias("avg_fulfillment_rate"),
    )


def dashboard_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of placed, delivered and cancelled orders across all windows."""
    summaries = read_export(spark, data_dir, "analytics_summary")
    totals = summaries.agg(
        *(sum_or_zero(f"orders_{status}").alias(status) for status in REPORTED_STATUSES)
    )
    status_counts = totals.withColumn(
        "all_orders", sum(map(col, REPORTED_STATUSES))
    ).unpivot("all_orders", list(REPORTED_STATUSES), "status", "order_count")
    share = percent(col("order_count"), col("all_orders"))
    return status_counts.select("status", "order_count", share.alias("share_pct"))


def dashboard_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, order value, traffic and fulfillment time series, with points numbered chronologically."""
    tasks = [
        partial(_to_series_points, read_export(spark, data_dir, kind), fields)
        for kind, fields in SERIES.items()
    ]
    return union_all(run_in_parallel(spark, tasks)).select(
        "series", "point_no", "record_id", "point_time", "point_value"
    )


def dashboard_export_leaders(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank products and warehouses by how often they are the top item in the exported summaries."""
    window_leaders = union_all(
        read_export(spark, data_dir, kind).select(
            lit(leaderboard).alias("board"), col(f"top_{leaderboard}").alias("leader")
        )
        for leaderboard, kind in LEADERBOARD_SOURCES.items()
    )
    return rank_leaders(window_leaders.filter(col("leader").isNotNull()), limit)


def dashboard_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported alerts, numbered newest first and formatted for display."""
    display_cols = ["record_id", "timestamp", "severity", "rule", "user_id", "amount"]
    alerts = read_export(spark, data_dir, "fraud_alerts").select(*display_cols)
    numbered_df = with_row_number(
        alerts, [desc_nulls_last("timestamp"), desc("record_id")], "row_no"
    )
    marker = apply_mapping(col("severity"), SEVERITY_MARKERS, DEFAULT_MARKER)
    return numbered_df.select(
        "record_id",
        "row_no",
        format_time_of_day(col("timestamp")).alias("time_text"),
        concat(marker, lit(" "), "severity").alias("severity_text"),
        "rule",
        "user_id",
        format_rupees(col("amount")).alias("amount_text"),
    )


def _to_series_points(summaries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot ``fields`` into time series points. Rows are numbered first because all series share one ordering."""
    timestamped_df = summaries.select(
        "record_id", col("timestamp").alias("point_time"), *fields
    ).dropna(subset="point_time")
    numbered_df = with_row_number(
        timestamped_df, ["point_time", "record_id"], "point_no"
    )
    return numbered_df.unpivot(
        ["point_no", "record_id", "point_time"], list(fields), "series", "point_value"
    )
