"""Reports on order status events: revenue, cancellations and data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, struct, when

from tradewind.functions.amounts import to_money, percent, sum_or_zero
from tradewind.functions.text import apply_mapping
from tradewind.operators.dedup import deduplicate_events, first_per_key
from tradewind.operators.ordering import rank_top_n, with_previous
from tradewind.sources.tables import read_table

# Order lifecycle stages, in sequence.
STAGES = (
    "placed",
    "confirmed",
    "packed",
    "shipped",
    "delivered",
    "returned",
    "cancelled",
)


def stage_no() -> Column:
    """Return the index of an event's status in ``STAGES``, or null for an unknown status."""
    return apply_mapping(
        col("status"), {status: index for index, status in enumerate(STAGES)}
    )


def get_order_placements(events: DataFrame, *columns: str) -> DataFrame:
    """Return each order's earliest ``placed`` event, breaking ties by the lowest ``event_id``."""
    placed_events = events.filter(col("status") == "placed").select(
        "order_id", "event_ts", "event_id", *columns
    )
    return first_per_key(placed_events, ["order_id"], ["event_ts", "event_id"])


def get_order_outcomes(events: DataFrame, *columns: str) -> DataFrame:
    """Return each order's earliest ``placed`` event with a ``cancelled`` flag, in one pass over the events."""
    placement = when(
        col("status") == "placed", struct("event_ts", "event_id", *columns)
    )
    return (
        events.filter(col("status").isin("placed", "cancelled"))
        .groupBy("order_id")
        .agg(
            F.min(placement).alias("placement"),
            bool_or(col("status") == "cancelled").alias("cancelled"),
        )
        .filter(col("placement").isNotNull())
        .select("order_id", "placement.*", "cancelled")
    )


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top products by revenue from their own orders, excluding cancelled orders."""
    orders = get_order_outcomes(
        read_table(spark, data_dir, "order_events"),
        "product_id",
        "quantity",
        "order_total",
    )
    product_totals = (
        orders.filter(col("product_id").isNotNull() & ~col("cancelled"))
        .groupBy("product_id")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(to_money("order_total")).alias("revenue"),
        )
    )
    top_products = rank_top_n(product_totals, [desc("revenue"), "product_id"], limit)
    return top_products.withColumn("revenue", col("revenue").cast("double"))


def user_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order cancellation rate, a signal of churn or fraud."""
    orders = get_order_outcomes(
        read_table(spark, data_dir, "order_events"), "user_id", "order_total"
    )
    placed_count = count("*")
    cancelled_count = count_if("cancelled")
    return (
        orders.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            placed_count.alias("placed_orders"),
            cancelled_count.alias("cancelled_orders"),
            percent(cancelled_count, placed_count).alias("cancel_pct"),
            sum_or_zero(when(col("cancelled"), to_money("order_total")))
            .cast("double")
            .alias("cancelled_value"),
        )
    )


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events whose total is not unit price times quantity, to the cent."""
    expected_total = to_money("unit_price") * col("quantity")
    difference = to_money("order_total") - expected_total
    failure_reason = (
        when(difference.isNull(), "missing_value")
        .when(col("quantity") <= 0, "bad_quantity")
        .when(difference != 0, "wrong_total")
    )
    return deduplicate_events(
        read_table(spark, data_dir, "order_events").filter(failure_reason.isNotNull()),
        "order_id",
        failure_reason.alias("problem"),
        "order_total",
        expected_total.cast("double").alias("expected_total"),
        difference.cast("double").alias("difference"),
    )


def order_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events with an invalid status transition from the previous event."""
    lifecycle_events = read_table(spark, data_dir, "order_events").filter(
        col("status").isin(*STAGES)
    )
    events = lifecycle_events.select(
        "event_id", "order_id", "event_ts", "status", stage_no().alias("stage")
    )
    transitions = with_previous(
        events, ["order_id"], ["event_ts", "stage", "event_id"], ["status", "stage"]
    )

    status = col("status")
    prev_status = col("previous.status")
    stage_delta = col("stage") - col("previous.stage")
    violation = (
        when(prev_status.isNull() & (status != "placed"), "no_placement")
        .when(status == prev_status, "repeat")
        .when(
            prev_status.isin("returned", "cancelled")
            | ((prev_status == "delivered") & (status == "cancelled")),
            "after_end",
        )
        .when(stage_delta < 0, "backward")
        .when((stage_delta > 1) & (status != "cancelled"), "skip")
    )
    return transitions.filter(violation.isNotNull()).select(
        "event_id",
        "order_id",
        "event_ts",
        prev_status.alias("previous_status"),
        "status",
        violation.alias("violation"),
    )
