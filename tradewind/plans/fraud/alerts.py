"""Fraud alert reports. Functions that take alerts also accept the warehouse's fraud fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from tradewind.functions.amounts import to_money
from tradewind.functions.times import window_start
from tradewind.operators.dedup import last_per_key
from tradewind.operators.ordering import rank_top_n
from tradewind.plans.fraud.rules import threshold_rules, generate_alerts
from tradewind.sources.tables import read_table


def build_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each payment event that violates a threshold rule."""
    return generate_alerts(
        read_table(spark, data_dir, "payment_events"), threshold_rules()
    )


def count_by_severity(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("severity").agg(count("*").alias("alert_count"))


def rank_users(alerts: DataFrame, limit: int) -> DataFrame:
    user_totals = alerts.groupBy("user_id").agg(
        count("*").alias("alert_count"), F.sum(to_money("amount")).alias("total_fraud")
    )
    top_users = rank_top_n(user_totals, [desc("total_fraud"), "user_id"], limit)
    return top_users.withColumn("total_fraud", col("total_fraud").cast("double"))


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud alerts by severity, using only the latest alert for each payment."""
    return count_by_severity(
        _latest_per_payment(build_payment_alerts(spark, data_dir), "severity")
    )


def top_fraud_users(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top users by total flagged payment amount, counting each payment once."""
    return rank_users(
        _latest_per_payment(build_payment_alerts(spark, data_dir), "user_id", "amount"),
        limit,
    )


def window_last_alerts(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the latest alerts in each time window, along with the window's total alert count."""
    alerts = build_payment_alerts(spark, data_dir).withColumn(
        "window_start", window_start("event_ts")
    )
    recency_window = Window.partitionBy("window_start").orderBy(
        desc("event_ts"), desc("event_id")
    )
    latest_alerts = alerts.withColumn(
        "rank_no", row_number().over(recency_window)
    ).filter(col("rank_no") <= limit)
    # Count separately: a count over the same window would stop Spark from applying the limit before the shuffle.
    alert_counts = alerts.groupBy("window_start").agg(count("*").alias("window_alerts"))
    return latest_alerts.join(alert_counts, "window_start").select(
        "window_start",
        "rank_no",
        "event_id",
        "rule",
        "severity",
        "user_id",
        "amount",
        "window_alerts",
    )


def _latest_per_payment(alerts: DataFrame, *columns: str) -> DataFrame:
    order_by = ["event_ts", "event_id"]
    return last_per_key(
        alerts.select("payment_id", *order_by, *columns), ["payment_id"], order_by
    )
