"""Payment patterns that single-event rules cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    percentile_approx,
    when,
)

from tradewind.functions.text import fill_unknown
from tradewind.operators.dedup import deduplicate_events
from tradewind.operators.ordering import with_running_sum
from tradewind.plans.fraud.rules import DEFAULT_THRESHOLDS, is_active
from tradewind.sources.tables import read_table

PERCENTILES = [50, 90, 95, 99]


def repeated_payment_failures(
    spark: SparkSession, data_dir: str, min_failures: int = 2
) -> DataFrame:
    """Find orders with repeated payment failures and report whether a retry eventually succeeded."""
    completed_attempts = read_table(spark, data_dir, "payment_events").filter(
        col("status").isin("failed", "success")
    )
    outcomes = completed_attempts.select(
        "event_id", "order_id", "event_ts", (col("status") == "failed").alias("failed")
    )
    is_failed = col("failed")
    event_ts = col("event_ts")

    # Gaps and islands: a success and the failures that follow it share the same running success count.
    with_success_count = with_running_sum(
        outcomes,
        ["order_id"],
        ["event_ts", "event_id"],
        (~is_failed).cast("int"),
        "successes",
    )
    # Subtract one on success rows to group each success with the run of failures that it ends.
    run_no = col("successes") - (~is_failed).cast("int")
    runs = with_success_count.groupBy("order_id", run_no.alias("run_no")).agg(
        count_if(is_failed).alias("run_length"),
        F.min(when(is_failed, event_ts)).alias("began_at"),
        F.min(when(~is_failed, event_ts)).alias("ended_at"),
    )
    order_failures = (
        runs.filter(col("run_length") > 0)
        .groupBy("order_id")
        .agg(
            F.sum("run_length").alias("failures"),
            F.max("run_length").alias("longest_run"),
            F.min("began_at").alias("first_failed_at"),
            max_by("ended_at", "run_no").alias("recovered_at"),
        )
    )
    return order_failures.filter(col("failures") >= min_failures)


def payment_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate amount quantiles by payment method and account age, to help tune the fraud thresholds.

    Each estimate is an actual amount from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    has_required_fields = (
        col("amount").isNotNull() & col("account_age_days").isNotNull()
    )
    payments = deduplicate_events(
        read_table(spark, data_dir, "payment_events").filter(
            is_active() & has_required_fields
        ),
        fill_unknown("payment_method").alias("payment_method"),
        (col("account_age_days") < DEFAULT_THRESHOLDS.new_account_days).alias(
            "new_account"
        ),
        "amount",
    )
    group_stats = payments.groupBy("payment_method", "new_account").agg(
        count("*").alias("event_count"),
        lit(PERCENTILES).alias("percentile"),
        percentile_approx(
            "amount", [percentile / 100 for percentile in PERCENTILES], accuracy
        ).alias("approx_amount"),
    )
    quantiles = group_stats.select(
        "payment_method",
        "new_account",
        "event_count",
        inline(arrays_zip("percentile", "approx_amount")),
    )
    return quantiles.select(
        "payment_method", "new_account", "percentile", "event_count", "approx_amount"
    )
