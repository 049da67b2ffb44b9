"""Fraud detection on the decoded event streams."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tradewind.functions.amounts import sum_money
from tradewind.functions.text import first_null_column
from tradewind.functions.times import window_start
from tradewind.operators.joins import union_all
from tradewind.plans.fraud.rules import (
    DEFAULT_THRESHOLDS,
    REQUIRED_FIELDS,
    Thresholds,
    Rule,
    failed_payment_rule,
    threshold_rules,
    missing_payment_field,
    generate_alerts,
)
from tradewind.plans.fraud.window_report import build_fraud_facets, build_fraud_report
from tradewind.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC
from tradewind.sinks import envelopes
from tradewind.sinks.store import Transaction
from tradewind.streaming.consumers import ALERTS
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import (
    EVENT_TIME_WINDOW_CONFIG,
    ValidatedWindowedJob,
    WindowedJob,
    WindowConfig,
    flag_invalid_events,
)


class AlertPublisher(StreamJob):
    """Applies rules to each payment and immediately publishes alerts as JSON messages keyed by user."""

    interval = timedelta(0)

    def __init__(
        self,
        payments: DataFrame,
        rules: Sequence[Rule],
        home: str | None = None,
        independent: bool = False,
    ):
        alerts = generate_alerts(payments, rules, independent).withColumnRenamed(
            "event_ts", "raised_at"
        )
        super().__init__(envelopes.serialize_alerts(alerts), home)

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        self.export(txn, ALERTS, batch_df, envelopes.write_json)

    def result(self) -> DataFrame:
        return envelopes.parse_alerts(
            envelopes.read_keyed_messages(self.spark, self.folder(ALERTS))
        )

    def published_stream(self) -> DataFrame:
        return envelopes.parse_alerts(
            envelopes.stream_keyed_messages(self.spark, self.folder(ALERTS))
        )


class FraudWindowJob(ValidatedWindowedJob):
    def __init__(
        self,
        payments: DataFrame,
        orders: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ):
        payments = flag_invalid_events(
            payments, missing_payment_field(), "event_ts", "status", *REQUIRED_FIELDS
        )
        orders = flag_invalid_events(
            orders, first_null_column(["status"]), "event_ts", "status"
        )
        streams = [
            payments.withColumn("topic", lit(PAYMENTS_TOPIC)),
            orders.withColumn("topic", lit(ORDERS_TOPIC)),
        ]
        super().__init__(union_all(streams), home, windowing)
        self.rules = threshold_rules(limits)

    def partials(self, batch_df: DataFrame) -> DataFrame:
        return build_fraud_facets(
            batch_df, "event_ts", self.windowing.window, self.rules
        )

    def report(self, partials: DataFrame) -> DataFrame:
        return build_fraud_report(partials)


class FailureBurstDetector(WindowedJob):
    """Detects bursts of failed payments. Stores events rather than counts to deduplicate across micro-batches."""

    def __init__(
        self,
        payments: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
        min_failures: int = 5,
    ):
        failures = payments.filter(
            (col("status") == "failed") & col("user_id").isNotNull()
        )
        failure_events = failures.select(
            "event_id", "event_ts", "received_at", "user_id", "order_id", "amount"
        )
        super().__init__(failure_events, home, windowing)
        self.min_failures = min_failures

    def partials(self, batch_df: DataFrame) -> DataFrame:
        window_start_col = window_start("event_ts", self.windowing.window).alias(
            "window_start"
        )
        return batch_df.select(window_start_col, *batch_df.columns)

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.distinct()

    def report(self, partials: DataFrame) -> DataFrame:
        return (
            partials.groupBy("window_start", "user_id")
            .agg(
                count("*").alias("failures"),
                count_distinct("order_id").alias("order_count"),
                sum_money("amount").alias("total_amount"),
                F.min("event_ts").alias("first_failed_at"),
                F.max("event_ts").alias("last_failed_at"),
            )
            .filter(col("failures") >= self.min_failures)
        )


def fraud_detector(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish an alert for each payment that breaches a threshold. Starting at ``latest`` skips the backlog."""
    publisher = AlertPublisher(
        run.stream(spark, data_dir, "payment_events"), threshold_rules(limits), home
    )
    return run.result_of(publisher).select(
        "event_id", "received_at", "alert_id", "severity", "user_id", "amount"
    )


def fraud_alerts_all_rules(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Evaluate rules independently and publish every match. Defaults to the threshold and failed-payment rules."""
    payments = run.stream(spark, data_dir, "payment_events")
    publisher = AlertPublisher(
        payments,
        rules or [*threshold_rules(), failed_payment_rule()],
        home,
        independent=True,
    )
    alerts = run.result_of(publisher)
    return alerts.select(
        "event_id",
        "alert_id",
        "rule",
        "severity",
        "user_id",
        "order_id",
        "amount",
        "detail",
    )


def fraud_window_report(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report payments, failures, alerts and cancelled orders per window."""
    payments, orders = (
        run.stream(spark, data_dir, table)
        for table in ("payment_events", "order_events")
    )
    return run.result_of(FraudWindowJob(payments, orders, home, windowing, limits))


def card_testing_bursts(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
    min_failures: int = 5,
) -> DataFrame:
    """Detect card testing: at least ``min_failures`` failed payments by one user within one window."""
    return run.result_of(
        FailureBurstDetector(
            run.stream(spark, data_dir, "payment_events"), home, windowing, min_failures
        )
    )
