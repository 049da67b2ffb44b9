"""The three consumers of the message log: analytics, inventory and fraud.

Each decodes only the fields it requires. A message is either processed in full or routed to the
consumer's dead-letter directory; bad data never stops a consumer. Windows are based on arrival time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tradewind.functions.text import first_null_column, apply_mapping
from tradewind.operators.joins import union_all
from tradewind.operators.tallies import explode_facets
from tradewind.plans.fraud.rules import (
    DEFAULT_THRESHOLDS,
    REQUIRED_FIELDS,
    Thresholds,
    matches_any_rule,
    threshold_rules,
    missing_payment_field,
    generate_alerts,
)
from tradewind.plans.fraud.window_report import build_fraud_facets, build_fraud_report
from tradewind.plans.shop.summaries import build_inventory_facets
from tradewind.plans.shop.window_reports import (
    BROWSING_DIMENSIONS,
    STOCK_FIELDS,
    build_stock_report,
    build_traffic_report,
)
from tradewind.schemas import (
    BEHAVIOR_TOPIC,
    BIGINT,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
    STRING,
    TOPIC_SCHEMAS,
    make_schema,
)
from tradewind.session import cached, run_in_parallel, new_work_dir
from tradewind.sinks import envelopes
from tradewind.sinks.store import Transaction
from tradewind.sources.messages import decode, field_error, filter_by_topic
from tradewind.sources.tables import create_small_dataframe
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import (
    ARRIVAL_TIME_WINDOW_CONFIG,
    WindowedJob,
    WindowConfig,
)

DEAD_LETTERS_DIR = "dead_letters"
ALERTS = "alerts"
LAST_ALERTS = "last_alerts"
_MAX_ALERTS_SHOWN = 3

HEALTH_SCHEMA = make_schema(
    consumer_group=STRING,
    processed=BIGINT,
    errors=BIGINT,
    health=STRING,
    alerts_raised=BIGINT,
)


class Consumer(WindowedJob):
    """A windowed job over raw messages that tracks cumulative counters across runs."""

    group: str
    needs: Mapping[str, Sequence[str]]

    def __init__(
        self,
        messages: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = ARRIVAL_TIME_WINDOW_CONFIG,
    ):
        validated_df = decode(messages, self.needs).withColumn(
            "problem", self.problem()
        )
        # The raw payload is only needed for dead letters.
        pruned_df = validated_df.withColumn(
            "msg_value", when(col("problem").isNotNull(), col("msg_value"))
        )
        super().__init__(
            pruned_df.drop(
                "msg_key", "partition_no", "payload_problem", "mistyped_field"
            ),
            home,
            windowing,
        )

    @classmethod
    def problem(cls) -> Column:
        """Return the validation error for a decoded message, or null if this consumer accepts or ignores it."""
        missing_field_by_topic = {
            topic: (
                missing_payment_field()
                if topic == PAYMENTS_TOPIC
                else first_null_column(fields)
            )
            for topic, fields in cls.needs.items()
        }
        return when(
            col("topic").isin(*cls.needs),
            field_error(apply_mapping(col("topic"), missing_field_by_topic)),
        )

    def counters(self) -> dict[str, Column]:
        return {
            "processed": count_if(col("problem").isNull()),
            "errors": count("problem"),
        }

    def publications(
        self, txn: Transaction, batch_df: DataFrame
    ) -> list[Callable[[], None]]:
        """Return the tasks that write a micro-batch to each JSON sink. They run in parallel with all other work."""
        dead_letters_df = envelopes.dead_letters(
            batch_df.filter(col("problem").isNotNull()), lit(self.group)
        )
        return [
            partial(
                self.export,
                txn,
                DEAD_LETTERS_DIR,
                dead_letters_df,
                envelopes.write_json,
            )
        ]

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        with cached(batch_df):
            compute_counts = batch_df.agg(
                *(counter.alias(name) for name, counter in self.counters().items())
            ).first
            aggregate_windows = partial(
                super().absorb, batch_df.filter(col("problem").isNull()), txn
            )
            *_, counts = run_in_parallel(
                self.spark,
                [*self.publications(txn, batch_df), aggregate_windows, compute_counts],
            )
        txn.notes.update(
            {name: txn.notes.get(name, 0) + counts[name] for name in self.counters()}
        )

    def health(self) -> dict[str, object]:
        """Return the consumer's totals across all runs. Any dead letter sets the health status to ``warn``."""
        metadata = self.store.latest().notes
        totals = {
            name: metadata.get(name, 0)
            for name in ("processed", "errors", "alerts_raised")
        }
        return {
            "consumer_group": self.group,
            "health": "warn" if totals["errors"] else "ok",
            **totals,
        }

    def dead_letters(self) -> DataFrame:
        return envelopes.read_dead_letters(self.spark, self.folder(DEAD_LETTERS_DIR))


class TrafficConsumer(Consumer):
    group = "analytics"
    needs = {
        BEHAVIOR_TOPIC: list(BROWSING_DIMENSIONS.values()),
        ORDERS_TOPIC: ["status", "order_total"],
    }

    def partials(self, batch_df: DataFrame) -> DataFrame:
        window_size = self.windowing.window
        browsing_df = explode_facets(
            filter_by_topic(batch_df, BEHAVIOR_TOPIC),
            "appended_at",
            window_size,
            BROWSING_DIMENSIONS,
        )
        orders_df = filter_by_topic(batch_df, ORDERS_TOPIC)
        sales_df = explode_facets(
            orders_df,
            "appended_at",
            window_size,
            {"status": "status"},
            revenue=col("order_total"),
        )
        return union_all([browsing_df, sales_df])

    def report(self, partials_df: DataFrame) -> DataFrame:
        return build_traffic_report(partials_df)


class StockConsumer(Consumer):
    group = "inventory"
    needs = {ORDERS_TOPIC: STOCK_FIELDS}

    def partials(self, batch_df: DataFrame) -> DataFrame:
        return build_inventory_facets(
            batch_df, self.windowing.window, time="appended_at"
        )

    def report(self, partials_df: DataFrame) -> DataFrame:
        return build_stock_report(partials_df)


class PaymentConsumer(Consumer):
    """Publishes alerts in the micro-batch that raises them, using a zero trigger interval to minimize latency."""

    group = "fraud"
    needs = {PAYMENTS_TOPIC: ["status", *REQUIRED_FIELDS], ORDERS_TOPIC: ["status"]}
    interval = timedelta(0)

    def __init__(
        self,
        messages: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = ARRIVAL_TIME_WINDOW_CONFIG,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(messages, home, windowing)
        self.rules = threshold_rules(limits)

    def counters(self) -> dict[str, Column]:
        alert_count = count_if(
            (col("topic") == PAYMENTS_TOPIC) & matches_any_rule(self.rules)
        )
        return {**super().counters(), "alerts_raised": alert_count}

    def publications(
        self, txn: Transaction, batch_df: DataFrame
    ) -> list[Callable[[], None]]:
        alerts_df = generate_alerts(
            filter_by_topic(batch_df, PAYMENTS_TOPIC), self.rules
        ).withColumnRenamed("appended_at", "raised_at")
        candidates_df = alerts_df.select(
            "raised_at", "message_id", "severity", "rule", "user_id", "amount"
        )
        if LAST_ALERTS in txn:
            candidates_df = candidates_df.union(txn.read(LAST_ALERTS))
        latest_alerts_df = candidates_df.orderBy(
            desc("raised_at"), desc("message_id")
        ).limit(_MAX_ALERTS_SHOWN)
        return [
            partial(
                self.export,
                txn,
                ALERTS,
                envelopes.serialize_alerts(alerts_df),
                envelopes.write_json,
            ),
            partial(txn.overwrite, LAST_ALERTS, latest_alerts_df),
            *super().publications(txn, batch_df),
        ]

    def current_window(self) -> DataFrame:
        """Return the current window's report with its three most recent alerts, newest first."""
        report_df = super().current_window()
        snapshot = self.store.latest()
        if LAST_ALERTS not in snapshot:
            return report_df
        latest_alerts = (
            snapshot.read(LAST_ALERTS)
            .agg(sort_array(collect_list(struct("*")), asc=False))
            .scalar()
        )
        alerts_in_window = F.filter(
            LAST_ALERTS, lambda alert: alert["raised_at"] >= col("window_start")
        )
        return report_df.withColumn(LAST_ALERTS, latest_alerts).withColumn(
            LAST_ALERTS, alerts_in_window
        )

    def partials(self, batch_df: DataFrame) -> DataFrame:
        return build_fraud_facets(
            batch_df, "appended_at", self.windowing.window, self.rules
        )

    def report(self, partials_df: DataFrame) -> DataFrame:
        return build_fraud_report(partials_df)

    def alerts(self) -> DataFrame:
        published_df = envelopes.read_keyed_messages(self.spark, self.folder(ALERTS))
        return envelopes.parse_alerts(published_df).drop("event_id", "received_at")


CONSUMERS = (TrafficConsumer, StockConsumer, PaymentConsumer)


class DeadLetterWriter(StreamJob):
    """Validates messages for all consumers in a single pass, so that each payload is parsed only once."""

    def __init__(self, messages: DataFrame, home: str | None = None):
        fields_by_topic = {
            topic: dict.fromkeys(
                field
                for consumer in CONSUMERS
                for field in consumer.needs.get(topic, ())
            )
            for topic in TOPIC_SCHEMAS
        }
        validation_results = [
            struct(
                lit(consumer.group).alias("consumer_group"),
                consumer.problem().alias("problem"),
            )
            for consumer in CONSUMERS
        ]
        validated_df = decode(messages, fields_by_topic).select(
            *messages.columns, inline(array(*validation_results))
        )
        rejected_df = validated_df.filter(col("problem").isNotNull())
        super().__init__(
            envelopes.dead_letters(rejected_df, col("consumer_group")), home
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        self.export(txn, DEAD_LETTERS_DIR, batch_df, envelopes.write_json)

    def result(self) -> DataFrame:
        return envelopes.read_dead_letters(self.spark, self.folder(DEAD_LETTERS_DIR))


def create_consumers(
    messages: DataFrame, home: str, windowing: WindowConfig, limits: Thresholds
) -> list[Consumer]:
    """Create the three consumers, each with its own checkpoint under ``home``."""
    return [
        TrafficConsumer(messages, f"{home}/{TrafficConsumer.group}", windowing),
        StockConsumer(messages, f"{home}/{StockConsumer.group}", windowing),
        PaymentConsumer(messages, f"{home}/{PaymentConsumer.group}", windowing, limits),
    ]


def analytics_consumer(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = ARRIVAL_TIME_WINDOW_CONFIG,
) -> DataFrame:
    """Consume behavior and order messages, and report traffic and revenue per window."""
    return run.result_of(
        TrafficConsumer(run.stream(spark, data_dir, "topic_messages"), home, windowing)
    )


def inventory_consumer(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = ARRIVAL_TIME_WINDOW_CONFIG,
) -> DataFrame:
    """Consume order messages, and report stock movement and warehouse activity per window."""
    return run.result_of(
        StockConsumer(run.stream(spark, data_dir, "topic_messages"), home, windowing)
    )


def fraud_consumer(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Consume payment messages, publish an alert for each that breaches a threshold, and return the alerts."""
    consumer = PaymentConsumer(
        run.stream(spark, data_dir, "topic_messages"), home, limits=limits
    )
    run.through([consumer])
    return consumer.alerts()


def dead_letter_queue(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
) -> DataFrame:
    """Collect every message that a consumer cannot process, with its source, error and raw payload."""
    return run.result_of(
        DeadLetterWriter(run.stream(spark, data_dir, "topic_messages"), home)
    )


def consumers_run_health(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = ARRIVAL_TIME_WINDOW_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the three consumers concurrently, stop them gracefully, and report their cumulative totals."""
    messages = run.stream(spark, data_dir, "topic_messages")
    consumers = create_consumers(
        messages, home or new_work_dir(spark, "consumers"), windowing, limits
    )
    run.through(consumers)
    return create_small_dataframe(
        spark, [consumer.health() for consumer in consumers], HEALTH_SCHEMA
    )
