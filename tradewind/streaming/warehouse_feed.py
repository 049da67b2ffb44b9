"""End-to-end pipeline from the message log or event streams to CSV exports, raw tables, fact tables and control totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tradewind.functions.amounts import sum_or_zero, sum_money
from tradewind.functions.text import NONE
from tradewind.functions.times import REPORT_WINDOW, window_start
from tradewind.operators.joins import union_all
from tradewind.plans.fraud.rules import (
    DEFAULT_THRESHOLDS,
    REQUIRED_FIELDS,
    Thresholds,
    threshold_rules,
    missing_payment_field,
)
from tradewind.plans.warehouse.facts import (
    ANALYTICS_FACT,
    FACTS,
    FRAUD_FACT,
    INVENTORY_FACT,
    FactTable,
)
from tradewind.schemas import BEHAVIOR_TOPIC, ORDERS_TOPIC, PAYMENTS_TOPIC
from tradewind.session import cached, run_in_parallel, new_work_dir
from tradewind.sinks import envelopes
from tradewind.sinks.store import StoreSnapshot, Transaction
from tradewind.sources.csv_records import FILE_KEY, LINEAGE_COLUMNS
from tradewind.sources.landed_files import stream_export
from tradewind.sources.messages import decode, field_error, filter_by_topic
from tradewind.sources.tables import stream_parquet, write_parquet
from tradewind.streaming.consumers import DEAD_LETTERS_DIR
from tradewind.streaming.exports import (
    EXPORT_INTERVAL,
    AlertExport,
    AnalyticsExport,
    InventoryExport,
)
from tradewind.streaming.fraud import AlertPublisher
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import (
    ARRIVAL_TIME_WINDOW_CONFIG,
    EVENT_TIME_WINDOW_CONFIG,
    WindowConfig,
)

MALFORMED_TABLE = "malformed_records"
_ACCEPTED_TABLE = "accepted"

# Message fields read by the exporters, per topic.
_EXPORTED_FIELDS = {
    BEHAVIOR_TOPIC: ["action", "product_id", "category"],
    ORDERS_TOPIC: [
        "status",
        "order_total",
        "quantity",
        "product_id",
        "category",
        "warehouse_id",
    ],
    PAYMENTS_TOPIC: ["status", *REQUIRED_FIELDS],
}


class MessageDecodingJob(StreamJob):
    """Decodes the message log once for all exporters, using arrival time as event time.

    Missing fields fall back to the exporters' defaults. Messages with a type mismatch, and payments
    missing a field required by the fraud rules, are dead-lettered.
    """

    def __init__(self, messages: DataFrame, home: str | None = None):
        missing_required_field = when(
            col("topic") == PAYMENTS_TOPIC, missing_payment_field()
        )
        decoded_df = decode(messages, _EXPORTED_FIELDS)
        validated_df = decoded_df.withColumn(
            "problem", field_error(coalesce("mistyped_field", missing_required_field))
        )
        # The raw payload is only needed for dead letters.
        super().__init__(
            validated_df.withColumn(
                "msg_value", when(col("problem").isNotNull(), col("msg_value"))
            ),
            home,
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        with cached(batch_df):
            dead_letters = envelopes.dead_letters(
                batch_df.filter(col("problem").isNotNull()), lit("export")
            )
            write_accepted = partial(
                self.export, txn, _ACCEPTED_TABLE, self._events(batch_df), write_parquet
            )
            write_dead_letters = partial(
                self.export, txn, DEAD_LETTERS_DIR, dead_letters, envelopes.write_json
            )
            run_in_parallel(self.spark, [write_accepted, write_dead_letters])

    def result(self) -> DataFrame:
        return envelopes.read_dead_letters(self.spark, self.folder(DEAD_LETTERS_DIR))

    def accepted_stream(self, topic: str) -> DataFrame:
        schema = self._events(self.empty_batch()).schema
        return filter_by_topic(
            stream_parquet(self.spark, self.folder(_ACCEPTED_TABLE), schema), topic
        )

    @staticmethod
    def _events(batch_df: DataFrame) -> DataFrame:
        fields = dict.fromkeys(
            name for names in _EXPORTED_FIELDS.values() for name in names
        )
        timestamp_columns = [
            col("appended_at").alias(name) for name in ("event_ts", "received_at")
        ]
        return batch_df.filter(col("problem").isNull()).select(
            "message_id", "topic", *timestamp_columns, *fields
        )


class WarehouseLoadJob(StreamJob):
    """Loads new export files from the given folders, keyed by file kind, and merges the records into the fact tables."""

    interval = EXPORT_INTERVAL

    def __init__(
        self,
        spark: SparkSession,
        export_dirs: Mapping[str, str],
        home: str | None = None,
        window: timedelta = REPORT_WINDOW,
    ):
        super().__init__(
            union_all(
                stream_export(spark, path, kind) for kind, path in export_dirs.items()
            ),
            home,
        )
        self.window = window

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        run_no = txn.notes["run_no"] = txn.notes.get("run_no", 0) + 1
        is_malformed = col("malformed_line").isNotNull()
        with cached(batch_df):
            txn.append(
                MALFORMED_TABLE,
                batch_df.filter(is_malformed).select(
                    *FILE_KEY, "landed_at", "malformed_line"
                ),
            )
            valid_df = batch_df.filter(~is_malformed)
            run_in_parallel(
                self.spark,
                [partial(self._load, txn, valid_df, fact, run_no) for fact in FACTS],
            )

    def result(self) -> DataFrame:
        return compute_control_totals(self.store.latest(), self.window)

    @staticmethod
    def _load(
        txn: Transaction, records: DataFrame, fact: FactTable, run_no: int
    ) -> None:
        raw_df = records.filter(col("file_kind") == fact.kind).select(
            f"{fact.kind}.*", *LINEAGE_COLUMNS
        )
        txn.append(fact.raw_table, raw_df, by_day="timestamp")
        fact.merge_loaded(txn, txn.read_added(fact.raw_table), run_no)


def compute_control_totals(
    snapshot: StoreSnapshot, window: timedelta = REPORT_WINDOW
) -> DataFrame:
    """Compute daily fact totals for reconciliation with the source. Each window is attributed to its start date."""
    analytics = snapshot.read(ANALYTICS_FACT.table).select(
        "event_time", "behavior_events", "order_events", "total_revenue"
    )
    inventory = snapshot.read(INVENTORY_FACT.table).select(
        "inventory_time", "units_ordered"
    )
    fraud = snapshot.read(FRAUD_FACT.table).select("alert_time")
    day = coalesce(
        coalesce("event_time", "inventory_time") - window, "alert_time"
    ).cast("date")
    return (
        union_all([analytics, inventory, fraud])
        .groupBy(day.alias("event_day"))
        .agg(
            count("event_time").alias("analytics_windows"),
            count("inventory_time").alias("inventory_windows"),
            count("alert_time").alias("alerts"),
            sum_or_zero("behavior_events").alias("behavior_events"),
            sum_or_zero("order_events").alias("order_events"),
            sum_money("total_revenue").alias("total_revenue"),
            sum_or_zero("units_ordered").alias("units_ordered"),
        )
    )


def compute_window_totals(
    snapshot: StoreSnapshot, window: timedelta = REPORT_WINDOW
) -> DataFrame:
    """Aggregate the analytics, inventory and fraud fact tables per window."""
    analytics = snapshot.read(ANALYTICS_FACT.table).withColumnRenamed(
        "event_time", "window_end"
    )
    inventory = snapshot.read(INVENTORY_FACT.table).select(
        col("inventory_time").alias("window_end"), "units_ordered"
    )
    alerts = snapshot.read(FRAUD_FACT.table).withColumn(
        "window_end", window_start("alert_time", window) + window
    )
    return (
        union_all([analytics, inventory, alerts])
        .groupBy("window_end")
        .agg(
            sum_or_zero("behavior_events").alias("behavior_events"),
            sum_or_zero("order_events").alias("order_events"),
            count("alert_id").alias("alerts"),
            sum_or_zero("total_revenue").alias("total_revenue"),
            sum_or_zero("units_ordered").alias("units_ordered"),
            coalesce(F.min("top_product"), lit(NONE)).alias("top_product"),
        )
    )


def events_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load the event streams into the fact tables via CSV exports and raw tables, and return daily control totals."""
    home = home or new_work_dir(spark, "chain")
    streams = (
        run.stream(spark, data_dir, table)
        for table in ("behavior_events", "order_events", "payment_events")
    )
    stages = _build_pipeline_stages(streams, home, windowing, limits)
    run.through(*stages)
    return stages[-1][0].result()


def topics_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = ARRIVAL_TIME_WINDOW_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load the raw message log into the fact tables via CSV exports and raw tables, and return totals per window."""
    home = home or new_work_dir(spark, "chain")
    decoding_job = MessageDecodingJob(
        run.stream(spark, data_dir, "topic_messages"), f"{home}/intake"
    )
    stages = _build_pipeline_stages(
        map(decoding_job.accepted_stream, _EXPORTED_FIELDS), home, windowing, limits
    )
    run.through([decoding_job], *stages)
    return compute_window_totals(stages[-1][0].store.latest(), windowing.window)


def _build_pipeline_stages(
    streams: Iterable[DataFrame], home: str, windowing: WindowConfig, limits: Thresholds
) -> list[list[StreamJob]]:
    """Build the job stages for the behavior, order and payment streams. The last stage is the warehouse load."""
    behavior, orders, payments = streams
    publisher = AlertPublisher(payments, threshold_rules(limits), f"{home}/publisher")
    alerts = AlertExport(publisher.published_stream(), f"{home}/alerts")
    analytics = AnalyticsExport(behavior, orders, f"{home}/analytics", windowing)
    inventory = InventoryExport(orders, f"{home}/inventory", windowing)
    export_dirs = {
        export.kind: export.folder(export.kind)
        for export in (analytics, inventory, alerts)
    }
    load_job = WarehouseLoadJob(
        orders.sparkSession, export_dirs, f"{home}/warehouse", windowing.window
    )
    return [[publisher, analytics, inventory], [alerts], [load_job]]
