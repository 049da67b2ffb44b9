"""Streaming ingestion jobs: raw message archival, per-topic decoding and event deduplication."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from tradewind.functions.text import first_null_column
from tradewind.operators.joins import union_all
from tradewind.operators.merge import EPOCH_SECOND, insert_if_absent
from tradewind.schemas import (
    BEHAVIOR_TOPIC,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
    TOPIC_SCHEMAS,
)
from tradewind.session import cached, run_in_parallel
from tradewind.sinks.store import Transaction
from tradewind.sources.messages import decode, field_error, filter_by_topic
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run

TYPED_TABLES = {
    BEHAVIOR_TOPIC: "behavior",
    ORDERS_TOPIC: "orders",
    PAYMENTS_TOPIC: "payments",
}
ARCHIVE_TABLE = "messages"
QUARANTINE_TABLE = "quarantine"
EVENTS_TABLE = "events"


class MessageArchive(StreamJob):
    """Archives every message without validating its payload. Use ``expire_messages`` to enforce retention."""

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            ARCHIVE_TABLE,
            batch_df.withColumn("run_no", lit(txn.notes["runs"])),
            by_day="appended_at",
        )

    def result(self) -> DataFrame:
        return self.store.read(ARCHIVE_TABLE)

    def positions(self, runs_by_alias: Mapping[str, int]) -> DataFrame:
        """Return each partition's archived offset range, with a message count column for each given run."""
        return (
            self.result()
            .groupBy("topic", "partition_no")
            .agg(
                *(
                    count_if(col("run_no") == run_no).alias(name)
                    for name, run_no in runs_by_alias.items()
                ),
                F.min("offset_no").alias("first_offset"),
                (F.max("offset_no") + 1).alias("next_offset"),
            )
        )


class TypedIngest(StreamJob):
    """Ingests messages into typed tables, quarantining those with a type mismatch or a missing ID or timestamp."""

    def __init__(self, messages: DataFrame, home: str | None = None):
        decoded = decode(
            messages, {topic: schema.names for topic, schema in TOPIC_SCHEMAS.items()}
        )
        validation_error = field_error(
            coalesce("mistyped_field", first_null_column(["event_id", "timestamp"]))
        )
        quarantine_record = when(
            col("problem").isNotNull(), struct(*messages.columns, "problem.*")
        )
        fields = dict.fromkeys(
            name for schema in TOPIC_SCHEMAS.values() for name in schema.names
        )
        validated = decoded.withColumn("problem", validation_error).select(
            "message_id", "topic", *fields, quarantine_record.alias("refusal")
        )
        super().__init__(validated, home)

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        is_invalid = col("refusal").isNotNull()
        with cached(batch_df):
            txn.append(
                QUARANTINE_TABLE, batch_df.filter(is_invalid).select("refusal.*")
            )
            run_in_parallel(
                self.spark,
                [
                    partial(self._land, txn, batch_df.filter(~is_invalid), topic)
                    for topic in TOPIC_SCHEMAS
                ],
            )

    def result(self) -> DataFrame:
        return union_all(map(self.store.latest().read, TYPED_TABLES.values()))

    @staticmethod
    def _land(txn: Transaction, valid_messages: DataFrame, topic: str) -> None:
        events = filter_by_topic(valid_messages, topic).select(
            "message_id", "topic", *TOPIC_SCHEMAS[topic].names
        )
        txn.append(
            TYPED_TABLES[topic],
            events.withColumnRenamed("timestamp", "event_ts"),
            by_day="event_ts",
        )


class EventDedup(StreamJob):
    """Deduplicates events against the target table, so duplicates are dropped no matter how late they arrive."""

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        insert_if_absent(txn, EVENTS_TABLE, batch_df, ["event_id"], "received_at")

    def result(self) -> DataFrame:
        return self.store.read(EVENTS_TABLE).drop(EPOCH_SECOND)


def topic_archive(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
) -> DataFrame:
    """Archive new messages from the log and return each partition's offset range and new message count."""
    archive = MessageArchive(run.stream(spark, data_dir, "topic_messages"), home)
    run.through([archive])
    return archive.positions({"new_messages": archive.store.latest().notes["runs"]})


def topic_ingest_typed(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
) -> DataFrame:
    """Decode messages with their topic's schema, write them to three typed tables, and return their union."""
    return run.result_of(
        TypedIngest(run.stream(spark, data_dir, "topic_messages"), home)
    )


def event_redelivery_dedup(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    table: str = "payment_events",
) -> DataFrame:
    """Deduplicate an at-least-once event stream into a table that holds each event exactly once."""
    return run.result_of(EventDedup(run.stream(spark, data_dir, table), home))
