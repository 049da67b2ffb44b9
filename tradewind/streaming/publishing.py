"""Publish decoded events as keyed JSON messages, the consumers' input format.

Use this to feed the consumers from a table-based source, or to replay history after a rule change.
Messages are partitioned by key, so all messages for a user or an order go to the same partition.
Messages have no offsets, because those are assigned by a broker.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct, to_json

from tradewind.functions.times import ISO_FORMAT
from tradewind.operators.joins import union_all
from tradewind.plans.shop.topics import SHOP_TOPICS, Topic
from tradewind.schemas import BIGINT, STRING, TOPIC_SCHEMAS, make_schema
from tradewind.session import cached
from tradewind.sinks import kafka
from tradewind.sinks.store import Transaction
from tradewind.sources.tables import read_table, create_small_dataframe, write_parquet
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run

_TOPIC_MESSAGES_TABLE = "topic_messages"


def encode_event_messages(events: DataFrame, topic: Topic) -> DataFrame:
    """Serialize a topic's events and assign their partitions, using ``received_at`` as the append time."""
    payload = to_json(
        struct(*TOPIC_SCHEMAS[topic.name].names),
        {"timestampNTZFormat": f"{ISO_FORMAT}'Z'"},
    )
    return events.withColumnRenamed("event_ts", "timestamp").select(
        lit(topic.name).alias("topic"),
        topic.partition_of(col(topic.key)).alias("partition_no"),
        col("received_at").alias("appended_at"),
        col(topic.key).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


class EventPublisher(StreamJob):
    """Appends events to a ``topic_messages`` table, so consumers can use ``home`` as their data directory."""

    def __init__(self, events: Mapping[Topic, DataFrame], home: str | None = None):
        super().__init__(
            union_all(
                encode_event_messages(stream, topic) for topic, stream in events.items()
            ),
            home,
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        self.export(txn, f"{_TOPIC_MESSAGES_TABLE}.parquet", batch_df, write_parquet)

    def result(self) -> DataFrame:
        self.folder(f"{_TOPIC_MESSAGES_TABLE}.parquet")
        return read_table(self.spark, self.home.path(), _TOPIC_MESSAGES_TABLE)


class KafkaRelay(StreamJob):
    """Forwards messages to a Kafka topic with at-least-once delivery: a micro-batch that fails midway is resent."""

    interval = timedelta(0)

    def __init__(
        self,
        messages: DataFrame,
        bootstrap_servers: str,
        topic: str,
        home: str | None = None,
    ):
        super().__init__(messages, home)
        self.servers = bootstrap_servers
        self.topic = topic

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        with cached(batch_df):
            kafka.write_topic(batch_df, self.servers, self.topic)
            txn.notes["sent"] = txn.notes.get("sent", 0) + batch_df.count()

    def result(self) -> DataFrame:
        summary = {"topic": self.topic, "messages": self.store.latest().notes["sent"]}
        return create_small_dataframe(
            self.spark, [summary], make_schema(topic=STRING, messages=BIGINT)
        )


def events_to_topics(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
) -> DataFrame:
    """Publish decoded events to a message log and return message counts and payload bytes per topic partition."""
    publisher = EventPublisher(
        {topic: run.stream(spark, data_dir, topic.events) for topic in SHOP_TOPICS},
        home,
    )
    by_partition = run.result_of(publisher).groupBy("topic", "partition_no")
    return by_partition.agg(
        count("*").alias("messages"), F.sum(length("msg_value")).alias("payload_bytes")
    )
