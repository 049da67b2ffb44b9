"""Message log monitoring: message volume per topic and partition key skew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    min_by,
    struct,
    substring_index,
)

from tradewind.functions.amounts import zero_if_null, percent, safe_divide
from tradewind.functions.times import seconds_between
from tradewind.operators.joins import union_all
from tradewind.schemas import BEHAVIOR_TOPIC, ORDERS_TOPIC, PAYMENTS_TOPIC
from tradewind.sources.tables import read_table


@dataclass(frozen=True)
class Topic:
    """A topic's name, decoded ``events`` table, message key column and partition count."""

    name: str
    events: str
    key: str
    partitions: int

    def partition_of(self, key: Column) -> Column:
        return (crc32(key.cast("binary")) % self.partitions).cast("int")


SHOP_TOPICS = (
    Topic(BEHAVIOR_TOPIC, "behavior_events", key="user_id", partitions=6),
    Topic(ORDERS_TOPIC, "order_events", key="order_id", partitions=3),
    Topic(PAYMENTS_TOPIC, "payment_events", key="order_id", partitions=3),
)


def short_topic_name(topic: Column) -> Column:
    return substring_index(topic, ".", -1)


def topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's message count, share of all messages and average throughput over the whole log."""
    messages = read_table(spark, data_dir, "topic_messages")
    duration_seconds = seconds_between(F.min("appended_at"), F.max("appended_at"))
    log_totals = messages.agg(
        struct(count("*").alias("messages"), duration_seconds.alias("seconds"))
    ).scalar()
    topic_counts = (
        messages.groupBy("topic")
        .agg(count("*").alias("messages"))
        .withColumn("log", log_totals)
    )
    return topic_counts.select(
        "topic",
        short_topic_name(col("topic")).alias("short_name"),
        "messages",
        percent(col("messages"), col("log.messages")).alias("share_pct"),
        zero_if_null(safe_divide(col("messages"), col("log.seconds"))).alias(
            "messages_per_second"
        ),
    )


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's key distribution under CRC-32 partitioning, with each partition's hottest key and its count."""
    key_counts = union_all(
        read_table(spark, data_dir, topic.events)
        .groupBy(
            short_topic_name(lit(topic.name)).alias("topic"),
            col(topic.key).alias("key"),
        )
        .agg(count("*").alias("key_messages"))
        .withColumn("partition_no", topic.partition_of(col("key")))
        for topic in SHOP_TOPICS
    )
    partition_stats = key_counts.groupBy("topic", "partition_no").agg(
        F.sum("key_messages").alias("messages"),
        count("*").alias("key_count"),
        min_by("key", struct(-col("key_messages"), "key")).alias("top_key"),
        F.max("key_messages").alias("top_key_messages"),
    )
    share = percent(
        col("messages"), F.sum("messages").over(Window.partitionBy("topic"))
    )
    return partition_stats.select(
        "topic",
        "partition_no",
        "messages",
        "key_count",
        share.alias("share_pct"),
        "top_key",
        "top_key_messages",
    )
