"""Kafka source for the message log. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tradewind.functions.times import to_utc_ntz
from tradewind.schemas import TOPIC_SCHEMAS


def to_topic_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector records to the ``topic_messages`` schema."""
    return kafka_df.select(
        xxhash64("topic", "partition", "offset").alias("message_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        to_utc_ntz(col("timestamp")).alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the shop's topics, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(TOPIC_SCHEMAS),
        "startingOffsets": "earliest",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return to_topic_messages(spark.readStream.format("kafka").options(**options).load())
