"""JSON message formats for publishing alerts and dead letters to downstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, from_json, struct, to_json

from tradewind.functions.text import decode_payload_text
from tradewind.functions.times import to_utc_ntz, from_epoch_seconds, to_epoch_seconds
from tradewind.schemas import BIGINT, DOUBLE, EPOCH_SECONDS, STRING, make_schema
from tradewind.sources.tables import file_stream_reader

KEYED_MESSAGE_SCHEMA = make_schema(key=STRING, value=STRING)

# An alert identifies its source by message_id (a log message) or by event_id and received_at (a decoded event).
ALERT_SCHEMA = make_schema(
    message_id=BIGINT,
    event_id=STRING,
    received_at=EPOCH_SECONDS,
    alert_id=STRING,
    raised_at=EPOCH_SECONDS,
    rule=STRING,
    severity=STRING,
    user_id=STRING,
    payment_id=STRING,
    order_id=STRING,
    amount=DOUBLE,
    detail=STRING,
)

DEAD_LETTER_SCHEMA = make_schema(
    consumer_group=STRING,
    message_id=BIGINT,
    source_topic=STRING,
    source_offset=BIGINT,
    error_kind=STRING,
    error=STRING,
    original_message=STRING,
    failed_at=EPOCH_SECONDS,
)

_ALERT_TIME_COLUMNS = ("received_at", "raised_at")


def write_json(rows: DataFrame, path: str) -> None:
    rows.write.json(path)


def serialize_alerts(alerts_df: DataFrame) -> DataFrame:
    """Serialize alerts as JSON messages keyed by user ID, with timestamps in epoch seconds."""
    available_columns = [
        name for name in ALERT_SCHEMA.names if name in alerts_df.columns
    ]
    fields = [
        to_epoch_seconds(col(name)).alias(name) if name in _ALERT_TIME_COLUMNS else name
        for name in available_columns
    ]
    return alerts_df.select(
        col("user_id").alias("key"), to_json(struct(*fields)).alias("value")
    )


def parse_alerts(messages_df: DataFrame) -> DataFrame:
    alerts_df = messages_df.select(
        from_json("value", ALERT_SCHEMA).alias("alert")
    ).select("alert.*")
    return alerts_df.withColumns(
        {name: from_epoch_seconds(col(name)) for name in _ALERT_TIME_COLUMNS}
    )


def read_keyed_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, KEYED_MESSAGE_SCHEMA, recursiveFileLookup=True)


def stream_keyed_messages(spark: SparkSession, path: str) -> DataFrame:
    return file_stream_reader(spark).json(
        path, KEYED_MESSAGE_SCHEMA, recursiveFileLookup=True
    )


def stream_unkeyed_messages(spark: SparkSession, path: str) -> DataFrame:
    return file_stream_reader(spark).text(path, recursiveFileLookup=True)


def dead_letters(rejected_df: DataFrame, consumer_group: Column) -> DataFrame:
    """Build dead-letter records with each rejected message's ``problem``, source metadata and full payload text."""
    return rejected_df.select(
        consumer_group.alias("consumer_group"),
        "message_id",
        col("topic").alias("source_topic"),
        col("offset_no").alias("source_offset"),
        "problem.*",
        decode_payload_text(col("msg_value")).alias("original_message"),
        to_epoch_seconds(to_utc_ntz(current_timestamp())).alias("failed_at"),
    )


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    dead_letters_df = spark.read.json(
        path, DEAD_LETTER_SCHEMA, recursiveFileLookup=True
    )
    return dead_letters_df.withColumn("failed_at", from_epoch_seconds(col("failed_at")))
