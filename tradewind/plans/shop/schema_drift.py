"""Detect schema drift by comparing each day's messages with their topic's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    reverse,
    size,
    transform,
    when,
)

from tradewind.functions.text import apply_mapping
from tradewind.operators.joins import skew_join
from tradewind.schemas import TOPIC_SCHEMAS
from tradewind.session import materialize
from tradewind.sources.messages import raw_json_fields, is_mistyped
from tradewind.sources.tables import read_table

_DECLARED_FIELDS = {topic: schema.names for topic, schema in TOPIC_SCHEMAS.items()}
_TOPIC_DAY_KEY = ["topic", "append_day"]


def classify_fields(messages: DataFrame) -> DataFrame:
    """Classify every present or declared field of each JSON object as missing, null, mistyped or ok."""
    # Wrapping the parse in a generator (explode) stops downstream expressions from re-parsing the message.
    parsed_fields = explode(array(raw_json_fields())).alias("written")
    parsed_messages = messages.filter(col("topic").isin(*TOPIC_SCHEMAS)).select(
        "topic", "appended_at", parsed_fields
    )
    declared_names = apply_mapping(
        col("topic"),
        {topic: lit(field_names) for topic, field_names in _DECLARED_FIELDS.items()},
    )

    field_names = col("written.name")
    reversed_fields = reverse("written")
    deduplicated_fields = when(
        size(array_distinct(field_names)) == size(field_names), col("written")
    ).otherwise(
        F.filter(
            reversed_fields,
            lambda field, index: array_position(reversed_fields["name"], field["name"])
            == index + 1,
        )
    )
    present_fields = transform(
        deduplicated_fields,
        lambda field: array(
            field["name"],
            when(field["value"].isNull(), "null").when(
                is_mistyped(field, _DECLARED_FIELDS), "mistyped"
            ),
        ),
    )
    missing_fields = transform(
        array_except(declared_names, field_names),
        lambda name: array(name, lit("missing")),
    )
    name = col("field")[0]
    state = coalesce(col("field")[1], lit("ok"))
    return parsed_messages.select(
        "topic",
        "appended_at",
        explode(concat(present_fields, missing_fields)).alias("field"),
    ).select(
        "topic",
        "appended_at",
        name.alias("field_name"),
        array_contains(declared_names, name).alias("declared"),
        state.alias("state"),
    )


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, mistyped and undeclared fields by topic, day and field, with the time of first drift."""
    state = col("state")
    is_drift = ~col("declared") | state.isin("missing", "mistyped")
    field_states = classify_fields(read_table(spark, data_dir, "topic_messages"))
    field_stats = materialize(
        field_states.groupBy(
            "topic",
            col("appended_at").cast("date").alias("append_day"),
            "field_name",
            "declared",
        ).agg(
            count("*").alias("rows"),
            *(
                count_if(state == name).alias(f"{name}_count")
                for name in ("null", "mistyped", "ok")
            ),
            F.min(when(is_drift, col("appended_at"))).alias("first_drift_at"),
        )
    )
    # A declared field has one row per message, so the maximum row count is the message count.
    daily_counts = field_stats.groupBy(*_TOPIC_DAY_KEY).agg(
        F.max("rows").alias("messages")
    )
    count_columns = ["null_count", "mistyped_count", "ok_count"]
    missing_count = (col("messages") - sum(map(col, count_columns))).alias(
        "missing_count"
    )
    return skew_join(field_stats, daily_counts, _TOPIC_DAY_KEY).select(
        *_TOPIC_DAY_KEY,
        "field_name",
        "declared",
        "messages",
        missing_count,
        *count_columns,
        "first_drift_at",
    )
