"""Expire archived messages that are older than their topic's retention period."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_dt_interval

from tradewind.default_dates import MESSAGE_EXPIRY
from tradewind.functions.amounts import sum_or_zero
from tradewind.functions.text import apply_mapping
from tradewind.functions.times import timestamp_literal
from tradewind.operators.joins import union_all
from tradewind.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC
from tradewind.sinks.store import TableStore, collect_partition_days
from tradewind.sinks.upkeep import list_orphaned_folders
from tradewind.sources.tables import stream_table
from tradewind.streaming.ingest import ARCHIVE_TABLE, MessageArchive

log = logging.getLogger(__name__)

EXPIRED_COUNTS_TABLE = "expired_counts"


@dataclass(frozen=True)
class RetentionPolicy:
    """Message retention period per topic, in days."""

    by_topic: Mapping[str, int]
    other_topics: int

    def days(self) -> Column:
        return apply_mapping(col("topic"), self.by_topic, self.other_topics)

    def shortest(self) -> timedelta:
        return timedelta(days=min([*self.by_topic.values(), self.other_topics]))


DEFAULT_RETENTION_POLICY = RetentionPolicy(
    {ORDERS_TOPIC: 90, PAYMENTS_TOPIC: 90}, other_topics=30
)


def expire_messages(
    store: TableStore,
    now: datetime,
    retention: RetentionPolicy = DEFAULT_RETENTION_POLICY,
) -> None:
    """Delete expired messages from the archive and record their count per topic.

    Partitions too recent to contain expired messages are not read. Replaced files written by this run
    are deleted immediately. Those from earlier runs are removed from the archive but remain on disk.
    """
    is_expired = col("appended_at") < timestamp_literal(now) - make_dt_interval(
        retention.days()
    )
    cutoff_day = (now - retention.shortest()).date().isoformat()
    with store.transaction() as txn:
        candidate_days = [day for day in txn.days(ARCHIVE_TABLE) if day <= cutoff_day]
        expired_df = txn.read(ARCHIVE_TABLE, candidate_days).filter(is_expired)
        affected_days = collect_partition_days(expired_df, "appended_at")
        if affected_days or EXPIRED_COUNTS_TABLE not in txn:
            txn.append(
                EXPIRED_COUNTS_TABLE,
                expired_df.groupBy("topic").agg(count("*").alias("expired")),
            )
            txn.replace_days(
                ARCHIVE_TABLE,
                affected_days,
                txn.read(ARCHIVE_TABLE, affected_days).filter(~is_expired),
            )
    store.free_replaced()
    if affected_days and (orphaned_folders := list_orphaned_folders(txn)):
        log.warning(
            "%d folders of earlier runs are no longer in the archive; `compact` lists them.",
            len(orphaned_folders),
        )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    now: datetime = MESSAGE_EXPIRY,
    retention: RetentionPolicy = DEFAULT_RETENTION_POLICY,
) -> DataFrame:
    """Archive new messages as ``topic_archive`` does, apply retention, and count retained and expired messages per topic."""
    store = (
        MessageArchive(stream_table(spark, data_dir, "topic_messages"), home)
        .drain()
        .store
    )
    expire_messages(store, now, retention)
    by_topic = union_all(
        [
            store.read(ARCHIVE_TABLE).select("topic", "appended_at"),
            store.read(EXPIRED_COUNTS_TABLE),
        ]
    ).groupBy("topic")
    return by_topic.agg(
        retention.days().alias("retention_days"),
        count("appended_at").alias("kept_messages"),
        sum_or_zero("expired").alias("expired_messages"),
        F.min("appended_at").alias("oldest_kept"),
    )
