"""Sessionize browsing events by inactivity gap.

``session_window`` would send all of a user's events to one task and drop late events. Instead, events
are pre-aggregated to one span per user and time bucket. Buckets are as long as the gap, so a session
boundary cannot fall inside a span. Even the most active user then has only a few dozen spans a day to merge.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tradewind.functions.times import timestamp_literal, window_start
from tradewind.operators.merge import AggregatingTable, insert_if_absent
from tradewind.sinks.store import Transaction
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import (
    advance_watermark,
    get_watermark,
    compute_stream_time,
)

SESSION_GAP = timedelta(minutes=30)

_SEEN_TABLE = "seen"


def aggregate_activity_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate deduplicated events with ``user_id``, ``event_ts`` and ``cart_add`` to one span per user and time bucket."""
    buckets = events.groupBy("user_id", window_start("event_ts", gap).alias("slot"))
    return buckets.agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        count("*").alias("event_count"),
        count_if("cart_add").alias("cart_adds"),
    ).drop("slot")


def join_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart. The resulting sessions are valid input spans."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn("after_pause", col("started_at") > prev_max_end + gap)
    numbered_df = flagged_df.withColumn(
        "session_no", count_if("after_pause").over(user_window)
    )
    return (
        numbered_df.groupBy("user_id", "session_no")
        .agg(*_build_span_aggregations())
        .drop("session_no")
    )


@dataclass(frozen=True)
class SessionTable(AggregatingTable):
    """Sessions partitioned by end date. Sessions are recomputed only for users with new spans."""

    gap: timedelta

    def earliest_affected(self, updates: DataFrame) -> datetime | None:
        """Return the earliest new event time minus the gap. Sessions that ended before then cannot change."""
        return updates.agg(F.min("started_at") - self.gap).first()[0]


class SessionizationJob(StreamJob):
    """Maintains the sessions table. Each micro-batch appends only its own spans, however late its events are."""

    interval = timedelta(minutes=5)

    def __init__(
        self, behavior: DataFrame, home: str | None = None, gap: timedelta = SESSION_GAP
    ):
        cart_add = (col("action") == "add_to_cart").alias("cart_add")
        super().__init__(
            behavior.select("event_id", "received_at", "event_ts", "user_id", cart_add),
            home,
        )
        self.gap = self.patience = gap
        self.sessions = SessionTable(
            "sessions", ["user_id"], "ended_at", partial(join_spans, gap=gap), gap
        )

    def fixed_settings(self) -> dict[str, object]:
        return {"gap": self.gap}

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        new_events = insert_if_absent(
            txn, _SEEN_TABLE, batch_df, ["event_id"], "received_at"
        )
        self.sessions.upsert(
            txn, join_spans(aggregate_activity_spans(new_events, self.gap), self.gap)
        )
        txn.notes["all_closed"] = False
        if stream_time := new_events.agg(
            compute_stream_time(new_events, "event_ts")
        ).first()[0]:
            advance_watermark(txn, stream_time - self.gap - timedelta.resolution)

    def publish(self, txn: Transaction, final: bool) -> None:
        txn.notes["all_closed"] = final

    def result(self) -> DataFrame:
        """Return closed sessions: those ending at or before the watermark, or all sessions once the job has stopped."""
        snapshot = self.store.latest()
        sessions = self.sessions.read(snapshot)
        watermark = get_watermark(snapshot)
        if snapshot.notes["all_closed"] or not watermark:
            return sessions
        return sessions.filter(col("ended_at") <= timestamp_literal(watermark))


def sessions_by_gap(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Split each user's events into sessions on inactivity longer than ``gap``. A late event may merge two sessions."""
    return run.result_of(
        SessionizationJob(run.stream(spark, data_dir, "behavior_events"), home, gap)
    )


def _build_span_aggregations() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("cart_adds").alias("cart_adds"),
    ]
