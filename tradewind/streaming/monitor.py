"""Live monitoring of the streaming consumers."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, to_json

from tradewind.plans.fraud.rules import DEFAULT_THRESHOLDS, Thresholds
from tradewind.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    TOPIC_SCHEMAS,
    make_schema,
)
from tradewind.session import run_in_parallel, new_work_dir
from tradewind.sinks.home import RETAINED_VERSIONS
from tradewind.sinks.store import TableStore, Transaction
from tradewind.sinks.upkeep import partition_recent_rows
from tradewind.sources.tables import create_small_dataframe
from tradewind.streaming.consumers import Consumer, create_consumers
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import ARRIVAL_TIME_WINDOW_CONFIG, WindowConfig

log = logging.getLogger(__name__)

SAMPLES_TABLE = "samples"
SAMPLE_SCHEMA = make_schema(
    sampled_at=TIMESTAMP_NTZ,
    consumer_group=STRING,
    state=STRING,
    uptime_seconds=DOUBLE,
    messages_per_second=DOUBLE,
    backlog=BIGINT,
    processed=BIGINT,
    errors=BIGINT,
    alerts_raised=BIGINT,
    health=STRING,
    current_window=STRING,
)

_STATUS_LOG_FORMAT = (
    "%(consumer_group)-9s %(state)-7s %(health)-4s up %(uptime_seconds).0f s, %(messages_per_second).0f messages/s, "
    "backlog %(backlog)d, processed %(processed)d, errors %(errors)d, current window %(current_window)s"
)


class ArrivalCounter(StreamJob):
    """Counts messages per topic. It does not read payloads, so it runs well ahead of the consumers."""

    interval = timedelta(seconds=1)

    def __init__(self, messages: DataFrame, home: str | None = None):
        super().__init__(messages.select("topic"), home)

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        counts = batch_df.agg(
            *(count_if(col("topic") == topic) for topic in TOPIC_SCHEMAS)
        ).first()
        txn.notes.update(
            {
                topic: txn.notes.get(topic, 0) + count
                for topic, count in zip(TOPIC_SCHEMAS, counts)
            }
        )

    def arrived(self) -> dict[str, int]:
        metadata = self.store.latest().notes
        return {topic: metadata.get(topic, 0) for topic in TOPIC_SCHEMAS}

    def result(self) -> DataFrame:
        counts = [
            {"topic": topic, "messages": count}
            for topic, count in self.arrived().items()
        ]
        return create_small_dataframe(
            self.spark, counts, make_schema(topic=STRING, messages=BIGINT)
        )


class ConsumerMonitor:
    """Samples each consumer's persisted counters and latest window into a table, without reading any messages."""

    def __init__(
        self,
        consumers: Sequence[Consumer],
        arrival_counter: ArrivalCounter,
        store: TableStore,
    ):
        self.store = store
        self._consumers = consumers
        self._arrivals = arrival_counter
        self._started = self._last_sampled = time.monotonic()
        self._last_handled = {
            consumer.group: _get_consumed_count(consumer.health())
            for consumer in consumers
        }
        self._windows: dict[str, str | None] = {}

    def sample(self) -> None:
        """Log and store one metrics row per consumer. Throughput is measured since the previous sample."""
        now = time.monotonic()
        rows = run_in_parallel(
            self.store.spark,
            [partial(self._describe, consumer, now) for consumer in self._consumers],
        )
        self._last_sampled = now
        sampled_at = datetime.now(UTC).replace(tzinfo=None)
        for row in rows:
            log.info(_STATUS_LOG_FORMAT, row)
        with self.store.transaction() as txn:
            samples = [{**row, "sampled_at": sampled_at} for row in rows]
            txn.append(
                SAMPLES_TABLE,
                create_small_dataframe(self.store.spark, samples, SAMPLE_SCHEMA),
            )
            partition_recent_rows(txn)
        self.store.free_replaced(RETAINED_VERSIONS)

    def _describe(self, consumer: Consumer, now: float) -> dict[str, object]:
        health = consumer.health()
        arrival_counts = self._arrivals.arrived()
        consumed_count = _get_consumed_count(health)
        consumed_delta = consumed_count - self._last_handled[consumer.group]
        self._last_handled[consumer.group] = consumed_count
        if consumed_delta:
            self._windows[consumer.group] = _report_to_json(consumer.current_window())
        return {
            **health,
            "current_window": self._windows.get(consumer.group),
            "state": (
                "running"
                if consumer.query.isActive
                else "failed" if consumer.query.exception() else "stopped"
            ),
            "uptime_seconds": now - self._started,
            "messages_per_second": consumed_delta / (now - self._last_sampled),
            "backlog": max(
                sum(arrival_counts[topic] for topic in consumer.needs) - consumed_count,
                0,
            ),
        }


def consumer_live_monitor(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = ARRIVAL_TIME_WINDOW_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    refresh: timedelta = timedelta(seconds=3),
) -> DataFrame:
    """Run the three consumers and sample their throughput, backlog, errors, uptime and open window until they stop."""
    home = home or new_work_dir(spark, "consumers")
    messages = run.stream(spark, data_dir, "topic_messages")
    consumers = create_consumers(messages, home, windowing, limits)
    arrival_counter = ArrivalCounter(messages, f"{home}/arrivals")
    monitor = ConsumerMonitor(
        consumers, arrival_counter, TableStore(spark, f"{home}/monitor")
    )
    with run.started([arrival_counter, *consumers]):
        for _ in run.ticks([arrival_counter, *consumers], refresh):
            monitor.sample()
    monitor.sample()
    return monitor.store.read(SAMPLES_TABLE)


def _get_consumed_count(health: dict) -> int:
    return health["processed"] + health["errors"]


def _report_to_json(report: DataFrame) -> str | None:
    row = report.select(to_json(struct("*"))).first()
    return row[0] if row else None
