"""Run streaming jobs concurrently, until all available data is processed or until they are stopped."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradewind.session import run_in_parallel
from tradewind.sources.kafka import stream_topics
from tradewind.sources.tables import stream_table
from tradewind.streaming.job import EARLIEST, StreamJob


@dataclass(frozen=True)
class Run:
    """Execution settings for streaming jobs.

    Attributes:
        follow: keep waiting for new data instead of stopping once all available data is processed.
        duration: maximum run time in follow mode; by default the jobs run until interrupted.
        interval: trigger interval in follow mode; each job has its own default.
        position: starting position, ``earliest`` or ``latest``, for a job without a checkpoint.
        batch_size: maximum number of files or Kafka messages per micro-batch.
        kafka_servers: read the message log from these brokers instead of the data directory.
    """

    follow: bool = False
    duration: timedelta | None = None
    interval: timedelta | None = None
    position: str = EARLIEST
    batch_size: int | None = None
    kafka_servers: str | None = None

    def stream(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        if not self.kafka_servers:
            return stream_table(spark, data_dir, table, self.batch_size)
        if table != "topic_messages":
            raise ValueError(
                f"Kafka holds the message log, but this job reads {table}; see topics_to_warehouse"
            )
        return stream_topics(spark, self.kafka_servers, self.batch_size)

    def result_of(self, job: StreamJob) -> DataFrame:
        self.through([job])
        return job.result()

    def through(
        self, first_stage: Sequence[StreamJob], *downstream_stages: Sequence[StreamJob]
    ) -> None:
        """Run a pipeline of job stages, then drain the downstream stages in order so all upstream output is processed."""
        spark = first_stage[0].spark
        if self.follow:
            downstream_jobs = [job for stage in downstream_stages for job in stage]
            with self.started(first_stage, downstream_jobs):
                for _ in self.ticks(
                    [*first_stage, *downstream_jobs], timedelta(seconds=1)
                ):
                    pass
        else:
            run_in_parallel(
                spark, [partial(job.drain, self.position) for job in first_stage]
            )
        for stage in downstream_stages:
            run_in_parallel(spark, [job.drain for job in stage])

    @contextmanager
    def started(
        self, jobs: Sequence[StreamJob], downstream_jobs: Sequence[StreamJob] = ()
    ) -> Iterator[None]:
        """Start the jobs on entry and stop them gracefully on exit or interrupt."""
        running_jobs: list[StreamJob] = []
        try:
            with suppress(KeyboardInterrupt):
                running_jobs.extend(
                    job.start(self.position, self.follow, self.interval) for job in jobs
                )
                running_jobs.extend(
                    job.start(EARLIEST, self.follow, self.interval)
                    for job in downstream_jobs
                )
                yield
        finally:
            run_in_parallel(jobs[0].spark, [job.stop for job in running_jobs])

    def ticks(self, jobs: Sequence[StreamJob], every: timedelta) -> Iterator[None]:
        """Poll the jobs and flush idle ones, yielding periodically, until ``duration`` elapses, one fails, or all terminate."""
        deadline = time.monotonic() + (
            float("inf") if self.duration is None else self.duration.total_seconds()
        )
        next_tick = time.monotonic()
        while time.monotonic() < deadline and any(job.query.isActive for job in jobs):
            if any(job.query.exception() for job in jobs):
                return
            if time.monotonic() >= next_tick:
                next_tick += every.total_seconds()
                yield
            for job in jobs:
                job.flush_if_silent()
            time.sleep(0.1)


CATCH_UP_RUN_CONFIG = Run()
