"""What all streaming jobs share: a saved position, exactly-once output and a clean stop."""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradewind.sinks.home import JobHome
from tradewind.sinks.store import Transaction
from tradewind.sinks.upkeep import partition_recent_rows
from tradewind.sources.tables import empty_table

EARLIEST = "earliest"
LATEST = "latest"


class StreamJob(JobHome, ABC):
    """A streaming job that applies each micro-batch to its tables and output directories exactly once.

    Spark's checkpoint is the ``position`` directory under ``home``. Spark replays a micro-batch if the
    query stopped before committing it to the checkpoint. The batch ID is therefore stored in the same
    transaction as the batch's writes, and batches that were already applied are skipped.

    Attributes:
        interval: the trigger interval in follow mode.
        patience: the idle timeout after which any buffered results are flushed, or None to disable it.
        output_mode: the Structured Streaming output mode.
    """

    interval = timedelta(seconds=10)
    patience: timedelta | None = None
    output_mode = "append"

    def __init__(self, stream: DataFrame, home: str | None = None):
        """Resume the job stored in ``home``, or create a new job in the shared directory."""
        super().__init__(stream.sparkSession, home)
        self.query: StreamingQuery | None = None
        self._stream = stream
        self._flush_at = math.inf

    @abstractmethod
    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Process one micro-batch within the given transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def publish(self, txn: Transaction, final: bool) -> None:
        """Emit the buffered results that are due, or all of them if ``final`` is set."""

    def fixed_settings(self) -> dict[str, object]:
        """Return the settings that affect persisted state and therefore must not change between runs."""
        return {}

    def start(
        self,
        start_position: str = EARLIEST,
        follow: bool = True,
        interval: timedelta | None = None,
    ) -> Self:
        """Start the query in the background. Without ``follow``, it stops after processing the available data.

        ``start_position`` applies only to the first run. Later runs resume from the checkpoint.
        """
        self._begin_run(start_position)
        interval = self.interval if interval is None else interval

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._flush_at = math.inf
            self.apply(batch_df, batch_id, publish=follow)
            if follow and self.patience is not None:
                self._flush_at = (
                    time.monotonic() + (interval + self.patience).total_seconds()
                )

        interval_ms = interval // timedelta(milliseconds=1)
        trigger = (
            {"processingTime": f"{interval_ms} milliseconds"}
            if follow
            else {"availableNow": True}
        )
        self.query = self._writer(process_batch).trigger(**trigger).start()
        return self

    def stop(self) -> Self:
        """Wait for the in-flight micro-batch, stop the query, and flush all buffered results."""
        with self._writing:
            error = self.query.exception()
        self.query.stop()
        if error:
            raise error
        with self.transaction() as txn:
            if "batch_id" not in txn.notes:
                self.absorb(self.empty_batch(), txn)
            self.publish(txn, final=True)
        return self

    def flush_if_silent(self) -> None:
        """Flush buffered results after the idle timeout, since an idle stream would never advance to emit them."""
        if time.monotonic() >= self._flush_at:
            self._flush_at = math.inf
            with self.transaction() as txn:
                self.publish(txn, final=True)

    def drain(self, start_position: str = EARLIEST) -> Self:
        """Process all available data, then stop."""
        self.start(start_position, follow=False).query.awaitTermination()
        return self.stop()

    def apply(self, batch_df: DataFrame, batch_id: int, publish: bool = False) -> None:
        """Apply a micro-batch idempotently, skipping it if it was already committed."""
        with self.transaction() as txn:
            if batch_id <= txn.notes.get("batch_id", -1):
                self._pass_over(batch_df)
                return
            txn.notes["batch_id"] = batch_id
            self.absorb(batch_df, txn)
            if publish:
                self.publish(txn, final=False)
            partition_recent_rows(txn)

    def empty_batch(self) -> DataFrame:
        return empty_table(self.spark, self._stream.schema)

    def _begin_run(self, start_position: str) -> None:
        if start_position not in (EARLIEST, LATEST):
            raise ValueError(
                f"the start position is {EARLIEST!r} or {LATEST!r}, not {start_position!r}"
            )
        if start_position == LATEST and self.output_mode != "append":
            raise ValueError(
                "a job that aggregates in Spark's state store cannot skip its backlog"
            )
        settings = ", ".join(
            f"{name}={value}" for name, value in self.fixed_settings().items()
        )
        with self.transaction() as txn:
            txn.claim(f"{type(self).__name__}({settings})")
            if "batch_id" in txn.notes and not self.home.exists(
                f"position/offsets/{txn.notes['batch_id']}"
            ):
                raise RuntimeError(
                    f"the saved position in {self.home.path()} does not belong to the tables there"
                )
            if start_position == LATEST and "runs" not in txn.notes:
                self._writer(lambda batch_df, batch_id: None).trigger(
                    availableNow=True
                ).start().awaitTermination()
            txn.notes["runs"] = txn.notes.get("runs", 0) + 1

    def _writer(
        self, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        writer = self._stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return writer.option("checkpointLocation", self.home.path("position"))

    def _pass_over(self, batch_df: DataFrame) -> None:
        """Discard a replayed batch. Stateful queries must still evaluate it for Spark's state store to advance."""
        if self.output_mode != "append":
            batch_df.write.format("noop").mode("append").save()
