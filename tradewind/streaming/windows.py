"""Windowed aggregations that never drop late data.

Spark's watermarked aggregation drops late rows and never emits its last window. Instead, each
micro-batch is aggregated separately and its partial aggregates are appended to a small table of open
windows. When the watermark passes a window, it is emitted and its partial aggregates move to a history
table. If a row arrives after that, the window is recomputed in full and replaces the previous report.
Only these corrections read the history. When the stream stops or goes idle, open windows are emitted
too, but remain open.

Stream time is event time capped at arrival time, so producer clock skew cannot close a window early.
"""

from __future__ import annotations

import time
from abc import abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, to_json, when

from tradewind.functions.times import ISO_FORMAT, REPORT_WINDOW, timestamp_literal
from tradewind.operators.joins import skew_join
from tradewind.operators.merge import MergeOnReadTable
from tradewind.operators.tallies import ARRIVAL_TIME_COLUMN, aggregate_facets
from tradewind.session import cached, run_in_parallel
from tradewind.sinks.store import StoreSnapshot, Transaction, collect_partition_days
from tradewind.streaming.job import StreamJob

OPEN_WINDOWS_TABLE = "open_windows"
CLOSED_WINDOWS_TABLE = "closed_windows"
REPORTS_TABLE = MergeOnReadTable("reports", ["window_start"], by_day="window_start")
REJECTS_TABLE = "rejects"


@dataclass(frozen=True)
class WindowConfig:
    """Settings for window size and late data handling.

    Attributes:
        window: the window duration.
        lateness: how far stream time must be past a window's end before the window is emitted.
        correction_interval: how long rows for closed windows are buffered before those windows are
            re-emitted. Steady late data would otherwise recompute old windows in every micro-batch.
    """

    window: timedelta = REPORT_WINDOW
    lateness: timedelta = timedelta(minutes=1)
    correction_interval: timedelta = timedelta(minutes=15)


EVENT_TIME_WINDOW_CONFIG = WindowConfig()
ARRIVAL_TIME_WINDOW_CONFIG = WindowConfig(lateness=timedelta(0))


class IntervalTimer:
    """Tracks when a periodic task is due."""

    def __init__(self, interval: timedelta):
        self._seconds = interval.total_seconds()
        self._last_turn = time.monotonic()

    def take_turn(self, at_once: bool) -> bool:
        if is_due := at_once or time.monotonic() - self._last_turn >= self._seconds:
            self._last_turn = time.monotonic()
        return is_due


def compute_stream_time(df: DataFrame, time_column: str) -> Column:
    """Return an aggregate expression for the maximum ``time_column``, capping each row at its arrival time if present."""
    return F.max(
        least(time_column, ARRIVAL_TIME_COLUMN)
        if ARRIVAL_TIME_COLUMN in df.columns
        else time_column
    )


def get_watermark(snapshot: StoreSnapshot) -> datetime | None:
    """Return the watermark up to which a job's results are closed, or None if it is not set."""
    stored_watermark = snapshot.notes.get("closed_until")
    return datetime.fromisoformat(stored_watermark) if stored_watermark else None


def advance_watermark(txn: Transaction, watermark: datetime) -> datetime:
    """Advance the watermark monotonically and return its new value."""
    watermark = max(watermark, get_watermark(txn) or watermark)
    txn.notes["closed_until"] = watermark.isoformat()
    return watermark


class WindowedJob(StreamJob):
    """A job that emits a report per window. In catch-up mode, all windows are emitted at the end of the run."""

    def __init__(self, stream: DataFrame, home: str | None, windowing: WindowConfig):
        super().__init__(stream, home)
        self.windowing = windowing
        self.patience = windowing.window + windowing.lateness
        self._corrections = IntervalTimer(windowing.correction_interval)

    @abstractmethod
    def partials(self, batch_df: DataFrame) -> DataFrame:
        """Map a micro-batch to rows with a ``window_start`` that ``combine`` can aggregate (facets by default)."""

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates from one or more micro-batches, preserving their schema."""
        return aggregate_facets(partials)

    @abstractmethod
    def report(self, partials: DataFrame) -> DataFrame:
        """Build each window's report rows from its combined partial aggregates."""

    def emit(
        self, txn: Transaction, partials: DataFrame, min_reported_version: int | None
    ) -> None:
        """Write window reports. Any previous reports for them were written in ``min_reported_version`` or later."""
        write_reports = (
            REPORTS_TABLE.insert
            if min_reported_version is None
            else REPORTS_TABLE.upsert
        )
        write_reports(txn, self.report(partials))

    def fixed_settings(self) -> dict[str, object]:
        return {"window": self.windowing.window}

    def fill_silent_windows(
        self, txn: Transaction, after: datetime | None, until: datetime
    ) -> None:
        """Hook for opening empty windows that should also be emitted. Does nothing by default."""

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        self.hold(txn, self.combine(self.partials(batch_df)))

    @staticmethod
    def hold(txn: Transaction, partials: DataFrame) -> None:
        txn.append(
            OPEN_WINDOWS_TABLE,
            partials.withColumn("came_in", lit(txn.version).cast("bigint")),
        )

    def publish(self, txn: Transaction, final: bool) -> None:
        self.close_windows(
            txn, final, correcting=self._corrections.take_turn(at_once=final)
        )

    def close_windows(self, txn: Transaction, final: bool, correcting: bool) -> None:
        """Emit windows the watermark has passed, plus those with late data if ``correcting`` and all open ones if ``final``."""
        open_df = txn.read(OPEN_WINDOWS_TABLE)
        prev_watermark = get_watermark(txn)
        stream_time, last_update_version = open_df.agg(
            compute_stream_time(open_df, "window_start"), F.max("came_in")
        ).first()
        if (last_update_version or 0) <= (
            flushed_version := txn.notes.get("flushed_version", 0)
        ):
            return
        watermark = advance_watermark(txn, stream_time - self.patience)
        if watermark == prev_watermark and not correcting:
            return
        self.fill_silent_windows(
            txn, prev_watermark, stream_time if final else watermark
        )
        open_df = txn.read(OPEN_WINDOWS_TABLE)
        is_late = (
            col("window_start") <= timestamp_literal(prev_watermark)
            if prev_watermark
            else lit(False)
        )
        should_close = (col("window_start") <= timestamp_literal(watermark)) & (
            ~is_late | correcting
        )

        candidates_df = (open_df if final else open_df.filter(should_close)).withColumn(
            "reported", col("came_in") <= flushed_version
        )
        pending_df = self.due_rows(
            txn,
            candidates_df,
            open_df.filter(is_late) if prev_watermark and correcting else None,
        )
        run_in_parallel(
            self.spark,
            [
                partial(self._emit_any, txn, pending_df),
                partial(
                    txn.append,
                    CLOSED_WINDOWS_TABLE,
                    open_df.filter(should_close),
                    by_day="window_start",
                ),
                partial(
                    txn.overwrite, OPEN_WINDOWS_TABLE, open_df.filter(~should_close)
                ),
            ],
        )
        if final:
            txn.notes["flushed_version"] = txn.version

    def due_rows(
        self,
        snapshot: StoreSnapshot,
        candidates_df: DataFrame,
        late_df: DataFrame | None,
    ) -> DataFrame:
        """Return all partial aggregates of candidate windows with unreported data, plus the history of those with late data."""
        pending_df = (
            _filter_to_matching_windows(
                candidates_df, candidates_df.filter(~col("reported"))
            )
            if "flushed_version" in snapshot.notes
            else candidates_df
        )
        if late_df is None:
            return pending_df
        history_df = _filter_to_matching_windows(
            snapshot.read(
                CLOSED_WINDOWS_TABLE, collect_partition_days(late_df, "window_start")
            ),
            late_df,
        )
        return pending_df.unionByName(history_df.withColumn("reported", lit(True)))

    def result(self) -> DataFrame:
        snapshot = self.store.latest()
        return (
            snapshot.read(REPORTS_TABLE.name)
            if REPORTS_TABLE.name in snapshot
            else self._no_reports()
        )

    def current_window(self) -> DataFrame:
        """Return the current report for the latest window, even if it is still open."""
        snapshot = self.store.latest()
        if OPEN_WINDOWS_TABLE not in snapshot:
            return self._no_reports()
        open_df = snapshot.read(OPEN_WINDOWS_TABLE).drop("came_in", ARRIVAL_TIME_COLUMN)
        return self.report(
            self.combine(
                open_df.filter(
                    col("window_start") == open_df.agg(F.max("window_start")).scalar()
                )
            )
        )

    def _no_reports(self) -> DataFrame:
        return self.report(
            self.combine(self.partials(self.empty_batch())).drop(ARRIVAL_TIME_COLUMN)
        )

    def _emit_any(self, txn: Transaction, pending_df: DataFrame) -> None:
        row_count, min_reported_version = pending_df.agg(
            count("*"), F.min(when(col("reported"), col("came_in")))
        ).first()
        if row_count:
            # Partial aggregates from a single micro-batch are already combined.
            partials = pending_df.drop("came_in", "reported", ARRIVAL_TIME_COLUMN)
            self.emit(
                txn,
                partials if txn.notes["batch_id"] == 0 else self.combine(partials),
                min_reported_version,
            )


def flag_invalid_events(
    events: DataFrame, missing_field: Column, *columns: Column | str
) -> DataFrame:
    """Select ``columns``, the arrival time and ``reject``, which holds an invalid event's missing field and full JSON."""
    event_json = to_json(struct(*events.columns), {"timestampNTZFormat": ISO_FORMAT})
    reject = struct(missing_field.alias("missing_field"), event_json.alias("event"))
    return events.select(
        *columns,
        ARRIVAL_TIME_COLUMN,
        when(missing_field.isNotNull(), reject).alias("reject"),
    )


class ValidatedWindowedJob(WindowedJob):
    """A windowed job over ``flag_invalid_events`` output. Invalid events go to the ``rejects`` table and are not aggregated."""

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        is_rejected = col("reject").isNotNull()
        with cached(batch_df):
            write_rejects = partial(
                txn.append,
                REJECTS_TABLE,
                batch_df.filter(is_rejected).select("reject.*"),
            )
            run_in_parallel(
                self.spark,
                [
                    write_rejects,
                    partial(super().absorb, batch_df.filter(~is_rejected), txn),
                ],
            )


def _filter_to_matching_windows(
    partials: DataFrame, windows_df: DataFrame
) -> DataFrame:
    return skew_join(
        partials,
        windows_df.select("window_start").distinct(),
        ["window_start"],
        "left_semi",
    )
