"""Exporters that append window summaries and alerts to CSV directories for dashboards and the warehouse.

The files use the schemas that the raw load expects. A summary's ``timestamp`` is the end of its window.
Each window appears once per directory, so rows can be summed without double counting. If late data
arrives for an exported window, a later cycle re-exports the corrected window and supersedes the old file.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from tradewind.functions.times import EPOCH, timestamp_literal
from tradewind.operators.joins import union_all
from tradewind.plans.fraud.rules import DEFAULT_THRESHOLDS, Thresholds, threshold_rules
from tradewind.plans.shop.summaries import (
    build_analytics_facets,
    analytics_summary,
    build_inventory_facets,
    inventory_summary,
)
from tradewind.schemas import CSV_SCHEMAS
from tradewind.session import new_work_dir
from tradewind.sinks.store import Transaction
from tradewind.sources.csv_files import read_csv, write_csv
from tradewind.streaming.fraud import AlertPublisher
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import (
    EVENT_TIME_WINDOW_CONFIG,
    OPEN_WINDOWS_TABLE,
    WindowedJob,
    WindowConfig,
)

EXPORT_INTERVAL = timedelta(seconds=60)

# A correction rewrites the whole file containing its window, so cap each file at one day of windows.
_WINDOWS_PER_FILE = 8640


class SummaryExport(WindowedJob):
    """Summarizes a stream of facets per window and exports the result to a directory named after ``kind``.

    With ``silent_windows``, empty windows between non-empty ones are gap-filled with zeros and ``none``.
    """

    kind: str
    interval = EXPORT_INTERVAL

    def __init__(
        self,
        facets_df: DataFrame,
        home: str | None,
        windowing: WindowConfig,
        silent_windows: bool,
    ):
        super().__init__(facets_df, home, windowing)
        self.silent_windows = silent_windows

    def partials(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def fill_silent_windows(
        self,
        txn: Transaction,
        start_exclusive: datetime | None,
        end_inclusive: datetime,
    ) -> None:
        if not self.silent_windows:
            return
        open_windows_df = txn.read(OPEN_WINDOWS_TABLE)
        window_size = self.windowing.window
        if "exports" not in txn.notes:
            # Clamp the start so that clock skew cannot move it years before the first arrival.
            start_exclusive = open_windows_df.agg(
                greatest(F.min("window_start"), F.min("received_at") - self.patience)
            ).first()[0]
        window_ids_df = self.spark.range(
            (start_exclusive - EPOCH) // window_size + 1,
            (end_inclusive - EPOCH) // window_size + 1,
        )
        all_windows_df = window_ids_df.select(
            (timestamp_literal(EPOCH) + col("id") * window_size).alias("window_start")
        )
        empty_windows_df = all_windows_df.join(
            open_windows_df.select("window_start").distinct(),
            "window_start",
            "left_anti",
        )
        # An empty partial aggregate is enough for a window to get an output row.
        self.hold(txn, union_all([open_windows_df.limit(0), empty_windows_df]))

    def emit(
        self, txn: Transaction, partials_df: DataFrame, since_cycle: int | None
    ) -> None:
        summary = self.report(partials_df).withColumn(
            "timestamp", col("window_start") + self.windowing.window
        )
        output_df = summary.select(*CSV_SCHEMAS[self.kind].names)
        if since_cycle is None:
            self.export(txn, self.kind, output_df, _write_sorted_by_timestamp)
        else:
            exported_df = self._exported().filter(col("cycle") >= since_cycle)
            self.export_in_place(
                txn,
                self.kind,
                output_df,
                _write_sorted_by_timestamp,
                exported_df,
                col("timestamp"),
            )

    def result(self) -> DataFrame:
        return (
            self._exported().drop("cycle").withColumnRenamed("timestamp", "window_end")
        )

    def _exported(self) -> DataFrame:
        return read_csv(self.spark, self.folder(self.kind), CSV_SCHEMAS[self.kind])


class AnalyticsExport(SummaryExport):
    kind = "analytics_summary"

    def __init__(
        self,
        behavior: DataFrame,
        orders: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
        silent_windows: bool = False,
    ):
        super().__init__(
            build_analytics_facets(behavior, orders, windowing.window),
            home,
            windowing,
            silent_windows,
        )

    def report(self, partials_df: DataFrame) -> DataFrame:
        return analytics_summary(partials_df)


class InventoryExport(SummaryExport):
    kind = "inventory_summary"

    def __init__(
        self,
        orders: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
        silent_windows: bool = False,
    ):
        super().__init__(
            build_inventory_facets(orders, windowing.window),
            home,
            windowing,
            silent_windows,
        )

    def report(self, partials_df: DataFrame) -> DataFrame:
        return inventory_summary(partials_df)


class AlertExport(StreamJob):
    kind = "fraud_alerts"
    interval = EXPORT_INTERVAL

    def __init__(self, alerts: DataFrame, home: str | None = None):
        super().__init__(
            alerts.withColumnRenamed("raised_at", "timestamp").select(
                *CSV_SCHEMAS[self.kind].names
            ),
            home,
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        self.export(txn, self.kind, batch_df, write_csv)

    def result(self) -> DataFrame:
        alerts = read_csv(self.spark, self.folder(self.kind), CSV_SCHEMAS[self.kind])
        return alerts.drop("cycle").withColumnRenamed("timestamp", "alert_time")


def analytics_summary_export(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
    silent_windows: bool = False,
) -> DataFrame:
    """Summarize behavior and orders per window, append the summaries to CSV, and return the exported rows."""
    behavior, orders = (
        run.stream(spark, data_dir, table)
        for table in ("behavior_events", "order_events")
    )
    return run.result_of(
        AnalyticsExport(behavior, orders, home, windowing, silent_windows)
    )


def inventory_summary_export(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
    silent_windows: bool = False,
) -> DataFrame:
    """Summarize stock movement per window, append the summaries to CSV, and return the exported rows."""
    return run.result_of(
        InventoryExport(
            run.stream(spark, data_dir, "order_events"), home, windowing, silent_windows
        )
    )


def fraud_alert_export(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Generate and publish payment alerts, export the published alerts to CSV, and return the exported rows."""
    home = home or new_work_dir(spark, "alert-export")
    publisher = AlertPublisher(
        run.stream(spark, data_dir, "payment_events"),
        threshold_rules(limits),
        f"{home}/publisher",
    )
    exporter = AlertExport(publisher.published_stream(), f"{home}/export")
    run.through([publisher], [exporter])
    return exporter.result()


def _write_sorted_by_timestamp(summary: DataFrame, path: str) -> None:
    repartitioned_df = summary.repartition(col("timestamp").cast("date"))
    write_csv(
        repartitioned_df.sortWithinPartitions("timestamp"), path, _WINDOWS_PER_FILE
    )
