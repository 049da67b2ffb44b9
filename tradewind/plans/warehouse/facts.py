"""Fact layer: one row per key, maintained by full rebuilds or incremental merges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tradewind.default_dates import MERGE_RUNS
from tradewind.functions.times import timestamp_literal
from tradewind.operators.dedup import last_per_key
from tradewind.operators.joins import union_all
from tradewind.operators.merge import MergeOnReadTable, upsert_by_day
from tradewind.plans.warehouse.raw import EXPORTS, read_export
from tradewind.plans.warehouse.staging import TIME_COLUMNS, rename_raw_columns
from tradewind.session import cached
from tradewind.sinks.store import StoreSnapshot, TableStore, Transaction
from tradewind.sources.csv_records import LINEAGE_COLUMNS
from tradewind.sources.landed_files import is_from_exporter
from tradewind.sources.tables import read_table


@dataclass(frozen=True)
class LoadRun:
    """A warehouse load run. Rows are tagged with the ``number`` of the run that wrote them.

    A run replayed as of a past ``time`` reads only the records that landed before that time.
    """

    number: int
    time: datetime | None = None


FIRST_RUN = LoadRun(1)


@dataclass(frozen=True)
class FactTable:
    """A fact table partitioned by day, defined by its name, source export kind and merge key.

    If the key excludes the time column, an update can match a row in any partition, so the fact is
    stored as a ``MergeOnReadTable``.
    """

    table: str
    kind: str
    key: Sequence[str]

    @property
    def time(self) -> str:
        return TIME_COLUMNS[self.kind]

    @property
    def raw_table(self) -> str:
        return EXPORTS.raw_tables[self.kind]

    def rows(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate raw records, keeping the latest per key and breaking ties by latest arrival.

        Exporter corrections change a window's counts, so exporter records are deduplicated on the
        time column alone when it is part of a composite key.
        """
        staged_df = rename_raw_columns(raw_df, self.kind)
        key_cols = self.key
        if self.time in key_cols and len(key_cols) > 1:
            staged_df = staged_df.withColumn(
                "key", when(~is_from_exporter(), struct(*key_cols))
            )
            key_cols = [self.time, "key"]
        return last_per_key(staged_df, key_cols, [self.time, "record_id"]).drop(
            *LINEAGE_COLUMNS, "key"
        )

    def from_exports(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the rows that a full build would produce from the exported files in ``data_dir``."""
        return self.rows(read_export(spark, data_dir, self.kind))

    @property
    def keyed(self) -> MergeOnReadTable | None:
        return (
            None
            if self.time in self.key
            else MergeOnReadTable(self.table, self.key, self.time)
        )

    def rebuild(self, txn: Transaction, run: LoadRun = FIRST_RUN) -> None:
        """Overwrite the fact table with a full rebuild from the raw table."""
        staged_df = self._staged(txn, run, after=None)
        if self.keyed:
            self.keyed.overwrite(txn, staged_df)
        else:
            txn.overwrite(self.table, staged_df, by_day=self.time)

    def merge(
        self, txn: Transaction, run: LoadRun, lookback: timedelta | None = None
    ) -> datetime | None:
        """Upsert raw records newer than the table's high-water mark, or build the table if it is missing.

        By default, records with a null timestamp or one at or before the mark are permanently skipped,
        and an existing table with no timestamps never grows. ``lookback`` moves the cutoff back to
        include late-arriving records. In that mode, records need a non-null key and timestamp, and
        replace only strictly older rows. Returns the high-water mark from before the merge.
        """
        high_water_mark = max(
            filter(None, map(txn.latest_time, self._stored_tables(txn))), default=None
        )
        if lookback is not None:
            cutoff = high_water_mark and high_water_mark - lookback
            staged_df = self._staged(txn, run, cutoff).dropna(
                subset=[*self.key, self.time]
            )
            self._upsert(
                txn, self._not_outdated(txn, staged_df, cutoff, ties_win=False)
            )
        elif self.table not in txn:
            self.rebuild(txn, run)
        elif high_water_mark:
            # If the key includes the time column, rows past the high-water mark cannot match existing rows.
            self._upsert(
                txn, self._staged(txn, run, after=high_water_mark), can_match=False
            )
        return high_water_mark

    def merge_loaded(self, txn: Transaction, loaded_df: DataFrame, run_no: int) -> None:
        """Upsert newly loaded exporter records regardless of age. On a timestamp tie, the stored row is replaced."""
        if self.keyed:
            min_time = (
                loaded_df.agg(F.min("timestamp")).first()[0]
                if self.table in txn
                else None
            )
            self._upsert(
                txn,
                self._not_outdated(
                    txn, self._stamped(loaded_df, run_no), min_time, ties_win=True
                ),
            )
        else:
            upsert_by_day(
                txn,
                self.table,
                self._stamped(loaded_df, run_no),
                [self.time],
                self.time,
            )

    def _upsert(
        self, txn: Transaction, updates_df: DataFrame, can_match: bool = True
    ) -> None:
        if can_match and not self.keyed:
            upsert_by_day(txn, self.table, updates_df, self.key, self.time)
            return
        with cached(updates_df):
            if self.table in txn and not updates_df.count():
                return
            if self.keyed:
                self.keyed.upsert(txn, updates_df)
            else:
                txn.append(self.table, updates_df, self.time)

    def _stored_tables(self, snapshot: StoreSnapshot) -> list[str]:
        table_names = (
            [self.keyed.base, self.keyed.updates] if self.keyed else [self.table]
        )
        return [name for name in table_names if name in snapshot]

    def _stamped(self, raw_df: DataFrame, run_no: int) -> DataFrame:
        return self.rows(raw_df).withColumn("run_no", lit(run_no))

    def _staged(
        self, snapshot: StoreSnapshot, run: LoadRun, after: datetime | None
    ) -> DataFrame:
        """Read and deduplicate the raw records for a run, and tag them with its number.

        Records at or before ``after`` need not be read: if a key has any newer record, its latest
        record is also newer.
        """
        if after is None:
            raw_df = snapshot.read(self.raw_table)
        else:
            raw_df = snapshot.read_since(self.raw_table, after).filter(
                col("timestamp") > timestamp_literal(after)
            )
        return self._stamped(
            filter_landed_before(raw_df, run.time) if run.time else raw_df, run.number
        )

    def _not_outdated(
        self,
        snapshot: StoreSnapshot,
        updates_df: DataFrame,
        min_time: datetime | None,
        ties_win: bool,
    ) -> DataFrame:
        """Drop updates that are older than the stored row for their key, keeping ties only if ``ties_win``.

        ``min_time`` must be a lower bound on the timestamps in ``updates_df``.
        """
        if min_time is None:
            return updates_df
        recent_df = union_all(
            snapshot.read_since(table, min_time)
            for table in self._stored_tables(snapshot)
        )
        latest_times = recent_df.groupBy(*self.key).agg(
            F.max(self.time).alias("stored_time")
        )
        update_time = col(self.time)
        stored_time = col("stored_time")
        joined_df = updates_df.join(latest_times, list(self.key), "left")
        return joined_df.filter(
            stored_time.isNull()
            | (update_time >= stored_time if ties_win else update_time > stored_time)
        ).select(*updates_df.columns)


ANALYTICS_FACT = FactTable("fct_analytics", "analytics_summary", key=["event_time"])
INVENTORY_FACT = FactTable(
    "fct_inventory", "inventory_summary", key=["inventory_time", "order_events"]
)
FRAUD_FACT = FactTable("fct_fraud", "fraud_alerts", key=["alert_id"])
FACTS = (ANALYTICS_FACT, INVENTORY_FACT, FRAUD_FACT)


def replay_merges(
    store: TableStore,
    data_dir: str,
    fact: FactTable,
    run_times: Sequence[datetime],
    lookback: timedelta | None = None,
) -> DataFrame:
    """Load a fact's source files, replay a merge as of each of ``run_times``, then run a final merge as of now."""
    with store.transaction() as txn:
        EXPORTS.only(fact.kind).load_new(
            txn, read_table(store.spark, data_dir, "csv_records")
        )
    for run_no, run_time in enumerate([*run_times, None], start=1):
        with store.transaction() as txn:
            fact.merge(txn, LoadRun(run_no, run_time), lookback)
    return store.read(fact.table)


def filter_landed_before(raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    return raw_df.filter(col("landed_at") < timestamp_literal(cutoff))


def fct_analytics_incremental(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = MERGE_RUNS,
) -> DataFrame:
    """Incrementally merge summaries newer than the high-water mark into the analytics fact."""
    return replay_merges(TableStore(spark, home), data_dir, ANALYTICS_FACT, run_times)


def fct_inventory_incremental(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = MERGE_RUNS,
) -> DataFrame:
    """Incrementally merge newer summaries into the inventory fact, keyed on time and order count."""
    return replay_merges(TableStore(spark, home), data_dir, INVENTORY_FACT, run_times)


def fct_inventory_count_key(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = MERGE_RUNS,
    key: Sequence[str] = ("order_events",),
) -> DataFrame:
    """Merge the inventory summaries on an alternative key to show which windows would overwrite each other."""
    fact = replace(INVENTORY_FACT, table="fct_inventory_rekeyed", key=key)
    return replay_merges(TableStore(spark, home), data_dir, fact, run_times)


def fct_fraud_incremental(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = MERGE_RUNS,
) -> DataFrame:
    """Upsert each alert's latest record into the fraud fact if it is newer than the high-water mark."""
    return replay_merges(TableStore(spark, home), data_dir, FRAUD_FACT, run_times)


def fct_fraud_lookback(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = MERGE_RUNS,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Merge alerts with a lookback window to include late-arriving files without overwriting newer rows."""
    return replay_merges(
        TableStore(spark, home), data_dir, FRAUD_FACT, run_times, lookback
    )
