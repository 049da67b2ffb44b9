"""Incremental writes to tables with a time column, at a cost proportional to the size of the change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tradewind.functions.times import EPOCH, to_epoch_seconds
from tradewind.session import cached
from tradewind.sinks.store import StoreSnapshot, Transaction, collect_partition_days

UPDATES_BEFORE_FOLDING = 32

# Spark supports Parquet data skipping on numeric columns, but not on TIMESTAMP_NTZ.
EPOCH_SECOND = "epoch_second"


def upsert_by_day(
    txn: Transaction, table: str, df: DataFrame, key: Sequence[str], by_day: str
) -> None:
    """Upsert rows by rewriting the day partitions with matching keys. ``key`` must include ``by_day``.

    Suitable for tables with a bounded number of rows per day, such as one row per window.
    """
    if table not in txn:
        txn.append(table, df, by_day)
        return
    with cached(df):
        incoming_keys = df.select(*key)
        if not (days := collect_partition_days(df, by_day)):
            return
        if affected_days := collect_partition_days(
            txn.read(table, days).join(incoming_keys, list(key), "left_semi"), by_day
        ):
            unmatched = txn.read(table, affected_days).join(
                incoming_keys, list(key), "left_anti"
            )
            txn.replace_days(table, affected_days, unmatched.unionByName(df))
        else:
            txn.append(table, df, by_day)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of any size that supports upserts without a scan or rewrite on every write.

    An upsert only appends to ``<name>_updates``. The view ``<name>`` returns each key's rows from its latest
    upsert, falling back to ``<name>_base``. Null keys never match. Every ``UPDATES_BEFORE_FOLDING`` upserts,
    the updates are compacted into the affected day partitions of the base table.
    """

    name: str
    key: Sequence[str]
    by_day: str

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    @property
    def updates(self) -> str:
        return f"{self.name}_updates"

    def read(self, tables: StoreSnapshot) -> DataFrame:
        base = tables.read(self.base)
        return (
            self.current(base, tables.read(self.updates))
            if self.updates in tables
            else base
        )

    def overwrite(self, txn: Transaction, df: DataFrame) -> None:
        txn.overwrite(self.base, df, self.by_day)
        self._forget_updates(txn)

    def insert(self, txn: Transaction, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        txn.append(self.base, df, self.by_day)
        self.define_view(txn)

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        if self.base not in txn:
            self.insert(txn, df)
            return
        update_no = txn.notes[self.updates] = txn.notes.get(self.updates, 0) + 1
        versioned = df.select(
            *txn.schema(self.base).names, lit(update_no).alias("update_no")
        )
        txn.append(self.updates, versioned, self.by_day)
        self.define_view(txn)
        if update_no >= UPDATES_BEFORE_FOLDING:
            self.fold(txn)

    def fold(self, txn: Transaction) -> None:
        updates = txn.read(self.updates)
        earliest = self.earliest_affected(updates)
        candidates = (
            txn.read_since(self.base, earliest) if earliest else txn.read(self.base)
        )
        affected_days = collect_partition_days(
            candidates.join(
                updates.select(*self.key).distinct(), list(self.key), "left_semi"
            ),
            self.by_day,
        )
        txn.replace_days(
            self.base,
            affected_days,
            self.current(txn.read(self.base, affected_days), updates),
        )
        self._forget_updates(txn)

    def current(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return base.sparkSession.sql(
            self._latest_per_key(), **{self.base: base, self.updates: updates}
        )

    def earliest_affected(self, updates: DataFrame) -> datetime | None:
        """Return the earliest timestamp the updates can affect, or None if there is no known lower bound."""
        return (
            updates.agg(F.min(self.by_day)).first()[0]
            if self.by_day in self.key
            else None
        )

    def define_view(self, txn: Transaction) -> None:
        txn.views[self.name] = (
            self._latest_per_key() if self.updates in txn else f"TABLE {{{self.base}}}"
        )

    def _latest_per_key(self) -> str:
        return f"""
            SELECT * EXCEPT (update_no)
            FROM (SELECT *, 0 AS update_no FROM {{{self.base}}} UNION ALL SELECT * FROM {{{self.updates}}}) AS kept
            LEFT ANTI JOIN (
                SELECT {", ".join(self.key)}, max(update_no) AS last_no FROM {{{self.updates}}} GROUP BY ALL
            ) AS updated
            ON {" AND ".join(f"kept.{column} = updated.{column}" for column in self.key)} AND update_no < last_no"""

    def _forget_updates(self, txn: Transaction) -> None:
        txn.drop(self.updates)
        txn.notes.pop(self.updates, None)
        self.define_view(txn)


@dataclass(frozen=True)
class AggregatingTable(MergeOnReadTable):
    """A merge-on-read table that aggregates each key's existing and new rows with an order-independent ``combine``."""

    combine: Callable[[DataFrame], DataFrame]

    def current(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        updated_keys = updates.select(*self.key).distinct()
        unmatched, matched = (
            base.join(updated_keys, list(self.key), how)
            for how in ("left_anti", "left_semi")
        )
        return unmatched.unionByName(
            self.combine(matched.unionByName(updates.drop("update_no")))
        )

    def define_view(self, txn: Transaction) -> None:
        """No-op: ``combine`` is not SQL and cannot back a view. Use ``read`` to query this table."""


def read_overlapping_rows(
    tables: StoreSnapshot,
    table: str,
    df: DataFrame,
    by_day: str,
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Read rows written by ``insert_if_absent`` within ``margin`` of the time range of ``df``, at second granularity."""
    start, end = (
        df.agg(F.min(by_day), F.max(by_day)).first()
        if table in tables
        else (None, None)
    )
    if start is None:
        return df.limit(0)
    start, end = start - margin, end + margin
    days = [
        day
        for day in tables.days(table)
        if start.date().isoformat() <= day <= end.date().isoformat()
    ]
    epoch_bounds = (
        (timestamp - EPOCH) // timedelta(seconds=1) for timestamp in (start, end)
    )
    return (
        tables.read(table, days)
        .filter(col(EPOCH_SECOND).between(*epoch_bounds))
        .drop(EPOCH_SECOND)
    )


def insert_if_absent(
    txn: Transaction, table: str, df: DataFrame, key: Sequence[str], by_day: str
) -> DataFrame:
    """Deduplicate and insert the rows whose key is not yet in the table, and return them as stored.

    Rows that share a key must be identical and have a non-null timestamp. A duplicate then has the same
    timestamp as its original, so nothing older than ``df`` is scanned, regardless of the table's history.
    """
    new_rows = df.distinct().join(
        read_overlapping_rows(txn, table, df, by_day).select(*key),
        list(key),
        "left_anti",
    )
    epoch_second = floor(to_epoch_seconds(col(by_day))).cast("bigint")
    txn.append(table, new_rows.withColumn(EPOCH_SECOND, epoch_second), by_day)
    return txn.read_added(table).drop(EPOCH_SECOND)
