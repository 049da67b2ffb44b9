"""Type 2 slowly changing dimensions (SCD2): every version of a row with its validity interval."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, lit, md5, struct, when

from tradewind.functions.times import timestamp_literal
from tradewind.schemas import TIMESTAMP_NTZ
from tradewind.sinks.store import UNDATED_PARTITION, StoreSnapshot, Transaction


def write_scd2_snapshot(
    txn: Transaction,
    table: str,
    source: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    run_time: datetime,
) -> None:
    """Merge a snapshot of ``source`` at ``run_time`` into an SCD2 table. Expects one row per non-null key.

    A new key opens a version. If a key's ``tracked_columns`` differ from its current version (using
    null-safe equality), that version is closed and a new one is opened. Keys missing from the source stay
    open. A run at or before the last run time is a no-op.

    The table is partitioned by ``valid_to``, so closed versions are never read or written again.
    """
    if has_snapshot_since(txn, table, run_time):
        return
    incoming = _open_versions(source, key, run_time)
    if table in txn:
        txn.replace_days(
            table,
            [UNDATED_PARTITION],
            _merge_scd2_versions(
                txn.read(table, [UNDATED_PARTITION]), incoming, key, tracked_columns
            ),
        )
    else:
        txn.append(table, incoming, by_day="valid_to")
    txn.notes[f"{table}.last_run"] = run_time.isoformat()


def has_snapshot_since(tables: StoreSnapshot, table: str, run_time: datetime) -> bool:
    """Return whether the SCD2 table has a snapshot taken at or after ``run_time``."""
    return table in tables and run_time <= datetime.fromisoformat(
        tables.notes[f"{table}.last_run"]
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    not_expired = col("valid_to").isNull() | (
        col("valid_to") > timestamp_literal(timestamp)
    )
    return history.filter(
        (col("valid_from") <= timestamp_literal(timestamp)) & not_expired
    )


def _merge_scd2_versions(
    current: DataFrame, incoming: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the current versions, closed if superseded, plus the new versions, using a single join."""
    non_key_columns = incoming.drop(key).columns
    old, new = col("old"), col("new")
    joined = current.select(key, struct(*non_key_columns).alias("old")).join(
        incoming.select(key, struct(*non_key_columns).alias("new")), key, "full"
    )
    equality_checks = [
        old[name].eqNullSafe(new[name]) for name in tracked_columns if name != key
    ]
    is_new_version = new.isNotNull() & ~reduce(
        operator.and_, equality_checks, old.isNotNull()
    )
    versions = array(
        old.withField("valid_to", when(is_new_version, new["valid_from"])),
        when(is_new_version, new),
    )
    exploded = joined.select(key, explode(versions).alias("version")).filter(
        col("version").isNotNull()
    )
    return exploded.select(key, "version.*")


def _open_versions(source: DataFrame, key: str, run_time: datetime) -> DataFrame:
    return source.withColumns(
        {
            "scd_id": md5(
                concat_ws("|", key, lit(run_time.isoformat(" ", "milliseconds")))
            ),
            "updated_at": timestamp_literal(run_time),
            "valid_from": timestamp_literal(run_time),
            "valid_to": lit(None).cast(TIMESTAMP_NTZ),
        }
    )
