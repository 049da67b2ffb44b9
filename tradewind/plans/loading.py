"""Ingestion of landed CSV lines into raw tables, with a file ledger and a quarantine for malformed lines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tradewind.operators.joins import skew_join
from tradewind.schemas import EXPORT_KINDS, TIMESTAMP_NTZ
from tradewind.session import cached, run_in_parallel
from tradewind.sinks.store import StoreSnapshot, Transaction
from tradewind.sources.csv_records import (
    FILE_KEY,
    validate_lines,
    is_malformed,
    is_data_row,
    select_malformed_lines,
    typed_field,
    select_typed_records,
)


@dataclass(frozen=True)
class FileLoad:
    """A load that maps file kinds to raw tables and defines how malformed lines are handled.

    A malformed line goes to the quarantine table. With ``all_or_nothing``, the rest of its file is also
    excluded from the raw table. The ledger has a row for every file seen, loaded or not, and an additional
    row each time the file has grown.
    """

    raw_tables: Mapping[str, str]
    ledger: str
    quarantine: str
    all_or_nothing: bool = False

    def only(self, kind: str) -> FileLoad:
        return replace(self, raw_tables={kind: self.raw_tables[kind]})

    def load_new(self, txn: Transaction, lines: DataFrame) -> None:
        """Load the lines past each file's high-water mark in the ledger. Each line is parsed once."""
        if self.ledger in txn:
            high_water_marks = (
                txn.read(self.ledger)
                .groupBy(*FILE_KEY)
                .agg(F.max("last_line").alias("last_line"))
            )
            is_new = col("last_line").isNull() | (col("line_no") > col("last_line"))
            lines = (
                skew_join(lines, high_water_marks, FILE_KEY, "left")
                .filter(is_new)
                .select(*lines.columns)
            )
        kinds = list(self.raw_tables)
        validated = validate_lines(lines, kinds)
        with cached(
            validated.withColumn("line_text", when(is_malformed(), col("line_text")))
        ) as validated:
            if self._is_set_up(txn) and validated.isEmpty():
                return
            txn.append(self.ledger, self._account(validated))
            # Spark knows the stored ledger's size, so it can broadcast a small one and avoid shuffling the lines.
            failed_files = (
                txn.read(self.ledger)
                .filter(col("status") == "failed")
                .select(*FILE_KEY)
            )
            accepted = (
                skew_join(validated, failed_files, FILE_KEY, "left_anti")
                if self.all_or_nothing
                else validated
            )
            write_quarantine = partial(
                txn.append, self.quarantine, select_malformed_lines(validated, kinds)
            )
            run_in_parallel(
                txn.spark,
                [
                    write_quarantine,
                    *(partial(self._store, txn, accepted, kind) for kind in kinds),
                ],
            )

    def reload(self, txn: Transaction, lines: DataFrame) -> None:
        """Run a full refresh: drop the raw, ledger and quarantine tables, then load every file."""
        for table in (*self.raw_tables.values(), self.ledger, self.quarantine):
            txn.drop(table)
        self.load_new(txn, lines)

    def accounts(self, snapshot: StoreSnapshot) -> DataFrame:
        """Aggregate the ledger into one load summary per file."""
        return (
            snapshot.read(self.ledger)
            .groupBy(*FILE_KEY)
            .agg(
                when(bool_or(col("status") == "failed"), "failed")
                .otherwise("loaded")
                .alias("status"),
                *(
                    F.sum(name).alias(name)
                    for name in ("records", "bad_records", "loaded_rows")
                ),
                *(F.min(name).alias(name) for name in ("first_bad_line", "min_time")),
                F.max("max_time").alias("max_time"),
            )
        )

    def _store(self, txn: Transaction, accepted: DataFrame, kind: str) -> None:
        partition_time_col = "timestamp" if kind in EXPORT_KINDS else None
        txn.append(
            self.raw_tables[kind],
            select_typed_records(accepted, kind),
            partition_time_col,
        )

    def _is_set_up(self, txn: Transaction) -> bool:
        return all(table in txn for table in self.raw_tables.values())

    def _account(self, validated: DataFrame) -> DataFrame:
        bad_records = count_if(is_malformed())
        is_rejected = lit(self.all_or_nothing) & (bad_records > 0)
        return validated.groupBy(*FILE_KEY).agg(
            when(is_rejected, "failed").otherwise("loaded").alias("status"),
            count_if(is_data_row()).alias("records"),
            bad_records.alias("bad_records"),
            when(is_rejected, 0)
            .otherwise(count_if("well_formed"))
            .alias("loaded_rows"),
            F.min(when(is_malformed(), col("line_no"))).alias("first_bad_line"),
            F.min(_record_time()).alias("min_time"),
            F.max(_record_time()).alias("max_time"),
            F.max("line_no").alias("last_line"),
        )


def _record_time() -> Column:
    return when(
        col("file_kind").isin(*EXPORT_KINDS) & col("well_formed"),
        typed_field(0, TIMESTAMP_NTZ),
    )
