"""Declarative data quality tests that validate columns and expose the failing rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from tradewind.operators.joins import union_all
from tradewind.sinks.store import StoreSnapshot


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(col(column).isNull())


def repeated_values(rows: DataFrame, column: str, *details: Column) -> DataFrame:
    """Return each duplicated non-null value with its ``n_records`` count and any ``details`` aggregates."""
    counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_records"), *details)
    )
    return counts.filter(col("n_records") > 1)


_CHECKS_BY_KIND = {"not_null": null_rows, "unique": repeated_values}


@dataclass(frozen=True)
class Expectation:
    """A data quality test on one column. ``kind`` is ``not_null`` or ``unique``."""

    table: str
    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in _CHECKS_BY_KIND:
            raise ValueError(
                f"unknown kind of test {self.kind!r}; choose from {sorted(_CHECKS_BY_KIND)}"
            )

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}"

    def applies_to(self, snapshot: StoreSnapshot) -> bool:
        return (
            self.table in snapshot and self.column in snapshot.schema(self.table).names
        )

    def failing_rows(self, snapshot: StoreSnapshot) -> DataFrame:
        """Return the failures: rows with nulls for ``not_null``, duplicated values for ``unique``."""
        return _CHECKS_BY_KIND[self.kind](snapshot.read(self.table), self.column)


def run_expectations(
    snapshot: StoreSnapshot, expectations: Iterable[Expectation]
) -> DataFrame:
    """Report every test as ``pass`` or ``fail``, or as ``error`` if its table or column is missing.

    Failing rows are registered as a temp view named after the test, such as ``not_null_fct_fraud_user_id``.
    """
    failures = col("failures")
    status = when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    return union_all(
        _count_failures(snapshot, expectation) for expectation in expectations
    ).withColumn("status", status)


def profile_tables(snapshot: StoreSnapshot, table_names: Iterable[str]) -> DataFrame:
    """Return each table's row count and its total null count across all columns."""
    return union_all(_profile_table(snapshot.read(name), name) for name in table_names)


def _profile_table(rows: DataFrame, table: str) -> DataFrame:
    null_cells = expr(
        " + ".join(f"count_if(`{name}` IS NULL)" for name in rows.columns)
    )
    return rows.agg(
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        null_cells.alias("null_cells"),
    )


def _count_failures(snapshot: StoreSnapshot, expectation: Expectation) -> DataFrame:
    if expectation.applies_to(snapshot):
        failing_rows = expectation.failing_rows(snapshot)
        failing_rows.createOrReplaceTempView(expectation.name)
        failure_count_df = failing_rows.agg(count("*").alias("failures"))
    else:
        failure_count_df = snapshot.spark.range(1).select(
            lit(None).cast("bigint").alias("failures")
        )
    return failure_count_df.select(
        lit(expectation.table).alias("table_name"),
        lit(expectation.column).alias("column_name"),
        lit(expectation.kind).alias("test_name"),
        "failures",
    )
