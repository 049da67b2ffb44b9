"""Partitioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a failed overwrite leaves a table incomplete. Here Spark writes
every change to new partitions, ``<table>/stored_write=<id>/stored_day=<day>``, and a small versioned
JSON manifest then lists the partitions of each table. Until that manifest exists, readers see the
previous snapshot. The manifest also holds view definitions and job metadata (``notes``), such as the
last micro-batch applied, so both are always consistent with the data.

A table can be partitioned by the date of a timestamp column, ``by_day``. Appended rows go to the
``recent`` partition without a shuffle, and move to daily partitions when they are next rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from tradewind.files import HadoopDirectory
from tradewind.functions.times import timestamp_literal
from tradewind.schemas import STRING, make_schema
from tradewind.session import run_in_parallel, new_work_dir
from tradewind.sources.tables import empty_table

DAY_COLUMN = "stored_day"
PARTITION_SCHEMA = make_schema(stored_write=STRING, stored_day=STRING)
RECENT_PARTITION = "recent"
UNDATED_PARTITION = "undated"

_VERSIONS_DIR = "_versions"


def day_partition_value(timestamp_col: str) -> Column:
    """Return the day partition value for a timestamp column, or ``undated`` if the timestamp is null."""
    return coalesce(
        col(timestamp_col).cast("date").cast("string"), lit(UNDATED_PARTITION)
    )


def collect_partition_days(df: DataFrame, timestamp_col: str) -> set[str]:
    """Collect the distinct day partition values of ``df``. The result size is bounded by the date range."""
    return set(df.agg(collect_set(day_partition_value(timestamp_col))).first()[0])


@dataclass
class TableMetadata:
    """A table's schema, partitioning timestamp column and committed partition directories."""

    schema: dict
    by_day: str | None
    folders: list[str] = field(default_factory=list)


class StoreSnapshot:
    """A store's tables, views and job metadata at one version."""

    def __init__(
        self,
        root: HadoopDirectory,
        version: int,
        contents: dict[str, TableMetadata],
        views: dict[str, str],
        notes: dict,
    ):
        self.spark = root.spark
        self.root = root
        self.version = version
        self.contents = contents
        self.views = views
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.contents or name in self.views

    def __iter__(self) -> Iterator[str]:
        return iter(sorted([*self.contents, *self.views]))

    def schema(self, name: str) -> StructType:
        return (
            self.read(name).schema
            if name in self.views
            else StructType.fromJson(self.contents[name].schema)
        )

    def days(self, table: str) -> list[str]:
        """Return a table's partition dates, oldest first."""
        return sorted(
            set(map(_parse_partition_day, self.contents[table].folders))
            - {RECENT_PARTITION, UNDATED_PARTITION}
        )

    def folders(self, table: str, days: Collection[str] | None = None) -> list[str]:
        """Return a table's partition directories, optionally pruned to ``days`` plus the ``recent`` partition."""
        folders = self.contents[table].folders
        return [
            folder
            for folder in folders
            if days is None
            or _parse_partition_day(folder) in days
            or _parse_partition_day(folder) == RECENT_PARTITION
        ]

    def read(self, name: str, days: Collection[str] | None = None) -> DataFrame:
        """Read a view or table. For a table, ``days`` limits the scan to those partitions plus ``recent``."""
        if name in self.views:
            referenced_tables = {
                table: self.read(table)
                for table in self.contents
                if f"{{{table}}}" in self.views[name]
            }
            return self.spark.sql(self.views[name], **referenced_tables)
        if name not in self:
            raise LookupError(f"there is no table {name} in {self.root.path()}")
        df = self._scan(name, self.folders(name, days))
        return (
            df
            if days is None
            else df.filter(col(DAY_COLUMN).isin(*days, RECENT_PARTITION))
        ).drop(*PARTITION_SCHEMA.names)

    def read_since(self, table: str, start_time: datetime) -> DataFrame:
        days = [day for day in self.days(table) if day >= start_time.date().isoformat()]
        return self.read(table, days).filter(
            col(self.contents[table].by_day) >= timestamp_literal(start_time)
        )

    def latest_time(self, table: str) -> datetime | None:
        return (
            self.read(table, self.days(table)[-1:])
            .agg(F.max(self.contents[table].by_day))
            .first()[0]
        )

    def register_views(self) -> None:
        """Register every table and view as a temp view for this session's ``spark.sql`` and ``spark.table``."""
        for name in self:
            self.read(name).createOrReplaceTempView(name)

    def _scan(self, table: str, folders: Collection[str]) -> DataFrame:
        schema = StructType([*self.schema(table), *PARTITION_SCHEMA])
        reader = self.spark.read.schema(schema).option(
            "basePath", self.root.path(table)
        )
        return (
            reader.parquet(*map(self.root.path, folders))
            if folders
            else empty_table(self.spark, schema)
        )


class Transaction(StoreSnapshot):
    """The uncommitted next version of a store. It reads its own writes; different tables may be written concurrently.

    To define a view, add its SQL to ``views``, referencing each source table with a ``{table}`` placeholder.
    """

    def __init__(self, base: StoreSnapshot):
        super().__init__(
            base.root,
            base.version + 1,
            *deepcopy((base.contents, base.views, base.notes)),
        )
        self.written: set[str] = set()
        self._base = base

    @property
    def changed(self) -> bool:
        return (self.contents, self.views, self.notes) != (
            self._base.contents,
            self._base.views,
            self._base.notes,
        )

    def claim(self, owner: str) -> None:
        """Reserve the store for one job or warehouse, so that no other can overwrite a table of the same name."""
        if self.notes.setdefault("owner", owner) != owner:
            raise ValueError(
                f"{self.root.path()} is the home of {self.notes['owner']}, not of {owner}"
            )

    def read_added(self, table: str) -> DataFrame:
        """Read only the rows that this transaction has written to a table."""
        return self._scan(
            table, sorted(self.written.intersection(self.folders(table)))
        ).drop(*PARTITION_SCHEMA.names)

    def append(self, table: str, df: DataFrame, by_day: str | None = None) -> None:
        """Append rows to a table, creating it if needed."""
        if (
            self.contents.setdefault(
                table, TableMetadata(df.schema.jsonValue(), by_day)
            ).by_day
            != by_day
        ):
            raise ValueError(
                f"{table} has another time column; overwrite it to change that"
            )
        self._write(table, df, RECENT_PARTITION)

    def overwrite(self, table: str, df: DataFrame, by_day: str | None = None) -> None:
        """Create or replace a table."""
        self.contents[table] = TableMetadata(df.schema.jsonValue(), by_day)
        self.replace_days(table, [], df)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables concurrently, without date partitioning."""
        run_in_parallel(
            self.spark,
            [partial(self.overwrite, table, df) for table, df in tables.items()],
        )

    def replace_days(self, table: str, days: Collection[str], df: DataFrame) -> None:
        """Replace the rows returned by ``read(table, days)`` with ``df``, which may contain rows for any date."""
        metadata = self.contents[table]
        replaced_folders = set(self.folders(table, days))
        metadata.folders = [
            folder for folder in metadata.folders if folder not in replaced_folders
        ]
        self._write(table, df, None if metadata.by_day else UNDATED_PARTITION)

    def drop(self, table: str) -> None:
        self.contents.pop(table, None)

    def _write(self, table: str, df: DataFrame, partition: str | None) -> None:
        """Write ``df`` to the given partition, or partition it by day if none is given."""
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in self.schema(table)
        }:
            raise ValueError(f"{table} has other columns; overwrite it to change them")
        write_dir = f"{table}/stored_write={uuid.uuid4().hex}"
        if partition:
            folders = [f"{write_dir}/{DAY_COLUMN}={partition}"]
            df.write.parquet(self.root.path(folders[0]))
        else:
            # Rebalancing coalesces a small daily partition into one file and splits a skewed one across tasks.
            rebalanced_df = df.withColumn(
                DAY_COLUMN, day_partition_value(self.contents[table].by_day)
            ).hint("rebalance", DAY_COLUMN)
            rebalanced_df.write.partitionBy(DAY_COLUMN).parquet(
                self.root.path(write_dir)
            )
            folders = [
                f"{write_dir}/{child}"
                for child in self.root.children(write_dir)
                if child.startswith(DAY_COLUMN)
            ]
        self.written.update(folders)
        self.contents[table].folders += folders


class TableStore:
    """A directory of versioned tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the store at ``path``, or a new one in the shared directory."""
        self.spark = spark
        self._root = HadoopDirectory(spark, path or new_work_dir(spark, "tables"))
        self._known_version = 0
        # Paths written by this instance: those still referenced, and those replaced by each later commit.
        self._own: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def latest(self) -> StoreSnapshot:
        version = self._known_version = self._find_latest_version()
        manifest = (
            json.loads(self._root.read_text(_version_file(version))) if version else {}
        )
        contents = {
            table: TableMetadata(**fields)
            for table, fields in manifest.get("tables", {}).items()
        }
        return StoreSnapshot(
            self._root,
            version,
            contents,
            manifest.get("views", {}),
            manifest.get("notes", {}),
        )

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all changes made in the block. Nothing is committed if the block raises.

        Raises ``FileExistsError`` if a concurrent writer committed first.
        """
        txn = Transaction(self.latest())
        yield txn
        if not txn.changed:
            return
        manifest_path = _version_file(txn.version)
        manifest = {"tables": txn.contents, "views": txn.views, "notes": txn.notes}
        self._root.publish_text(manifest_path, json.dumps(manifest, default=vars))
        self._known_version = txn.version

        owned_paths = self._own | txn.written | {manifest_path}
        self._own = owned_paths & {
            manifest_path,
            *(folder for table in txn.contents for folder in txn.folders(table)),
        }
        referenced_parents = set(map(dirname, self._own))
        self._replaced.append(
            {
                name if dirname(name) in referenced_parents else dirname(name)
                for name in owned_paths - self._own
            }
        )

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace one table and return a DataFrame over the committed data."""
        with self.transaction() as txn:
            txn.overwrite(table, df)
        return txn.read(table)

    def free_replaced(self, spared_versions: int = 0) -> None:
        """Delete files this instance wrote and replaced, retaining the last ``spared_versions`` for active readers."""
        while len(self._replaced) > spared_versions:
            for name in self._replaced.popleft():
                self._root.remove(name)

    def _find_latest_version(self) -> int:
        """Return the latest version, listing the manifests only if the cached version is stale."""
        known_manifest = _version_file(self._known_version)
        next_manifest = _version_file(self._known_version + 1)
        if self._root.exists(known_manifest) and not self._root.exists(next_manifest):
            return self._known_version
        names = (
            self._root.children(_VERSIONS_DIR)
            if self._root.exists(_VERSIONS_DIR)
            else []
        )
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:012d}.json"
