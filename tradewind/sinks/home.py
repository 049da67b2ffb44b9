"""A job's home directory: its table store, and file exports for downstream consumers kept in sync with it."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, regexp_extract

from tradewind.files import HadoopDirectory
from tradewind.session import cached, new_work_dir
from tradewind.sinks.store import TableStore, Transaction

# Data replaced by a run stays readable for this many subsequent commits.
RETAINED_VERSIONS = 100

# Matches the cycle directory and file name at the end of an exported file's path.
CYCLE_FILE_PATTERN = r"/(cycle=(\d+)/[^/]+)$"

Writer = Callable[[DataFrame, str], None]


class JobHome:
    """A job's output root. ``tables`` holds its store; other directories hold exports, one subdirectory per cycle."""

    def __init__(self, spark: SparkSession, home: str | None = None):
        """Open ``home`` with its existing state, or a new job home in the shared directory."""
        self.spark = spark
        self.home = HadoopDirectory(spark, home or new_work_dir(spark, "job"))
        self.store = TableStore(spark, self.home.path("tables"))
        self._writing = threading.RLock()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction on the job's tables, and publish its staged exports after it commits."""
        with self._writing:
            with self.store.transaction() as txn:
                self._deliver(txn.notes.get("exports", {}))
                yield txn
            self._deliver(txn.notes.get("exports", {}))
            self.store.free_replaced(RETAINED_VERSIONS)

    def export(
        self,
        txn: Transaction,
        folder: str,
        df: DataFrame,
        writer: Writer,
        superseded_files: Sequence[str] = (),
    ) -> None:
        """Stage an export cycle for ``folder``, unless ``df`` is empty. It becomes visible only if ``txn`` commits.

        The ``superseded_files`` are then archived in ``_superseded`` and are no longer read.
        """
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        observation = Observation()
        writer(
            df.observe(observation, count("*").alias("rows")),
            self.home.path(staging_dir),
        )
        if observation.get["rows"]:
            export = {
                "draft": staging_dir,
                "cycle": txn.version,
                "superseded": list(superseded_files),
            }
            txn.notes.setdefault("exports", {})[folder] = export
        else:
            self.home.remove(staging_dir)

    def export_in_place(
        self,
        txn: Transaction,
        folder: str,
        df: DataFrame,
        writer: Writer,
        exported_df: DataFrame,
        key: Column,
    ) -> None:
        """Upsert ``df`` into ``folder``, matching on non-null ``key``. ``exported_df`` must be a scan of ``folder``.

        Files are immutable, so this is copy-on-write: a file with a matching row is superseded, and its
        unmatched rows are rewritten into the new cycle.
        """
        file_col = regexp_extract("_metadata.file_path", CYCLE_FILE_PATTERN, 1).alias(
            "_file"
        )
        existing_df = exported_df.select(*df.columns, file_col, key.alias("_key"))
        with cached(df):
            keys_df = df.select(key.alias("_key")).distinct()
            matched_files = [
                name
                for (name,) in existing_df.join(keys_df, "_key", "left_semi")
                .select("_file")
                .distinct()
                .collect()
            ]
            unmatched_df = (
                existing_df.filter(col("_file").isin(matched_files))
                .join(keys_df, "_key", "left_anti")
                .select(*df.columns)
            )
            self.export(txn, folder, df.union(unmatched_df), writer, matched_files)

    def folder(self, name: str) -> str:
        """Return an output directory's path, creating it if needed so consumers can start before the first export."""
        self.home.create(name)
        return self.home.path(name)

    def _deliver(self, exports: dict[str, dict]) -> None:
        """Publish staged exports, including any left by a run that crashed between committing and publishing."""
        for folder, export in exports.items():
            if not self.home.exists(export["draft"]):
                continue
            for file in filter(
                self.home.exists, (f"{folder}/{name}" for name in export["superseded"])
            ):
                self.home.create(dirname(f"_superseded/{file}"))
                self.home.publish(file, f"_superseded/{file}")
            self.home.create(folder)
            self.home.publish(export["draft"], f"{folder}/cycle={export['cycle']:012d}")
