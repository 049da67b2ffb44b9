"""Spark session setup and the shared working directory for intermediate job data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradewind.files import HadoopDirectory

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is reused by only a few actions, so compression costs more time than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed when decoding wide messages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default config. Master and resources normally come from spark-submit."""
    builder = SparkSession.builder.appName("tradewind").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tradewind-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, scoped to this application."""
    return f"{get_shared_dir(spark)}/tradewind/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet at a new ``path``, by default in the shared directory, and read them back.

    This truncates the lineage in a way that survives executor loss, prevents recomputation of
    non-deterministic values, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_work_dir(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for intermediate results, and delete its files on exit."""
    scratch_dir = HadoopDirectory(spark, new_work_dir(spark, "scratch"))
    try:
        yield lambda rows: materialize(rows, scratch_dir.path(uuid.uuid4().hex))
    finally:
        scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]
