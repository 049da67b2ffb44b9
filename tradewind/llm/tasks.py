"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradewind.files import HadoopDirectory
from tradewind.session import new_work_dir

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "tradewind-tasks.zip"
_distribution_lock = Lock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_columns(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF and return the resulting column."""
    _prepare_session()
    return arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield columns in ``schema`` order."""
    arrow_schema = _prepare_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(columns), arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_schema(schema)

    def apply_to_group(group):
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    return df.groupBy(*group_keys).applyInArrow(apply_to_group, schema)


def slice_by_text_bytes(
    batches: Batches, max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text``, exceeding it by less than one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, end - start)


def slice_by_rows(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def iter_run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each run of rows with equal keys."""
    starts = find_run_starts(*keys).tolist()
    return zip(starts, [*starts[1:], len(keys[0])])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``values`` at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _prepare_arrow_schema(schema: str) -> pa.Schema:
    _prepare_session()
    return to_arrow_schema(StructType.fromDDL(schema))


def _prepare_session() -> None:
    """Default to small Arrow batches, since each task holds several off-heap, and ship the package to executors."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package so executors can import it without installing it. Spark already ships a submitted archive."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        staging_dir = HadoopDirectory(spark, new_work_dir(spark, "code"))
        staging_dir.publish_bytes(_ARCHIVE_NAME, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(staging_dir.path(_ARCHIVE_NAME))
        _contexts_with_package.add(spark.sparkContext)
