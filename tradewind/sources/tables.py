"""Batch and streaming readers for the input tables.

A table is ``<data_dir>/<name>.parquet``: a single Parquet file, or a directory to which files are added.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tradewind.files import HadoopDirectory
from tradewind.schemas import TABLE_SCHEMAS

_BATCH_BYTES_PER_PARTITION = 256 * 2**20


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Return a few status rows in a single partition. Unlike ``createDataFrame``, this starts no Python workers."""
    parsed = from_json(
        lit(json.dumps(rows, default=datetime.isoformat)),
        ArrayType(schema),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema. With ``missing_ok``, return an empty DataFrame if it does not exist."""
    if missing_ok and not HadoopDirectory(spark, data_dir).exists(f"{name}.parquet"):
        return empty_table(spark, TABLE_SCHEMAS[name])
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*TABLE_SCHEMAS[name].names)
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark ignores files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "365000d")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under a path as a stream.

    Each micro-batch is limited to ``files_per_batch`` files, or by default to a size proportional to the
    number of shuffle partitions, so a large backlog is processed and committed incrementally.
    """
    reader = file_stream_reader(spark).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        reader = reader.option(
            "maxBytesPerTrigger", shuffle_partitions * _BATCH_BYTES_PER_PARTITION
        )
    return reader.parquet(path, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream."""
    location = f"{name}.parquet"
    if HadoopDirectory(spark, data_dir).is_file(location):
        # The file source only accepts a directory or a glob, so wrap the file name in braces to make it a glob.
        location = f"{{{location}}}"
    return stream_parquet(
        spark, f"{data_dir}/{location}", TABLE_SCHEMAS[name], files_per_batch
    )
