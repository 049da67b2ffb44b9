"""Incremental ingestion of landed CSV files: the library's own exports, and external files that may still grow."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tradewind.functions.amounts import zero_if_null
from tradewind.functions.times import to_utc_ntz
from tradewind.operators.joins import skew_join
from tradewind.schemas import (
    EXPORT_KINDS,
    CSV_SCHEMAS,
    STRING,
    TABLE_SCHEMAS,
    make_schema,
)
from tradewind.session import Materializer, cached
from tradewind.sinks.home import CYCLE_FILE_PATTERN
from tradewind.sinks.store import Transaction
from tradewind.sources.csv_files import READ_OPTIONS
from tradewind.sources.tables import empty_table, file_stream_reader

log = logging.getLogger(__name__)

_LISTED_FILES_TABLE = "listed_files"
_INGESTED_LINES_TABLE = "taken_lines"
_RECORD_IDS_PER_LOAD = 2**40
_BYTE_ORDER_MARK_BYTES = 3


def stream_export(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Stream an exporter's output directory. Its files are complete and may contain multiline fields.

    Valid records are parsed into a struct column named after ``kind``; corrupt ones go to ``malformed_line``.
    ``record_id`` is the export cycle number, so a correction takes precedence over the original record.
    Files superseded before they are read are skipped, since a later file contains their windows.
    """
    schema = StructType([*CSV_SCHEMAS[kind], *make_schema(malformed_line=STRING)])
    reader = (
        file_stream_reader(spark)
        .schema(schema)
        .options(**READ_OPTIONS, columnNameOfCorruptRecord="malformed_line")
    )
    cycle = regexp_extract("_metadata.file_path", CYCLE_FILE_PATTERN, 2).try_cast(
        "bigint"
    )
    records_df = reader.option("ignoreMissingFiles", True).csv(
        path, recursiveFileLookup=True
    )
    record_struct = struct(*CSV_SCHEMAS[kind].names).alias(kind)
    return records_df.select(
        *_lineage_columns(kind),
        cycle.alias("record_id"),
        record_struct,
        "malformed_line",
    )


def is_from_exporter() -> Column:
    """Return whether a row's ``file_name`` matches the naming pattern of the library's exporters."""
    return col("file_name").rlike(CYCLE_FILE_PATTERN)


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` of the files under a path, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(path).drop("content")


def register_changed_files(
    txn: Transaction, table: str, listing_df: DataFrame
) -> list[str]:
    """Record new or changed files in a tracking table and return their paths, glob-escaped for Spark's readers."""
    with cached(
        listing_df.join(txn.read(table), listing_df.columns, "left_anti")
        if table in txn
        else listing_df
    ) as changed_df:
        paths = [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", row.path)
            for row in changed_df.select("path").collect()
        ]
        if paths:
            txn.append(table, changed_df)
    return paths


def read_new_files(txn: Transaction, data_dir: str, table: str) -> DataFrame:
    """Read the files of an input table that are new or have changed since they were last ingested."""
    spark, schema = txn.spark, TABLE_SCHEMAS[table]
    paths = register_changed_files(
        txn, f"{table}_files", list_files(spark, f"{data_dir}/{table}.parquet", "*")
    )
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else empty_table(spark, schema)
    )


def ingest_new_lines(
    txn: Transaction, landing_dir: str, kinds: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Return the lines under ``landing_dir`` that have not been ingested yet, in the ``csv_records`` schema.

    A file's kind comes from its file or directory name. Each line is one record, so a line truncated inside
    quotes cannot corrupt others. Exports may still be growing, so an unterminated last line is deferred
    to a later run. Only new files and files whose size changed are read. Record IDs increase in landing order.
    """
    spark = txn.spark
    last_kind_pattern = f".*({'|'.join(kinds)})"
    listing_df = list_files(spark, landing_dir, "*.csv").filter(
        col("path").rlike(last_kind_pattern)
    )
    if not (
        paths := register_changed_files(
            txn, _LISTED_FILES_TABLE, listing_df.select("path", "length")
        )
    ):
        return empty_table(spark, TABLE_SCHEMAS["csv_records"])
    lines_df = materialize(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            *_lineage_columns(
                regexp_extract("_metadata.file_path", last_kind_pattern, 1)
            ),
            "_metadata.file_size",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("position"),
            "value",
        )
    )
    offsets_df = materialize(_compute_block_offsets(txn, lines_df))
    txn.append(
        _INGESTED_LINES_TABLE,
        offsets_df.select("file_name", col("ended").alias("taken")).distinct(),
    )
    if truncated_file := offsets_df.filter(col("ended") < col("taken")).first():
        log.warning(
            "%s has fewer lines than were taken from it. Files may only grow.",
            truncated_file.file_name,
        )

    text, position = col("value"), col("position")
    columns = {
        "record_id": position + col("id_shift") + txn.version * _RECORD_IDS_PER_LOAD,
        "line_no": position + col("line_shift"),
        "line_text": when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
            text
        ),
    }
    numbered_df = skew_join(
        lines_df, offsets_df, ["file_name", "file_block_start"]
    ).withColumns(columns)
    is_new = col("line_no").between(col("taken") + 1, col("ended"))
    return numbered_df.filter(is_new).select(*TABLE_SCHEMAS["csv_records"].names)


def _compute_block_offsets(txn: Transaction, lines_df: DataFrame) -> DataFrame:
    """Compute per-block offsets that map positions to line numbers and record IDs, and the line range to ingest."""
    blocks_df = lines_df.groupBy(
        "file_kind", "file_name", "landed_at", "file_size", "file_block_start"
    ).agg(
        count("*").alias("lines"),
        F.sum(octet_length("value") + 1).alias("bytes"),
        F.max("position").alias("last_position"),
    )
    if _INGESTED_LINES_TABLE in txn:
        high_water_marks_df = (
            txn.read(_INGESTED_LINES_TABLE)
            .groupBy("file_name")
            .agg(F.max("taken").alias("taken"))
        )
        blocks_df = blocks_df.join(high_water_marks_df, "file_name", "left")
    else:
        blocks_df = blocks_df.withColumn("taken", lit(0))

    # There is only one row per input split here, so the unpartitioned window is cheap.
    file_window = Window.partitionBy("file_name")
    global_window = Window.orderBy("landed_at", "file_name", "file_block_start")
    ends_with_newline = (col("file_size") - F.sum("bytes").over(file_window)).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    has_partial_line = col("file_kind").isin(*EXPORT_KINDS) & ~ends_with_newline
    return blocks_df.select(
        "file_name",
        "file_block_start",
        (
            F.sum("lines").over(file_window.orderBy("file_block_start"))
            - col("last_position")
        ).alias("line_shift"),
        (F.sum("lines").over(global_window) - col("last_position")).alias("id_shift"),
        zero_if_null("taken").alias("taken"),
        (F.sum("lines").over(file_window) - has_partial_line.cast("int")).alias(
            "ended"
        ),
    )


def _lineage_columns(kind: Column | str) -> list[Column]:
    return [
        lit(kind).alias("file_kind"),
        col("_metadata.file_path").alias("file_name"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
    ]
