"""Read and write CSV directories: UTF-8 with a header, fields quoted as needed, and quotes escaped by doubling.

Strings round-trip unchanged: whitespace, backslashes and line breaks are preserved, and an empty string
(written as ``""``) is distinct from null (written as an empty field).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_replace, when
from pyspark.sql.types import StructType

from tradewind.files import HadoopDirectory
from tradewind.functions.times import ISO_FORMAT
from tradewind.schemas import DOUBLE
from tradewind.sources.tables import empty_table

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # Use a random null sentinel, because the default would read empty strings as null.
    "nullValue": uuid.uuid4().hex,
}


def write_csv(rows: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write ``rows`` as CSV to a new directory. Each file has a header and, if set, at most ``rows_per_file`` rows."""
    formatted_doubles = {
        field.name: _format_plain_decimal(col(field.name))
        for field in rows.schema
        if field.dataType == DOUBLE
    }
    writer = rows.withColumns(formatted_doubles).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.options(**_DIALECT, timestampNTZFormat=ISO_FORMAT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_sep: str = "\n",
    missing_ok: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or a malformed record.

    ``line_sep`` is the record separator. It is not auto-detected, because auto-detection normalizes line
    breaks inside quoted fields. With ``missing_ok``, a missing directory returns an empty DataFrame.
    """
    if missing_ok and not HadoopDirectory(spark, path).exists():
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).options(**READ_OPTIONS).options(lineSep=line_sep)
    return reader.options(mode="FAILFAST", enforceSchema=False).csv(path)


def _format_plain_decimal(number: Column) -> Column:
    default_text = number.cast("string")
    fixed_point_text = regexp_replace(
        format_string("%.30f", number), r"(?<=\d)0+\z", ""
    )
    return when(default_text.contains("E"), fixed_point_text).otherwise(default_text)
