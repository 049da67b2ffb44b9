"""The location dimension, with one row per zip prefix to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tradewind.operators.joins import union_all
from tradewind.operators.ordering import exact_median
from tradewind.plans.retail.staging import Staging
from tradewind.session import materialize
from tradewind.sinks.store import TableStore

_ZIP_COLUMN = "zip_code_prefix"


def build_location_dimension(geolocation: DataFrame) -> DataFrame:
    """Aggregate points by zip prefix, using median coordinates and the most frequent names to resist outliers."""
    renamed = geolocation.withColumnsRenamed(
        {name: name.removeprefix("geolocation_") for name in geolocation.columns}
    )
    has_valid_coords = col("lat").between(-90, 90) & col("lng").between(-180, 180)
    points = materialize(
        renamed.filter(col(_ZIP_COLUMN).isNotNull() & has_valid_coords).distinct()
    )

    medians = exact_median(
        points.unpivot(_ZIP_COLUMN, ["lat", "lng"], "field", "degrees"),
        [_ZIP_COLUMN, "field"],
        "degrees",
    )
    name_counts = (
        points.unpivot(_ZIP_COLUMN, ["city", "state"], "field", "name")
        .groupBy(_ZIP_COLUMN, "field", "name")
        .count()
    )

    field = col("field")
    frequency_sort_key = when(col("name").isNotNull(), struct(-col("count"), "name"))
    return (
        union_all([medians, name_counts])
        .groupBy(_ZIP_COLUMN)
        .agg(
            F.sum(when(field == "city", col("count"))).alias("point_count"),
            *(
                F.max(when(field == axis, col("median"))).alias(axis)
                for axis in ("lat", "lng")
            ),
            *(
                F.min(when(field == column, frequency_sort_key))["name"].alias(column)
                for column in ("city", "state")
            ),
        )
    )


def retail_dim_location(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build the location dimension from the well-formed location files and save it."""
    geolocation = Staging.over_inputs(spark, data_dir)["geolocation"]
    return TableStore(spark, home).save(
        "dim_location", build_location_dimension(geolocation)
    )
