"""Recommending products that a user has not browsed yet.

The model is a mixture: a user picks a category by their own preference, smoothed towards the global
distribution, and then a product by its popularity in that category. The score is that probability:

    score = (seen products in its category * share in category + smoothing * overall share)
            / (seen products + smoothing)

Users are never cross joined with the catalog. The score increases with popularity, both within a category
and across the categories that a user never visited. For a user who has seen k products of a ranking, the
top n unseen ones are therefore among its first k + n, which makes the search exact and linear in the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    struct,
)

from tradewind.default_dates import TRAINING_END
from tradewind.functions.amounts import zero_if_null
from tradewind.functions.text import fill_unknown
from tradewind.functions.times import timestamp_literal
from tradewind.operators.joins import skew_join, union_all
from tradewind.operators.ordering import with_row_number, with_running_sum
from tradewind.plans.models.fitting import normalize_category
from tradewind.session import materialize
from tradewind.sinks.store import TableStore
from tradewind.sources.tables import read_table


def recommend_products(
    behavior: DataFrame, count: int = 5, smoothing: float = 3.0
) -> DataFrame:
    """Return each user's top ``count`` unseen products, or all of them if there are fewer."""
    product_events = behavior.filter(col("product_id").isNotNull())
    visits = product_events.select("user_id", "product_id").distinct()
    products = materialize(_build_product_catalog(product_events, visits))
    seen = materialize(
        skew_join(visits, products.select("product_id", "category"), ["product_id"])
    )

    users = seen.groupBy("user_id").agg(F.count("*").alias("known"))
    user_categories = seen.groupBy("user_id", "category").agg(
        F.count("*").alias("known")
    )
    categories = products.groupBy("category").agg(
        F.sum("users").alias("category_users")
    )
    affinities = skew_join(user_categories, categories, ["category"]).withColumn(
        "pull", col("known") / col("category_users")
    )
    popularity_order = [desc("users"), "product_id"]
    category_ranks = with_running_sum(
        products, ["category"], popularity_order, lit(1), "place"
    )
    global_ranks = with_row_number(products, popularity_order, "place")
    candidates = union_all(
        [
            _join_top_candidates(affinities, category_ranks, ["category"], count),
            _join_top_candidates(users, global_ranks, [], count),
        ]
    )
    unseen = (
        candidates.groupBy("user_id", "product_id")
        .agg(F.max("users").alias("users"), zero_if_null(F.max("pull")).alias("pull"))
        .join(seen, ["user_id", "product_id"], "left_anti")
    )

    prior_affinity = smoothing / products.agg(F.sum("users")).scalar()
    score = col("users") * (col("pull") + prior_affinity) / (col("known") + smoothing)
    scored = skew_join(unseen, users, ["user_id"]).withColumn("score", score)
    rank_no = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    return scored.select(
        "user_id", rank_no.alias("rank_no"), "product_id", "score"
    ).filter(col("rank_no") <= count)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    training_end: datetime = TRAINING_END,
    count: int = 5,
) -> DataFrame:
    """Build and save each user's recommendations from the browsing history before ``training_end``."""
    history = read_table(spark, data_dir, "behavior_events").filter(
        col("event_ts") < timestamp_literal(training_end)
    )
    return TableStore(spark, home).save(
        "recommendations", recommend_products(history, count)
    )


def _build_product_catalog(product_events: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each product with its distinct user count (``users``) and its most frequent category."""
    category_counts = product_events.groupBy(
        "product_id", fill_unknown(normalize_category("category")).alias("category")
    ).count()
    top_categories = category_counts.groupBy("product_id").agg(
        F.max(struct("count", "category"))["category"].alias("category")
    )
    return (
        visits.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .join(top_categories, "product_id")
    )


def _join_top_candidates(
    users: DataFrame, ranked: DataFrame, partition_cols: Sequence[str], count: int
) -> DataFrame:
    """Join each user row to the top ``known + count`` products of its ranking.

    Ranks are joined in blocks that double in size, so even a user who has seen every product needs few join keys.
    """
    max_rank = col("known") + count
    blocks = users.withColumn(
        "block", explode(sequence(lit(0).cast("bigint"), floor(log2(max_rank))))
    )
    candidates = skew_join(
        blocks,
        ranked.withColumn("block", floor(log2("place"))),
        [*partition_cols, "block"],
    )
    return candidates.filter(col("place") <= max_rank)
