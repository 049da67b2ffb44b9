"""Clickstream reports: sessions, the view-to-order conversion funnel and traffic by country."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from tradewind.functions.amounts import percent
from tradewind.functions.text import fill_unknown
from tradewind.operators.hot_groups import transform_skewed_groups
from tradewind.operators.joins import skew_join, union_all
from tradewind.session import materialize
from tradewind.sinks.store import TableStore
from tradewind.sources.lookups import COUNTRY_SCHEMA, stage_bundled_file, load_lookup
from tradewind.sources.tables import read_table

_SESSION_KEY = ["user_id", "session_id"]
_USER_PRODUCT_KEY = ["user_id", "product_id"]


def sessions_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each browsing session by its client-assigned ID, with no inactivity timeout."""
    session_events = read_table(spark, data_dir, "behavior_events").filter(
        col("session_id").isNotNull()
    )
    events = session_events.select(
        *_SESSION_KEY, "event_ts", "event_id", "action", "product_id"
    )
    return transform_skewed_groups(
        events,
        _SESSION_KEY,
        ordinary=partial(
            _summarize_sessions,
            product_count=size(collect_set("product_id")).cast("bigint"),
        ),
        hot=partial(_summarize_sessions, product_count=count_distinct("product_id")),
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, count the users who viewed it, then added it to the cart, then ordered it."""
    behavior_events = read_table(spark, data_dir, "behavior_events")
    order_events = read_table(spark, data_dir, "order_events")
    steps = union_all(
        [
            _select_funnel_steps(behavior_events, "action", "view", "add_to_cart"),
            _select_funnel_steps(order_events, "status", "placed"),
        ]
    )
    step_times = steps.groupBy(*_USER_PRODUCT_KEY).agg(
        F.min(_step_time("view")).alias("first_view"),
        F.max(_step_time("add_to_cart")).alias("last_cart"),
        F.max(_step_time("placed")).alias("last_order"),
    )
    viewed = materialize(step_times.filter(col("first_view").isNotNull()))

    # A user converts if and only if any add-to-cart event falls between the first view and the last order.
    ordered_after_view = viewed.filter(col("last_order") >= col("first_view"))
    cart_events = skew_join(
        _select_funnel_steps(behavior_events, "action", "add_to_cart"),
        ordered_after_view,
        _USER_PRODUCT_KEY,
    )
    conversions = cart_events.filter(
        col("event_ts").between(col("first_view"), col("last_order"))
    )

    viewer_count = count("first_view")
    buyer_count = count("bought")
    return (
        union_all(
            [
                viewed,
                conversions.select(*_USER_PRODUCT_KEY)
                .distinct()
                .withColumn("bought", lit(True)),
            ]
        )
        .groupBy("product_id")
        .agg(
            viewer_count.alias("viewers"),
            count_if(col("last_cart") >= col("first_view")).alias("carters"),
            buyer_count.alias("buyers"),
            percent(buyer_count, viewer_count).alias("conversion_pct"),
        )
    )


def country_seed_lookup(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    lookup_file: str | None = None,
) -> DataFrame:
    """Load the country lookup (the bundled file by default) and enrich per-country traffic with country names."""
    path = lookup_file or stage_bundled_file(spark, "countries.csv")
    countries = load_lookup(TableStore(spark, home), "countries", path, COUNTRY_SCHEMA)
    traffic = (
        read_table(spark, data_dir, "behavior_events")
        .groupBy(fill_unknown("country").alias("country_code"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return traffic.join(countries, "country_code", "left").select(
        *COUNTRY_SCHEMA.names, "event_count", "user_count"
    )


def _summarize_sessions(events: DataFrame, product_count: Column) -> DataFrame:
    sort_key = struct("event_ts", "event_id")
    sessions = events.distinct().groupBy(*_SESSION_KEY)
    return sessions.agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        count("*").alias("event_count"),
        count_if(col("action") == "add_to_cart").alias("cart_adds"),
        product_count.alias("product_count"),
        min_by("product_id", sort_key).alias("entry_product"),
        max_by("action", sort_key).alias("exit_action"),
    )


def _select_funnel_steps(events: DataFrame, step_column: str, *steps: str) -> DataFrame:
    has_keys = col("user_id").isNotNull() & col("product_id").isNotNull()
    step_events = events.filter(has_keys & col(step_column).isin(*steps))
    return step_events.select(
        *_USER_PRODUCT_KEY, "event_ts", col(step_column).alias("step")
    )


def _step_time(step: str) -> Column:
    return when(col("step") == step, col("event_ts"))
