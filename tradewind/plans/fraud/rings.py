"""Fraud ring detection for accounts that pay for each other's orders.

Two distinct users are linked if one is a buyer and the other a payer of the same order. An order
with many of both would produce a quadratic number of edges, so those are never materialized. Instead,
such an order is kept as a hub that connects its buyers to its payers. Results are exact either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tradewind.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from tradewind.operators.joins import skew_join, union_all
from tradewind.plans.fraud.alerts import build_payment_alerts
from tradewind.session import materialize
from tradewind.sources.tables import read_table

_ORDER_SIDE_KEY = ["order_id", "pays"]

# A user's main hubs are those with more than this fraction of the counterparties of their largest hub.
_MAIN_SHARE = 0.5


class PayerLinks:
    """The buyer-payer graph. An order is a hub if both of its sides have more than ``hub_threshold`` users."""

    def __init__(self, orders: DataFrame, payments: DataFrame, hub_threshold: int = 8):
        self._parties = materialize(_get_linking_order_parties(orders, payments))
        is_hub = col("smaller_side") > hub_threshold
        self._has_crowds = not self._parties.filter(is_hub).isEmpty()
        self._crowds = self._parties.filter(is_hub & self._has_crowds).select(
            *_ORDER_SIDE_KEY, "node", "opposite"
        )

        # One side is small here, so an order has at most ``hub_threshold`` edges per party.
        non_hub_parties = self._parties.filter(~is_hub)
        buyers = non_hub_parties.filter(~col("pays")).select("order_id", "node")
        payers = non_hub_parties.filter(col("pays")).select(
            "order_id", col("node").alias("neighbor")
        )
        self._listed = materialize(
            symmetrize_edges(skew_join(buyers, payers, ["order_id"]))
        )

    def spanning_edges(self) -> DataFrame:
        """Return an edge from each party to one user of its order, preserving the connected components."""
        return self._parties.select("node", col("first_user").alias("neighbor"))

    def nearest(self, sources: DataFrame) -> DataFrame:
        """Return ``node``, ``hops`` and the nearest ``source`` for each reachable user. Ties go to the lowest ID."""
        return find_nearest_sources(
            sources, self._listed, self._crowds, self._through_crowds
        )

    def degrees(self) -> DataFrame:
        """Return the number of distinct neighbors of each ``node`` as ``linked_users``."""
        counts = (
            self._links_beside_crowds()
            if self._has_crowds
            else self._listed.withColumn("links", lit(1))
        )
        return counts.groupBy("node").agg(F.sum("links").alias("linked_users"))

    def _through_crowds(self, reached: DataFrame) -> DataFrame:
        """Propagate only the nearest source on each side of a hub to the users on the opposite side."""
        reached_parties = skew_join(self._crowds, reached, ["node"])
        nearest = reached_parties.groupBy(*_ORDER_SIDE_KEY).agg(
            F.min(struct("hops", "source")).alias("best")
        )
        return self._across(nearest).select(
            "node", (col("best.hops") + 1).alias("hops"), "best.source"
        )

    def _across(self, sides: DataFrame) -> DataFrame:
        """Join each side of a hub order to the users on the opposite side."""
        return skew_join(
            self._crowds.drop("opposite"),
            sides.withColumn("pays", ~col("pays")),
            _ORDER_SIDE_KEY,
        )

    def _links_beside_crowds(self) -> DataFrame:
        """Return partial ``links`` counts that sum to each node's degree in a graph with hubs.

        Users with the same main hubs form a ``cohort``, whose neighbors are enumerated only once, so smaller
        hubs never fragment the users of a large one. They add only the neighbors missing from the cohort,
        once per ``circle`` (users who share all their hubs).
        """
        largest = self._crowds.groupBy("node").agg(F.max("opposite").alias("largest"))
        is_main = col("opposite") > col("largest") * _MAIN_SHARE
        sides = skew_join(self._crowds, largest, ["node"]).select(
            *_ORDER_SIDE_KEY, "node", is_main.alias("is_main")
        )
        group_hashes = [
            _fingerprint(col("is_main")).alias("cohort"),
            _fingerprint(lit(True)).alias("circle"),
        ]
        members = materialize(sides.groupBy("node").agg(*group_hashes))
        sides = skew_join(sides, members, ["node"])

        def get_neighbors(order_sides: DataFrame, *group_cols: str) -> DataFrame:
            counterparties = self._across(
                order_sides.select(*_ORDER_SIDE_KEY, *group_cols).distinct()
            )
            return counterparties.select(
                *group_cols, col("node").alias("neighbor")
            ).distinct()

        main_neighbors = materialize(get_neighbors(sides.filter("is_main"), "cohort"))
        minor_neighbors = get_neighbors(
            sides.filter(~col("is_main")), "cohort", "circle"
        )
        extra_neighbors = materialize(
            skew_join(
                minor_neighbors, main_neighbors, ["cohort", "neighbor"], "left_anti"
            ).drop("cohort")
        )

        # Add a self-loop for every member so that it is counted exactly once, then subtract it.
        self_loops = members.withColumn("neighbor", col("node"))
        explicit_edges = skew_join(self._listed, members, ["node"], "left").unionByName(
            self_loops
        )
        counts = [self_loops.withColumn("links", lit(-1))]
        for group_col, neighbors in {
            "cohort": main_neighbors,
            "circle": extra_neighbors,
        }.items():
            counts.append(
                skew_join(
                    members,
                    neighbors.groupBy(group_col).agg(count("*").alias("links")),
                    [group_col],
                )
            )
            explicit_edges = explicit_edges.join(
                neighbors, [group_col, "neighbor"], "left_anti"
            )
        return union_all([*counts, explicit_edges.withColumn("links", lit(1))])


def find_rings(links: PayerLinks) -> DataFrame:
    members = connected_components(links.spanning_edges())
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    enriched = skew_join(members, rings, ["component"]).join(links.degrees(), "node")
    return enriched.select(
        col("node").alias("user_id"), "ring_id", "ring_size", "linked_users"
    )


def compute_distances_to_flagged(flagged: DataFrame, links: PayerLinks) -> DataFrame:
    distances = links.nearest(flagged.select(col("user_id").alias("node")))
    return distances.withColumnsRenamed(
        {"node": "user_id", "source": "nearest_flagged"}
    )


def payer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked accounts into rings for review. The ring ID is the lowest user ID in the ring."""
    return find_rings(_read_links(spark, data_dir))


def alert_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each account to the nearest one with a high-severity alert."""
    flagged = build_payment_alerts(spark, data_dir).filter(col("severity") == "HIGH")
    return compute_distances_to_flagged(flagged, _read_links(spark, data_dir))


def _fingerprint(condition: Column) -> Column:
    """Aggregate the order sides that match ``condition`` into a 192-bit set hash."""
    hashes = [
        when(condition, xxhash64(lit(seed), *_ORDER_SIDE_KEY)) for seed in range(3)
    ]
    return array(*map(bit_xor, hashes))


def _read_links(spark: SparkSession, data_dir: str) -> PayerLinks:
    return PayerLinks(
        read_table(spark, data_dir, "order_events"),
        read_table(spark, data_dir, "payment_events"),
    )


def _get_linking_order_parties(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the parties of orders that have a buyer, a payer and more than one distinct user."""
    parties = union_all(
        events.filter(col("user_id").isNotNull()).select(
            "order_id", lit(is_payer).alias("pays"), col("user_id").alias("node")
        )
        for events, is_payer in [(orders, False), (payments, True)]
    ).distinct()
    order_stats = parties.groupBy("order_id").agg(
        count_if("pays").alias("payers"),
        count_if(~col("pays")).alias("buyers"),
        F.min("node").alias("first_user"),
        F.max("node").alias("last_user"),
    )
    order_stats = order_stats.withColumn("smaller_side", least("payers", "buyers"))
    linking_orders = order_stats.filter(
        (col("smaller_side") > 0) & (col("first_user") != col("last_user"))
    )
    opposite_size = (
        when(col("pays"), col("buyers")).otherwise(col("payers")).alias("opposite")
    )
    return skew_join(parties, linking_orders, ["order_id"]).select(
        *_ORDER_SIDE_KEY, "node", "first_user", "smaller_side", opposite_size
    )
