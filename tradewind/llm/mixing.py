"""Mix data sources by target weight, sampling whole documents to meet each source's token budget."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tradewind.llm.knapsack import fit_budget
from tradewind.llm.tables import drop_null_doc_ids
from tradewind.llm.tasks import Columns, map_groups
from tradewind.llm.words import word_count
from tradewind.operators.joins import broadcast_if_small, skew_join
from tradewind.operators.ordering import with_row_number
from tradewind.session import Materializer, materialize, scratch

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 31
_ALLOCATION_SCHEMA = "source string, size bigint, source_size bigint, target double, passes bigint, extra bigint"


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default)))
        )

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [asc_nulls_last("source")], "number")
        weights = lit([float(weight) for weight in cycle])
        return numbered.withColumn(
            "weight", weights[(col("number") - 1) % len(cycle)]
        ).drop("number")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling a data mix from a corpus.

    Attributes:
        weigh: function that assigns a weight to each source.
        share: size of the mix as a multiple of the corpus size.
        max_repeats: maximum copies of a document. Budget that a source cannot fill is redistributed by weight.
        seed: random seed for sampling documents within each (source, size) stratum.
        size: returns an expression for a document's length in tokens. Defaults to the word count.
    """

    weigh: WeightFunction
    share: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    size: Callable[[], Column] = word_count


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Each source is repeated for as many full passes as fit its target. For the remainder, a knapsack over
    the source's exact size histogram sets the number of extra documents per size, and a seeded hash selects
    them. The result does not depend on the input partitioning.

    Null is treated as a regular source. Documents with null text have size 0 and are included only in full
    passes. Duplicate rows count as separate documents. Rows with a null id are dropped.
    """
    doc_sizes = materialize(_select_with_size(documents, config))
    plan = _with_copy_counts(
        doc_sizes, _build_sampling_rules(doc_sizes, config), config.seed
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents with all their columns, each repeated by its ``plan_mix`` copy count.

    There is one sampling rule per source and size. If the rules are small enough to broadcast, no text is shuffled.
    """
    with scratch(documents.sparkSession) as persist:
        rules = _build_sampling_rules(
            persist(_select_with_size(documents, config)), config
        )
    plan = _with_copy_counts(
        _select_with_size(documents, config, struct("*").alias("document")),
        rules,
        config.seed,
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan.select("document", exploded_copies).select("document.*")


def add_source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a ``target`` token budget to materialized sources with ``source_size`` and ``weight`` columns."""
    capacity = col("source_size") * float(max_repeats)
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= capacity
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(capacity, col("weight") * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _select_with_size(
    documents: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    size = coalesce(config.size().cast("bigint"), lit(0)).alias("size")
    return drop_null_doc_ids(documents).select(
        col("doc_id").cast("bigint"), col("source").cast("string"), size, *extra_cols
    )


def _stratum_key() -> Column:
    """Return the (source, size) join key as a struct, so that null sources still match."""
    return struct("source", "size").alias("kind")


def _sampling_key(seed: int) -> Column:
    """Return the seeded sort key that sets the sampling order within a stratum."""
    return struct(
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _SAMPLE_HASH_BITS).alias(
            "draw"
        ),
        "doc_id",
    )


def _with_copy_counts(doc_sizes: DataFrame, rules: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: the full passes, plus one for rows up to the stratum's cutoff key. Only duplicates can tie on it."""
    with_rules = skew_join(
        doc_sizes.select("*", _stratum_key()), broadcast_if_small(rules), ["kind"]
    )
    flagged = with_rules.withColumn(
        "extra", coalesce(_sampling_key(seed) <= col("last_lot"), lit(False))
    )
    if not rules.filter(col("excess") > 0).isEmpty():
        is_tied = _sampling_key(seed).eqNullSafe(col("last_lot"))
        within_quota = row_number().over(
            Window.partitionBy("kind").orderBy("doc_id")
        ) > col("excess")
        flagged = flagged.filter(~is_tied).unionByName(
            with_rules.filter(is_tied).withColumn("extra", within_quota)
        )
    return flagged.withColumn("copies", col("passes") + col("extra").cast("bigint"))


def _build_sampling_rules(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each stratum's full ``passes``, cutoff key for an extra copy (``last_lot``), and ``excess`` rows at that key.

    Documents are counted by hash range, so only one range of a large stratum has to be sorted.
    """
    num_ranges = int(doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_docs = doc_sizes.select(
        "source", "size", _stratum_key(), _sampling_key(config.seed).alias("last_lot")
    )
    keyed_docs = keyed_docs.withColumn(
        "range", shiftright(col("last_lot.draw") * num_ranges, _SAMPLE_HASH_BITS)
    )
    with scratch(doc_sizes.sparkSession) as persist:
        range_counts = persist(keyed_docs.groupBy("source", "size", "range").count())
        allocations = persist(
            _allocate_source_budgets(range_counts, config, persist).select(
                _stratum_key(), "source_size", "target", "passes", "extra"
            )
        )
        cutoff_ranges = persist(
            _find_cutoff_rows(
                range_counts.select("*", _stratum_key()).join(allocations, "kind"),
                "range",
            )
        )
        candidates = keyed_docs.join(
            broadcast_if_small(cutoff_ranges), ["kind", "range"]
        )
        cutoff_keys = _find_cutoff_rows(
            candidates.groupBy("kind", "last_lot", "extra").count(), "last_lot"
        )
        excess = (col("count") - col("extra")).alias("excess")
        return materialize(
            allocations.drop("extra").join(
                cutoff_keys.select("kind", "last_lot", excess), "kind", "left"
            )
        )


def _find_cutoff_rows(counts: DataFrame, order_col: str) -> DataFrame:
    """Return the row where each stratum's running count reaches ``extra``, with the quota remaining for that row."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("kind").orderBy(order_col)
    ) - col("count")
    remaining = counts.select(
        "kind", order_col, "count", (col("extra") - preceding_count).alias("extra")
    )
    return remaining.filter(col("extra").between(1, col("count")))


def _allocate_source_budgets(
    range_counts: DataFrame, config: MixConfig, persist: Materializer
) -> DataFrame:
    sources = range_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets = add_source_targets(
        persist(config.weigh(sources)), config.share, config.max_repeats
    )
    join_key = struct("source").alias("key")
    histogram = (
        range_counts.groupBy("source", "size")
        .agg(F.sum("count").alias("count"))
        .select("*", join_key)
    )
    with_targets = skew_join(
        histogram, targets.select(join_key, "source_size", "target"), ["key"]
    )
    # A source with n tokens has at most about sqrt(2n) distinct document sizes.
    return map_groups(
        with_targets.drop("key"),
        ["source"],
        partial(_allocate_source_budget, config.seed),
        _ALLOCATION_SCHEMA,
    )


def _allocate_source_budget(seed: int, histogram: pa.RecordBatch) -> Columns:
    histogram = histogram.sort_by("size")
    passes, remainder = divmod(
        round(histogram["target"][0].as_py()), histogram["source_size"][0].as_py() or 1
    )
    extra = fit_budget(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder, seed
    )
    return (
        *histogram.select(["source", "size", "source_size", "target"]).columns,
        np.full(len(extra), passes),
        extra,
    )
