"""Hamming distance self-join of 64-bit fingerprints, using a hierarchical index in Gray code order.

Adjacent fingerprints in Gray order share most of their leading bits (Tang, Yu, Aref, Malluhi and Ouzzani, 2015).
Each index node covers a range of sorted fingerprints and stores two bitmasks: the bits that are 1 in all of
them and the bits that are 0 in all of them. Conflicting bits between two nodes give a lower bound on the
distance between their fingerprints, so a node pair over the limit is pruned along with its descendants.

By the pigeonhole principle, fingerprints within distance d match on one of d + 1 disjoint bit blocks. Each
block has its own index, rotated so that the block is a prefix that must match exactly. This leaves each node
with few candidates regardless of table size. The upper levels are Spark tables; the levels within a page are
built in the task that processes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
)

from tradewind.llm.components import reduce_to_star_edges
from tradewind.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_by_rows,
    iter_run_bounds,
)
from tradewind.session import Materializer

_PAGE_SCHEMA = (
    "turn int, part bigint, number bigint, ones bigint, zeros bigint, codes binary"
)
_PAGE_FANOUT = 4
_PAIRS_PER_BATCH = 2**14


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    persist: Materializer,
    page_rows: int = 5000,
    fanout_bits: int = 8,
) -> DataFrame:
    """Return ``(node, neighbor)`` edges with the same connected components as all pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct. Pages are split by row count, so a dense cluster spans many pages.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    block_bits = 64 // (max_distance + 1)
    prefix_mask = -1 << (64 - block_bits)
    rotations = [block * block_bits for block in range(max_distance + 1)]
    sorted_codes = _sort_by_gray_rank(fingerprints, rotations)
    pages = persist(
        map_batches(sorted_codes, partial(_split_into_pages, page_rows), _PAGE_SCHEMA)
    )

    max_partition_id, max_page_number = (
        value or 0 for value in pages.agg(F.max("part"), F.max("number")).first()
    )
    pages = pages.withColumn(
        "address", col("part") * (max_page_number + 1) + col("number")
    )
    address_bits = (
        max_partition_id * (max_page_number + 1) + max_page_number
    ).bit_length()
    root = col("id")
    pairs = pages.sparkSession.range(1, numPartitions=1).select(
        explode(lit(rotations)).alias("turn"), root.alias("left"), root.alias("right")
    )
    for shift in reversed(range(0, address_bits, fanout_bits)):
        pairs = _descend(
            pairs,
            _group_by_parent(pages, shift, fanout_bits),
            max_distance,
            prefix_mask,
        )

    page_pairs = _join_pair_content(
        pairs, pages.select("turn", "address", col("codes").alias("content"))
    )
    return map_batches(
        page_pairs,
        partial(_find_page_edges, max_distance, prefix_mask),
        "node bigint, neighbor bigint",
    )


def _sort_by_gray_rank(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    rotated = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    df = fingerprints.withColumn("turn", explode(lit(rotations))).withColumns(
        {"code": rotated, "rank": rotated}
    )
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    # Gray order is cyclic, so sorting by signed rank only moves the starting point.
    return (
        df.repartitionByRange("turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .select("turn", "code")
    )


def _split_into_pages(page_rows: int, batches: Batches) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    page_numbers = count()
    for batch in slice_by_rows(batches, page_rows):
        rotations = batch["turn"].to_numpy()
        for start, end in iter_run_bounds(rotations):
            codes = batch["code"].to_numpy()[start:end]
            ones = np.bitwise_and.reduce(codes)
            zeros = np.bitwise_and.reduce(~codes)
            yield [rotations[start]], [partition_id], [next(page_numbers)], [ones], [
                zeros
            ], [codes.tobytes()]


def _group_by_parent(pages: DataFrame, shift: int, fanout_bits: int) -> DataFrame:
    """Build one index level and collect its nodes into a ``content`` array per parent."""
    nodes = pages.groupBy("turn", shiftright("address", shift).alias("node")).agg(
        bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
    )
    parents = nodes.groupBy("turn", shiftright("node", fanout_bits).alias("address"))
    return parents.agg(collect_list(struct("node", "ones", "zeros")).alias("content"))


def _join_pair_content(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(nodes.toDF("turn", side, f"{side}_content"), ["turn", side])
    return pairs


def _descend(
    pairs: DataFrame, children_by_parent: DataFrame, max_distance: int, leading: int
) -> DataFrame:
    """Expand each node pair into the child pairs that could still contain a match."""
    child = col("child")

    def is_candidate(other: Column) -> Column:
        diff_bits = (
            child["ones"]
            .bitwiseAND(other["zeros"])
            .bitwiseOR(child["zeros"].bitwiseAND(other["ones"]))
        )
        within_bounds = (diff_bits.bitwiseAND(leading) == 0) & (
            bit_count(diff_bits) <= max_distance
        )
        return within_bounds & (child["node"] <= other["node"])

    children = _join_pair_content(pairs, children_by_parent).withColumn(
        "child", explode("left_content")
    )
    candidates = explode(F.filter("right_content", is_candidate)["node"])
    return children.select(
        "turn", child["node"].alias("left"), candidates.alias("right")
    )


def _find_page_edges(
    max_distance: int, leading: int, batches: Batches
) -> Iterator[Columns]:
    for pair in (
        row for batch in slice_by_rows(batches, 16) for row in batch.to_pylist()
    ):
        left, right = (
            np.frombuffer(pair[side], np.uint64)
            for side in ("left_content", "right_content")
        )
        edge_batches = [
            reduce_to_star_edges(*matches)
            for matches in _find_near_pairs(
                left, right, max_distance, np.uint64(leading % 2**64)
            )
        ]
        if edge_batches:
            rotation, edges = pair["turn"], reduce_to_star_edges(
                *map(np.concatenate, zip(*edge_batches))
            )
            yield [
                (codes >> rotation | codes << (-rotation % 64)).view(np.int64)
                for codes in edges
            ]


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, leading: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching pairs from two pages, traversing both indexes depth-first to bound memory use."""
    levels = [[np.stack([codes, ~codes]) for codes in (left, right)]]
    while max(nodes.shape[1] for nodes in levels[-1]) > 1:
        group_starts = (
            np.arange(0, nodes.shape[1], _PAGE_FANOUT) for nodes in levels[-1]
        )
        levels.append(
            [
                np.bitwise_and.reduceat(nodes, starts, axis=1)
                for nodes, starts in zip(levels[-1], group_starts)
            ]
        )

    offsets = np.indices((_PAGE_FANOUT, _PAGE_FANOUT)).reshape(2, 1, -1)
    stack = [(len(levels) - 1, np.zeros((2, 1), int))]
    while stack:
        level, pairs = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = levels[level]
        left_idx, right_idx = pairs = pairs[
            :, (pairs[0] < len(left_ones)) & (pairs[1] < len(right_ones))
        ]
        diff_bits = (
            left_ones[left_idx] & right_zeros[right_idx]
            | left_zeros[left_idx] & right_ones[right_idx]
        )
        pairs = pairs[
            :,
            (diff_bits & leading == 0) & (np.bitwise_count(diff_bits) <= max_distance),
        ]
        if level == 0:
            yield left[pairs[0]], right[pairs[1]]
            continue
        for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            children = (
                pairs[:, start : start + _PAIRS_PER_BATCH, None] * _PAGE_FANOUT
                + offsets
            )
            stack.append((level - 1, children.reshape(2, -1)))
