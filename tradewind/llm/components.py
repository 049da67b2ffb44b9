"""Connected components and exact pairwise comparisons within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tradewind.llm.tasks import Batches, Columns, map_batches, map_groups
from tradewind.operators.graph import connected_components
from tradewind.operators.joins import skew_join


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its component's root (smallest node), preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def label_components(edges_df: DataFrame, task_links: int = 250_000) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list of 64-bit ``node`` and ``neighbor`` IDs.

    Joins contract the graph until at most ``task_links`` edges remain, which are then resolved in a single task.
    """

    def label_in_single_task(remaining_edges_df: DataFrame) -> DataFrame:
        return map_batches(
            remaining_edges_df.coalesce(1),
            _label_local_components,
            "node bigint, component bigint",
        )

    return connected_components(edges_df, label_in_single_task, task_links)


def map_block_pairs(
    members_df: DataFrame,
    group_col: str,
    compare_blocks: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
    block_size: int,
    among_probes: bool = True,
) -> DataFrame:
    """Compare each ``node`` flagged as ``probe`` with every member of its group once, without materializing pairs.

    Both sides are split into blocks of about ``block_size`` rows, and ``compare_blocks`` receives one from each side.
    If ``among_probes`` is False, probes are compared only with non-probe members.
    """
    is_candidate = lit(among_probes) | ~col("probe")
    block_counts_df = members_df.groupBy(group_col).agg(
        ceil(count_if("probe") / block_size).alias("rows"),
        ceil(count_if(is_candidate) / block_size).alias("columns"),
    )
    tile_row, tile_col = (
        pmod(xxhash64("node"), col(count_col)) for count_col in ("rows", "columns")
    )
    row_indices, col_indices = (
        sequence(lit(0), col(count_col) - 1) for count_col in ("rows", "columns")
    )
    candidate_tiles = transform(row_indices, lambda i: array(i, tile_col, lit(0)))
    probe_tiles = transform(col_indices, lambda j: array(tile_row, j, lit(1)))
    tile_assignment = explode(
        when(~is_candidate, probe_tiles)
        .when(col("probe"), concat(candidate_tiles, probe_tiles))
        .otherwise(candidate_tiles)
    )
    replicated_df = skew_join(
        members_df, block_counts_df.filter(least("rows", "columns") > 0), [group_col]
    ).withColumn("place", tile_assignment)
    tiled_df = replicated_df.withColumns(
        {"tile": F.slice("place", 1, 2), "probing": col("place")[2] == 1}
    )

    def compare_tile(tile: pa.RecordBatch) -> Columns:
        return compare_blocks(
            tile.filter(tile["probing"]), tile.filter(pc.invert(tile["probing"]))
        )

    return map_groups(
        tiled_df.select(*members_df.columns, "tile", "probing"),
        [group_col, "tile"],
        compare_tile,
        schema,
    )


def _label_local_components(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, roots = reduce_to_star_edges(
            edges["node"].to_numpy(), edges["neighbor"].to_numpy()
        )
        yield np.append(nodes, np.unique(roots)), np.append(roots, np.unique(roots))
