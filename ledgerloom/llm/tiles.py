"""All-pairs comparison within buckets, in tiles of bounded size, without materializing the pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    run_starts,
)
from ledgerloom.llm.tables import stage_small_table
from ledgerloom.operators.joins import lookup_join

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]

_COLUMN_CHUNK_SIZE = 4096
_PAIRS_AT_A_TIME = 1 << 19

# Counting one pair individually costs as much as computing this many cells of a matrix product.
_CELLS_PER_PAIR = 512


def compare_in_tiles(members: DataFrame, compare_fn: Comparison) -> DataFrame:
    """Return ``bucket``, ``node``, ``root`` and ``partners`` for each tile in which a node has a match.

    ``members`` has ``bucket``, ``node``, ``copies``, ``load`` (the fraction of a block that the node fills),
    ``settled``, and any columns ``compare_fn`` needs to build a boolean match matrix for two tables. A bucket's
    members are hash-partitioned into blocks, and each pair of blocks forms a tile that is processed independently.
    Settled members go into separate blocks, which are not compared with each other. ``partners`` is the sum of
    ``copies`` over a node's matches in the tile, and nodes in the same connected component of a tile share a ``root``.
    """
    block = col("block")
    other_block = col("other")
    is_settled = col("settled")
    node_hash = xxhash64("node")
    block_counts = members.groupBy("bucket").agg(
        ceil(F.sum(when(~is_settled, col("load")).otherwise(0))).alias("open"),
        ceil(F.sum(when(is_settled, col("load")).otherwise(0))).alias("closed"),
    )
    tiled_members = (
        lookup_join(
            members,
            stage_small_table(block_counts.filter("open > 1 OR closed > 0")),
            "bucket",
        )
        .fillna({"open": 1, "closed": 0})
        .filter("open > 0")
        .withColumn(
            "block",
            when(is_settled, col("open") + pmod(node_hash, "closed")).otherwise(
                pmod(node_hash, "open")
            ),
        )
        .withColumn(
            "other",
            explode(sequence(lit(0), expr("open + if(settled, 0, closed) - 1"))),
        )
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .drop("open", "closed", "other", "load", "settled")
    )
    # Use an explicit partition count, or AQE would coalesce the tiles because of their small input size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiled_members.repartition(num_partitions, "bucket", "low", "high").groupBy(
        "bucket", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, compare_fn),
        "bucket long, node long, root long, partners long",
    )


def _compare_tile(tile: pa.Table, compare_fn: Comparison) -> pa.Table:
    if tile["low"][0] == tile["high"][0]:
        adjacency = compare_fn(tile, tile)
        np.fill_diagonal(adjacency, False)
    else:
        in_low_block = pc.equal(tile["block"], tile["low"]).to_numpy()
        adjacency = np.zeros((len(tile), len(tile)), bool)
        if in_low_block.any() and not in_low_block.all():
            adjacency[np.ix_(in_low_block, ~in_low_block)] = compare_fn(
                tile.filter(in_low_block), tile.filter(~in_low_block)
            )
        adjacency |= adjacency.T
    nodes = tile["node"].to_numpy()
    match_counts = np.einsum("ij,j", adjacency, tile["copies"].to_numpy())
    result = pa.table(
        {
            "bucket": tile["bucket"],
            "node": nodes,
            "root": nodes[_find_component_roots(adjacency)],
            "partners": match_counts,
        }
    )
    return result.filter(match_counts > 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in the connected component of each row of an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the size of the intersection of each left set with each right set.

    Elements that are frequent on both sides are counted by multiplying two incidence matrices. Rare
    elements, such as edits in near-duplicates, are counted only for the pairs that share them.
    """
    elements = np.concatenate([*left, *right])
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(
        np.arange(len(left) + len(right)), [*map(len, left), *map(len, right)]
    )[order]
    element_starts = run_starts(elements[order])
    frequencies = np.diff(element_starts, append=len(set_ids))
    left_counts = segment_sums(set_ids < len(left), lengths_to_offsets(frequencies))
    right_counts = frequencies - left_counts
    intersections = np.zeros((len(left), len(right)))
    pair_counts = left_counts * right_counts
    is_frequent = pair_counts * _CELLS_PER_PAIR > intersections.size

    rare_indices = np.flatnonzero((pair_counts > 0) & ~is_frequent)
    for chunk in np.split(
        rare_indices, run_starts(pair_counts[rare_indices].cumsum() // _PAIRS_AT_A_TIME)
    )[1:]:
        starts = element_starts[chunk]
        chunk_left_counts = left_counts[chunk]
        fanout = np.repeat(right_counts[chunk], chunk_left_counts)
        left_ids = np.repeat(set_ids[concat_ranges(starts, chunk_left_counts)], fanout)
        right_ids = set_ids[
            concat_ranges(
                np.repeat(starts + chunk_left_counts, chunk_left_counts), fanout
            )
        ] - len(left)
        np.add.at(intersections.reshape(-1), left_ids * len(right) + right_ids, 1.0)

    set_ids = set_ids[np.repeat(is_frequent, frequencies)]
    num_frequent = is_frequent.sum()
    columns = np.repeat(np.arange(num_frequent), frequencies[is_frequent])
    for start_column in range(0, num_frequent, _COLUMN_CHUNK_SIZE):
        chunk = slice(
            *np.searchsorted(columns, [start_column, start_column + _COLUMN_CHUNK_SIZE])
        )
        incidence = np.zeros(
            (
                len(left) + len(right),
                min(_COLUMN_CHUNK_SIZE, num_frequent - start_column),
            ),
            np.float32,
        )
        incidence[set_ids[chunk], columns[chunk] - start_column] = 1
        intersections += incidence[: len(left)] @ incidence[len(left) :].T
    return intersections
