"""Brute-force similarity search within small buckets, using b-bit MinHash sketches (Li and König 2010)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

SIGNATURE_SIZE = 128

_BITS_PER_HASH = 4


def build_sketches(signatures: np.ndarray) -> pa.BinaryArray:
    """Pack the low bits of each hash into bit planes. Two sketches match wherever their signatures do."""
    planes = np.hstack(
        [
            np.packbits((signatures >> bit & 1).astype(bool), axis=1)
            for bit in range(_BITS_PER_HASH)
        ]
    )
    return to_binary_column(
        planes.reshape(-1), np.arange(len(planes) + 1) * planes.shape[1]
    )


def similar_in_leaves(leaves: DataFrame, least_agreement: int) -> DataFrame:
    """Return each ``node`` whose ``sketch`` matches another on its ``path`` in at least ``least_agreement`` positions.

    Nodes in a connected component share a ``root`` (one of its nodes) and a ``bucket`` (a hash of all its nodes).
    A task holds one batch and one path in memory at a time, so the caller must limit the rows per path.
    """
    sorted_leaves = (
        leaves.select("path", "node", "sketch")
        .repartition("path")
        .sortWithinPartitions("path")
    )
    return sorted_leaves.mapInArrow(
        partial(_find_similar_sketches, least_agreement),
        "node long, bucket long, root long",
    )


def _rebatch_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no path is split across batches."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_path_start = run_starts(table["path"].to_numpy())[-1]
        yield table.slice(0, last_path_start)
        pending_batches = table.slice(last_path_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_similar_sketches(
    least_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_path(batches):
        path_sizes = np.diff(run_starts(table["path"].to_numpy()), append=len(table))
        table = table.filter(np.repeat(path_sizes > 1, path_sizes))
        if not len(table):
            continue
        left, right = _find_similar_pairs(table, least_agreement)
        nodes = table["node"].to_numpy()
        roots = _find_component_roots(len(table), left, right)
        component_hashes = np.zeros(len(table), np.uint64)
        min_nodes = nodes.copy()
        np.add.at(component_hashes, roots, mix64(~nodes.view(np.uint64)))
        np.minimum.at(min_nodes, roots, nodes)
        matched_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
        columns = [
            nodes[matched_rows],
            component_hashes.view(np.int64)[roots[matched_rows]],
            min_nodes[roots[matched_rows]],
        ]
        yield pa.record_batch(columns, names=["node", "bucket", "root"])


def _find_similar_pairs(table: pa.Table, least_agreement: int) -> np.ndarray:
    """Find similar row pairs within each path by comparing rows at increasing lags, vectorized across paths.

    Paths are sorted by descending size, so the rows left to compare form a slice and need no further copying.
    """
    paths = table["path"].to_numpy()
    starts = run_starts(paths)
    sizes = np.diff(starts, append=len(table))
    by_size_desc = np.argsort(-sizes, kind="stable")
    order = concat_ranges(starts[by_size_desc], sizes[by_size_desc])
    offsets = lengths_to_offsets(sizes[by_size_desc])
    sketches = (
        to_byte_buffer(table["sketch"])[0]
        .view(np.uint64)
        .reshape(len(table), _BITS_PER_HASH, -1)
    )
    paths = paths[order]
    planes = np.ascontiguousarray(sketches[order].transpose(1, 2, 0))
    pairs = []
    for lag in range(1, sizes.max()):
        end = offsets[np.count_nonzero(sizes > lag)]
        left, right = slice(end - lag), slice(lag, end)
        hamming_distances = np.bitwise_count(
            np.bitwise_or.reduce(planes[..., left] ^ planes[..., right])
        ).sum(0, np.uint8)
        matched_rows = np.flatnonzero(
            (hamming_distances <= SIGNATURE_SIZE - least_agreement)
            & (paths[left] == paths[right])
        )
        pairs.append([matched_rows, matched_rows + lag])
    return order[np.hstack(pairs)]


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given edges from ``left`` to ``right``."""
    roots = np.arange(num_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
