"""Two-stage suffix sorting (Itoh and Tanaka 1999) of a byte buffer within a single task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import lengths_to_offsets

_ROW_CHUNK_SIZE = 4096


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose row ``i`` is the first ``depth`` bytes of suffix ``i``, zero-padded at the end."""
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (smaller than their successor) are sorted directly. They fill the tail of the bucket for
    their first byte. L-type suffixes (larger than their successor) are placed by induced sorting: a left-to-right
    scan of the buckets reaches the successor first and writes the suffix to the next free slot at its bucket's head.
    """
    size = len(data)
    order = np.empty(size, np.int64)
    if not size:
        return order
    # In a run of equal bytes, the byte after the run determines the type. End of input sorts before any byte.
    run_ends = np.append(np.flatnonzero(data[1:] != data[:-1]), size - 1)
    is_s_type = np.repeat(
        np.append(data[run_ends[:-1]] < data[run_ends[1:]], False),
        np.diff(run_ends, prepend=-1),
    )

    s_suffixes = _sort_suffixes_by_prefix(data, np.flatnonzero(is_s_type), depth)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_starts = bucket_offsets[1:] - np.bincount(data[s_suffixes], minlength=256)
    _append_to_buckets(order, s_starts.copy(), s_suffixes, data)

    write_offsets = bucket_offsets[:-1].copy()
    _append_to_buckets(order, write_offsets, np.array([size - 1]), data)
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < bucket_offsets[byte + 1]:
            scan_end = (
                write_offsets[byte]
                if write_offsets[byte] < s_starts[byte]
                else bucket_offsets[byte + 1]
            )
            predecessors = order[scan_start:scan_end] - 1
            _append_to_buckets(
                order,
                write_offsets,
                predecessors[(predecessors >= 0) & ~is_s_type[predecessors]],
                data,
            )
            scan_start = scan_end
    return order


def _sort_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes. A fast integer presort on the leading bits does most of the work."""
    index_bits = len(data).bit_length()
    leading_bits = (
        _prefix_view(data, 8)[suffixes].view(">u8").ravel() >> index_bits << index_bits
    )
    suffixes = (
        np.sort(leading_bits | suffixes.astype(np.uint64)) & (1 << index_bits) - 1
    ).astype(np.int64)
    return suffixes[
        np.argsort(
            _prefix_view(data, depth)[suffixes].view(f"S{depth}").ravel(), kind="stable"
        )
    ]


def _append_to_buckets(
    order: np.ndarray, write_offsets: np.ndarray, suffixes: np.ndarray, data: np.ndarray
) -> None:
    """Append ``suffixes`` to their buckets, preserving their order, and advance ``write_offsets`` in place."""
    first_bytes = data[suffixes]
    counts = np.bincount(first_bytes, minlength=256)
    positions = np.repeat(write_offsets + counts - counts.cumsum(), counts) + np.arange(
        len(suffixes)
    )
    order[positions] = suffixes[np.argsort(first_bytes, kind="stable")]
    write_offsets += counts


def adjacent_lcp_lengths(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix and the previous one in ``order``, capped at ``depth``."""
    prefixes = _prefix_view(data, depth + 1)
    lcp_lengths = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _ROW_CHUNK_SIZE):
        chunk = prefixes[order[start - 1 : start + _ROW_CHUNK_SIZE]]
        mismatches = chunk[1:] != chunk[:-1]
        mismatches[:, depth] = True
        lcp_lengths[start : start + _ROW_CHUNK_SIZE] = mismatches.argmax(axis=1)
    return lcp_lengths
