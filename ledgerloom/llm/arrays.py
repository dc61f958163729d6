"""NumPy and Arrow helpers for vectorized text processing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The odd base of the polynomial hash, and the multipliers of the SplitMix64 finalizer.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

Positions = np.ndarray | slice


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` bytes of ``text``.

    Task memory then depends on ``target_bytes`` and the longest text, regardless of Spark's batch size.
    """
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )[:-1]
        boundaries = np.append(run_starts(starts // target_bytes), len(batch))
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Ends are exclusive."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def to_list_column(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an array-of-struct column from flat field arrays."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, which must have no nulls."""
    values = column.cast(pa.binary()).to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), lengths_to_offsets(
        np.fromiter(map(len, values), np.int64)
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIXERS[0]
    values = (values ^ values >> 27) * _MIXERS[1]
    return values ^ values >> 31


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[Positions, Positions], np.ndarray]:
    """Return a function mapping starts and ends to 64-bit hashes of those spans of ``values``, in O(1) per span."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        np.full(len(values), _BASE, np.uint64).cumprod() * values, out=prefix_sums[1:]
    )
    inverse_powers = np.full(
        len(values) + 1, pow(_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )
