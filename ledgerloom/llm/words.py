"""Split batches of texts into words stored as flat arrays, and count character n-grams over a corpus."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
    make_span_hasher,
)

# Sentinel n-gram size that treats each whole word as a single n-gram.
WHOLE_WORD = 1 << 30

# Sentinel character class: inherit the class of the preceding character.
INHERITED = 255

# Each distinct word is processed once per slice, so larger slices benefit more from deduplication.
VOCABULARY_SLICE_BYTES = 1 << 21


class Words(NamedTuple):
    """Word spans for a batch. Positions are code point offsets into the joined texts, with a newline around each."""

    codes: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    text_offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return make_span_hasher(self.codes)(self.starts, self.ends)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning each word's id and the index of one occurrence of each id."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        return word_ids, unique_indices

    def grams(
        self, word_indices: np.ndarray, sizes: Sequence[int], n_buckets: int
    ) -> list[Grams]:
        """Return the hashed n-grams of each size for the given words, padded with a space on both sides.

        A word that is too short for a size produces a single n-gram.
        """
        lengths = self.ends[word_indices] - self.starts[word_indices] + 2
        bounds = lengths_to_offsets(lengths)
        padded = self.codes[concat_ranges(self.starts[word_indices] - 1, lengths)]
        padded[bounds[:-1]] = padded[bounds[1:] - 1] = ord(" ")
        hash_spans = make_span_hasher(padded)
        grams_by_size = []
        for size in sizes:
            counts = np.maximum(lengths - size + 1, 1)
            starts = concat_ranges(bounds[:-1], counts)
            salted_hashes = (
                hash_spans(
                    starts, starts + np.repeat(np.minimum(lengths, size), counts)
                )
                + size % 251
            )
            grams_by_size.append(
                Grams(
                    (salted_hashes % n_buckets).astype(np.int32),
                    lengths_to_offsets(counts),
                )
            )
        return grams_by_size


class Grams(NamedTuple):
    """N-gram hash buckets, grouped by word. Word ``i`` has at least one, starting at ``offsets[i]``."""

    buckets: np.ndarray
    offsets: np.ndarray

    def reduce(self, ufunc: np.ufunc, table: np.ndarray) -> np.ndarray:
        """Look up each n-gram's row in ``table`` and aggregate the rows per word with ``ufunc``."""
        return ufunc.reduceat(table.take(self.buckets, axis=0), self.offsets[:-1])

    def of(self, word_ids: np.ndarray) -> Grams:
        counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return Grams(
            self.buckets[concat_ranges(self.offsets[word_ids], counts)],
            lengths_to_offsets(counts),
        )


def not_space(character: str) -> bool:
    return character not in " \t\n\v\f\r"


def in_word(character: str) -> bool:
    """Return whether the character is a letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points, with a newline around each text, and their offsets. Nulls are not allowed."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1) + 1


def classify_code_points(
    codes: np.ndarray, classify_char: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to a class from 0 to 255, calling ``classify_char`` once per distinct character."""
    lookup = np.zeros(codes.max() + 1, np.uint8)
    lookup[codes] = 1
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [classify_char(chr(code)) for code in unique_codes]
    return lookup[codes]


def split_words(
    texts: pa.Array,
    classify_char: Callable[[str], int],
    lower: Callable = pc.utf8_lower,
) -> Words:
    """Lowercase the texts and split them into words: maximal runs of characters of the same nonzero class."""
    codes, text_starts = code_points(lower(texts))
    classes = classify_code_points(codes, classify_char)
    inherited = np.flatnonzero(classes == INHERITED)
    classes[inherited] = classes[
        np.maximum.accumulate(
            np.where(np.diff(inherited, prepend=-1) > 1, inherited - 1, 0)
        )
    ]
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    starts = boundaries[classes[boundaries] > 0]
    ends = boundaries[classes[boundaries - 1] > 0]
    return Words(
        codes,
        classes[starts],
        starts,
        ends,
        text_starts,
        np.searchsorted(starts, text_starts),
    )


def accumulate_gram_counts(
    table: np.ndarray,
    grams_by_size: Sequence[Grams],
    word_ids: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Increment ``table[bucket, label]`` for every n-gram of each labelled word in ``word_ids``."""
    n_classes = table.shape[1]
    pair_counts = np.bincount(word_ids.astype(np.int64) * n_classes + labels)
    observed_pairs = np.flatnonzero(pair_counts)
    for grams in grams_by_size:
        observed_grams = grams.of(observed_pairs // n_classes)
        pairs = observed_pairs[segment_ids(observed_grams.offsets)]
        np.add.at(
            table.reshape(-1),
            observed_grams.buckets.astype(np.int64) * n_classes + pairs % n_classes,
            pair_counts[pairs],
        )


def corpus_counts(
    texts_df: DataFrame,
    shape: tuple[int, int],
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Build a count table over all rows. Each task computes partial counts, and Spark sums them per cell.

    The data shuffled per task and collected to the driver is bounded by ``shape``, regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, np.int64)
        for batch in slice_batches(batches, VOCABULARY_SLICE_BYTES):
            update_counts(table, batch)
        cells = np.flatnonzero(table)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "count": table.reshape(-1)[cells]}
        )

    grouped_by_cell = texts_df.mapInArrow(
        count_partition, "cell int, count bigint"
    ).groupBy("cell")
    cell_sums = grouped_by_cell.agg(
        F.sum("count").cast("float").alias("count")
    ).toArrow()
    total_counts = np.zeros(shape, np.float32)
    total_counts.reshape(-1)[cell_sums["cell"].to_numpy()] = cell_sums[
        "count"
    ].to_numpy()
    return total_counts
