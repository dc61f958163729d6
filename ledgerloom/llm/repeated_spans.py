"""Exact substring deduplication with suffix arrays: keep only the first occurrence of each long byte string.

A suffix array of the whole corpus would not fit in one task, but two suffixes only need comparing if their
first ``length`` bytes (their *window*) are equal. Equal windows have the same *anchor*, or minimizer: the
minimum hash of their substrings of a given width. Spark counts the anchors and shuffles the text around
equal anchors to the same shard, and each shard finds duplicates with its own suffix array. Hashes are only
used for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from ledgerloom.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    slice_batches,
    make_span_hasher,
)
from ledgerloom.llm.suffix_sort import adjacent_lcp_lengths, suffix_array
from ledgerloom.llm.tables import doc_sort_key, stage_table
from ledgerloom.operators.joins import lookup_join, union_tables

_DOCUMENT_KEY = ["ordinal", "variant"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "offset"]
_CHUNK_DDL = "ordinal long, variant int, offset int"
_SPAN_DDL = "ordinal long, variant int, start int, end int"

# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18


def remove_repeats(
    documents: DataFrame, length: int = 100, shard_bytes: int = 1 << 18, crowd: int = 64
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes per row.

    Text is processed as UTF-8. A byte is removed if it is covered by a substring of ``length`` bytes that also
    starts earlier: in a document with a smaller id, or at a lower offset in the same document. Occurrences may
    overlap, never cross documents, and are matched against the original input. ``removed`` holds the ``start``
    and exclusive ``end`` of each merged span. ``kept`` is binary because a span can end mid-character.

    ``shard_bytes`` is the target input size of each suffix array. ``crowd`` is the skew threshold: the maximum
    number of occurrences of an anchor sent to one shard. Neither affects the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document
    and all get the same result. Different texts with the same id are ordered by hash. Other columns are ignored.
    Long texts are never truncated, and empty input returns no rows.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    texts = documents.select(
        col("doc_id").cast("bigint"),
        doc_sort_key(),
        F.hash(text).alias("variant"),
        text.alias("text"),
    )
    spans = _find_repeated_spans(texts, length, shard_bytes, crowd)
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    return (
        texts.join(spans_by_doc.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
        .drop(*_DOCUMENT_KEY)
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary",
        )
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, shard_bytes: int, crowd: int
) -> DataFrame:
    """Return spans that together cover all duplicate substrings.

    Boilerplate produces skewed anchors that are too frequent for one shard. Their passages are deduplicated
    and then reprocessed with wider anchors. At the final width the anchor covers the whole window, so no
    skew remains after deduplication.
    """
    chunks = _split_into_chunks(texts, length, max(1, 2 * shard_bytes // crowd))
    regions = []
    duplicate_spans = []
    for width in sorted({max(1, length // 3), max(1, length * 4 // 5), length}):
        candidates = stage_table(_find_candidate_regions(chunks, length, width, crowd))
        regions.append(candidates.filter("NOT crowded"))
        skewed = candidates.filter("crowded")
        if skewed.isEmpty():
            break
        occurrences = stage_table(_mark_first_occurrences(skewed))
        duplicate_spans.append(
            occurrences.filter("text IS NULL").select(
                *_DOCUMENT_KEY, col("offset").alias("start"), "end"
            )
        )
        chunks = occurrences.filter("text IS NOT NULL")
    else:
        regions.append(chunks)
    all_regions = union_tables(
        df.select(*_CHUNK_KEY, "end", "home", "text") for df in regions
    )
    n_shards = (
        all_regions.agg(F.sum(col("end") - col("offset"))).first()[0] or 0
    ) // shard_bytes + 1
    by_shard = (
        all_regions.drop("end")
        .withColumn("home", pmod("home", lit(n_shards)))
        .groupBy("home")
    )
    return union_tables(
        [
            stage_table(
                by_shard.applyInArrow(
                    lambda shard: _find_later_occurrences(shard, length), _SPAN_DDL
                )
            ),
            *duplicate_spans,
        ]
    )


def _split_into_chunks(texts: DataFrame, length: int, stride: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, so that each window lies in exactly one chunk."""
    eligible_texts = texts.filter(F.length("text") >= length)
    offset = explode(sequence(lit(0), F.length("text") - length, lit(stride))).alias(
        "offset"
    )
    chunk = substring("text", col("offset") + 1, stride + length - 1)
    return eligible_texts.select(*_DOCUMENT_KEY, "text", offset).select(
        *_CHUNK_KEY, chunk.alias("text")
    )


def _find_candidate_regions(
    chunks: DataFrame, length: int, width: int, crowd: int
) -> DataFrame:
    """Return the regions of ``chunks`` whose anchor occurs more than once, each with its shard key, ``home``.

    Unless an anchor is skewed, its shard key is the hash of one of the chunks that contain it. Adjacent
    anchors of a long duplicate therefore share a key, and the duplicate is shuffled as one region instead
    of many overlapping ones.
    """
    chunks = chunks.select(*_CHUNK_KEY, "text")
    passages = chunks.mapInArrow(
        partial(_extract_passages, length, width),
        f"anchor long, {_CHUNK_DDL}, span long, weight int",
    )
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("weight").alias("n"), F.min(F.hash(*_CHUNK_KEY)).alias("home"))
        .filter("n > 1")
    )
    is_skewed = col("n") > crowd
    shard_keys = repeated_anchors.select(
        "anchor",
        is_skewed.alias("crowded"),
        when(is_skewed, F.hash("anchor")).otherwise(col("home")).alias("home"),
    )
    routes = lookup_join(
        passages.drop("weight"), shard_keys.hint("shuffle_hash"), "anchor", "inner"
    ).groupBy(*_CHUNK_KEY)
    routes = stage_table(
        routes.agg(
            sort_array(collect_set(struct("span", "home", "crowded"))).alias("routes")
        )
    )
    return chunks.join(routes.hint("shuffle_hash"), _CHUNK_KEY).mapInArrow(
        partial(_extract_regions, length),
        f"{_CHUNK_DDL}, end int, home int, crowded boolean, text binary",
    )


def _extract_passages(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor. ``span`` packs the first and last window offsets.

    ``weight`` is 2 if the anchor recurs within the run, since the run may then contain its own duplicate.
    """
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        hashes = make_span_hasher(data)(slice(-width), slice(width, None))
        minimizers = _sliding_minimum(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
            length - width + 1,
        )
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_run_start[offsets[:-1]] = True
        first_windows = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, first_windows, "right") - 1
        in_bounds = first_windows <= offsets[rows + 1] - length
        first_windows, rows = first_windows[in_bounds], rows[in_bounds]
        anchors = hashes[minimizers[first_windows].astype(np.uint32)]
        runs = (
            run_starts(anchors, rows)
            if width < length
            else np.arange(len(first_windows))
        )
        weights = np.minimum(np.diff(runs, append=len(first_windows)), 2).astype(
            np.int32
        )
        first_windows, rows = first_windows[runs], rows[runs]
        last_windows = np.minimum(
            np.append(first_windows[1:], len(data)) - 1, offsets[rows + 1] - length
        )
        chunk_keys = {name: batch[name].take(rows) for name in _CHUNK_KEY}
        span = (first_windows - offsets[rows]) << 32 | last_windows - offsets[rows]
        yield pa.record_batch(
            {
                "anchor": anchors[runs].view(np.int64),
                **chunk_keys,
                "span": span,
                "weight": weights,
            }
        )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _extract_regions(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the routed passages, merging adjacent ones with the same shard key unless they are skewed."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        rows = segment_ids(
            lengths_to_offsets(batch["routes"].value_lengths().to_numpy())
        )
        spans, shard_keys, is_skewed = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["routes"].flatten().flatten()
        )
        first_windows = spans >> 32
        last_windows = spans & 0xFFFFFFFF
        is_boundary = (
            is_skewed
            | np.roll(is_skewed, 1)
            | (first_windows != np.roll(last_windows, 1) + 1)
        )
        runs = run_starts(rows, shard_keys, is_boundary.cumsum())
        rows, starts = rows[runs], first_windows[runs]
        sizes = np.maximum.reduceat(last_windows, runs) + length - starts
        doc_offsets = (batch["offset"].to_numpy()[rows] + starts).astype(np.int32)
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                "offset": doc_offsets,
                "end": doc_offsets + sizes.astype(np.int32),
                "home": shard_keys[runs],
                "crowded": is_skewed[runs],
                "text": to_binary_column(
                    data[concat_ranges(offsets[rows] + starts, sizes)],
                    lengths_to_offsets(sizes),
                ),
            }
        )


def _mark_first_occurrences(passages: DataFrame) -> DataFrame:
    """Keep ``text`` on the first occurrence of each passage and set it to null on the exact duplicates."""
    position = struct(*_CHUNK_KEY)
    first_occurrences = passages.groupBy("text").agg(F.min(position).alias("first"))
    joined = lookup_join(passages, first_occurrences, "text", "inner")
    return joined.select(
        *_CHUNK_KEY,
        "end",
        "home",
        when(position == col("first"), col("text")).alias("text"),
    )


def _find_later_occurrences(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans covered by windows that duplicate an earlier window in the shard."""
    shard = shard.sort_by([(name, "ascending") for name in _CHUNK_KEY])
    shard = shard.take(run_starts(*(shard[name].to_numpy() for name in _CHUNK_KEY)))
    data, offsets = to_byte_buffer(shard["text"])
    suffixes = suffix_array(data, length)
    group_ids = np.cumsum(adjacent_lcp_lengths(data, suffixes, length) < length)
    # Suffixes whose window crosses a region boundary are in the suffix array, but must be ignored.
    window_mask = np.ones(len(data), bool)
    window_mask[
        concat_ranges(offsets[1:] - length + 1, np.full(len(shard), length - 1))
    ] = False
    windows = suffixes[window_mask[suffixes]]
    group_ids = group_ids[window_mask[suffixes]]
    window_mask[np.minimum.reduceat(windows, run_starts(group_ids))] = False
    duplicate_starts = np.flatnonzero(window_mask)
    rows = segment_ids(offsets)[duplicate_starts]
    runs = run_starts(duplicate_starts - np.arange(len(duplicate_starts)), rows)
    starts = (
        shard["offset"].to_numpy()[rows[runs]]
        + duplicate_starts[runs]
        - offsets[rows[runs]]
    )
    ends = starts + np.diff(runs, append=len(duplicate_starts)) - 1 + length
    doc_keys = {name: shard[name].take(rows[runs]) for name in _DOCUMENT_KEY}
    return pa.table(
        {**doc_keys, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in slice_batches(batches):
        sizes = []
        removed_spans = []
        deduplicated_texts = []
        for text, *spans in zip(
            *(batch[name].to_pylist() for name in ("text", "starts", "ends"))
        ):
            starts, ends = (
                (bounds.tolist() for bounds in merge_spans(*spans))
                if spans[0]
                else ([], [])
            )
            sizes.append(len(text))
            removed_spans.append(list(zip(starts, ends)))
            deduplicated_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        columns = [
            batch["doc_id"],
            pa.array(sizes),
            pa.array(removed_spans, span_type),
            pa.array(deduplicated_texts),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])
