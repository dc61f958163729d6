"""Detect benchmark contamination in documents using an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    regexp_count,
    sha2,
    struct,
    xxhash64,
)

from ledgerloom.llm.arrays import merge_spans, run_starts, slice_batches
from ledgerloom.llm.automaton import Automaton
from ledgerloom.llm.tables import Columns, stage_table, sanitized_text
from ledgerloom.llm.words import Words, split_words
from ledgerloom.operators.joins import lookup_join, union_tables

# Corresponds to about 30 MB of benchmark text and a 160 MB automaton.
AUTOMATON_WORDS = 5_000_000

# A word is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z are lowercased.
_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"


def _is_word_character(character: str) -> bool:
    return character.isalnum() or not character.isascii()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_words: int = AUTOMATON_WORDS,
    keep: Columns = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_words``, ``n_hit``, ``spans`` and ``items`` for each document.

    Each of a benchmark item's ``fields`` (e.g. question and answer) is split into n-grams of ``ngram_size``
    words; shorter fields are used whole. Matching ignores ASCII case, punctuation and whitespace.
    ``n_hit`` counts the document's words covered by a matching n-gram. ``spans`` holds the ``start`` and
    exclusive ``end`` of each run of matched words, as code point offsets into the original text.
    ``items`` holds the sorted ``item_id`` values of the matched items.

    The n-grams are compiled into one automaton over 64-bit word hashes, and each text is scanned once in
    full, without a shuffle. The benchmark's words are counted before it is collected and broadcast. If the
    count exceeds ``automaton_words``, the benchmark is split into shards of about that size, with one scan
    per shard. Sharding does not affect the result, and only the matches are staged between scans.

    Null and empty texts have no words. A task needs about 40 bytes per character of its longest text.
    Each input row produces one output row, including duplicates and rows with a null id, so empty input
    gives an empty result. Duplicate benchmark items count once. An item without words matches nothing, and
    an item with a null id is matched but omitted from ``items``. Other columns are ignored.
    """
    texts = benchmark.select("item_id", explode(array(*fields)).alias("text")).select(
        "item_id", sanitized_text()
    )
    texts = texts.filter(col("text").rlike(_WORD_PATTERN))
    num_shards = max(
        1,
        ceil(
            (texts.agg(F.sum(regexp_count("text", lit(_WORD_PATTERN)))).first()[0] or 0)
            / automaton_words
        ),
    )
    *earlier_shards, last_shard = (
        texts.filter(pmod(xxhash64("text", "item_id"), lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    null_columns = {
        "spans": lit(None).cast("array<struct<start: bigint, end: bigint>>"),
        "items": lit(None).cast(f"array<{dict(texts.dtypes)['item_id']}>"),
    }
    df = documents.select(struct(*keep).alias("carried"), sanitized_text()).withColumns(
        null_columns
    )
    if earlier_shards:
        digest = sha2("text", 256)
        shard_matches = (
            stage_table(
                _add_benchmark_matches(
                    df.withColumn("carried", digest), shard, ngram_size
                )
                .filter("n_hit > 0")
                .distinct()
            )
            for shard in earlier_shards
        )
        agg_exprs = (flatten(collect_list(name)).alias(name) for name in null_columns)
        matches_df = (
            union_tables(shard_matches)
            .groupBy(col("carried").alias("digest"))
            .agg(*agg_exprs)
        )
        df = lookup_join(
            df.select("carried", "text", digest.alias("digest")), matches_df, "digest"
        ).drop("digest")
    return _add_benchmark_matches(df, last_shard, ngram_size).select(
        "carried.*", "n_words", "n_hit", *null_columns
    )


def _tokenize(batch: pa.RecordBatch) -> Words:
    return split_words(batch["text"], _is_word_character, pc.ascii_lower)


def _add_benchmark_matches(
    df: DataFrame, items: DataFrame, ngram_size: int
) -> DataFrame:
    """Match the given benchmark items and merge the results into each row's ``spans`` and ``items``."""
    items = items.toArrow()
    hashes = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for words in map(_tokenize, slice_batches(items.to_batches())):
        hashes.append(words.hashes())
        lengths.append(np.diff(words.text_offsets))
    automaton = Automaton(np.concatenate(hashes), np.concatenate(lengths), ngram_size)
    shared = df.sparkSession.sparkContext.broadcast(
        (automaton.arrays(), items["item_id"].combine_chunks())
    )
    schema = df.selectExpr(
        "carried", "0L AS n_words", "0L AS n_hit", "spans", "items"
    ).schema.toNullable()
    return df.mapInArrow(partial(_scan_batches, shared), schema)


def _scan_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = Automaton.from_arrays(shared.value[0])
    item_ids = shared.value[1]
    for batch in slice_batches(batches):
        words = _tokenize(batch)
        encoded_hashes = pa.array(words.hashes()).dictionary_encode()
        word_ids = automaton.ids_of(encoded_hashes.dictionary.to_numpy())[
            encoded_hashes.indices.to_numpy()
        ]
        match_starts, match_ends, states = automaton.matches(
            word_ids, words.text_offsets
        )
        match_rows = words.text_offsets.searchsorted(match_starts, "right") - 1
        match_spans = (
            np.column_stack([words.starts[match_starts], words.ends[match_ends - 1]])
            - words.text_starts[match_rows, None]
        )

        spans = [
            [(span["start"], span["end"]) for span in row_spans or ()]
            for row_spans in batch["spans"].to_pylist()
        ]
        items = [set(row_items or ()) for row_items in batch["items"].to_pylist()]
        sort_order = match_rows.argsort()
        for group in np.split(sort_order, run_starts(match_rows[sort_order]))[1:]:
            spans[match_rows[group[0]]] += match_spans[group].tolist()
            items[match_rows[group[0]]].update(
                item_ids.take(automaton.sources(states[group])).drop_null().to_pylist()
            )
        hit_counts = np.zeros(len(batch), np.int64)
        for row in np.flatnonzero(list(map(len, spans))):
            spans[row], hit_counts[row] = _merge_adjacent_spans(
                np.array(spans[row]), words, row
            )
        list_columns = {
            "spans": pa.array(spans, batch["spans"].type),
            "items": pa.array([*map(sorted, items)], batch["items"].type),
        }
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "n_words": np.diff(words.text_offsets),
                "n_hit": hit_counts,
                **list_columns,
            }
        )


def _merge_adjacent_spans(
    spans: np.ndarray, words: Words, row: int
) -> tuple[list[tuple[int, int]], int]:
    """Merge a text's spans that have no word between them, and count the words they cover."""
    text_start = words.text_starts[row]
    start_indices, end_indices = merge_spans(
        *words.starts.searchsorted(spans.T + text_start)
    )
    return (
        list(
            zip(
                words.starts[start_indices] - text_start,
                words.ends[end_indices - 1] - text_start,
            )
        ),
        (end_indices - start_indices).sum(),
    )
