"""Write a corpus as binary shards of token ids, pre-shuffled into training order."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, row_number, spark_partition_id, xxhash64

from ledgerloom.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from ledgerloom.llm.tables import lean_writes, doc_sort_key, stage_table, sanitized_text
from ledgerloom.llm.tokenizer import BatchEncoder, Vocabulary
from ledgerloom.sources.files import Folder

MANIFEST = "manifest.json"

# Duplicates of a row are distributed round-robin across this many epochs.
MAX_EPOCHS = 16

_PLAN = "plan.json"
_ENCODER_BYTES = 6 << 20

_INDEX = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.int64(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "sha256": pa.string(),
    }
)
_INDEX_DDL = "slot long, sequence long, shard long, byte_offset long, n_tokens int, doc_ids array<long>, sha256 string"


class Layout(NamedTuple):
    """Metadata needed to read a shard folder, stored in that folder as the manifest."""

    dtype: str
    end_of_text: int
    sequence_length: int
    shard_sequences: int
    n_tokens: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def new_shard_folder(spark: SparkSession) -> str:
    """Return a unique path in the Spark warehouse, where shards persist after the application exits."""
    return (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/token_shards/{uuid.uuid4().hex}"
    )


def feistel_slots(
    indices: np.ndarray, size: int, key: int, rounds: int = 6
) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``, without a lookup table or a sort.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range values are
    permuted again until they are in range (cycle-walking; Black and Rogaway 2002).
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(str(key).encode()).digest(8 * rounds), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right ^ round_key) & mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_token_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    sequence_length: int = 2048,
    shard_sequences: int = 2048,
    key: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Write shards, their index and then a manifest to the new folder ``output``, and return the index.

    Texts are tokenized in ``doc_id`` order, each followed by the end-of-text token, and the token stream
    is split into sequences. The last one is padded with that token. Sequence ``i`` is assigned slot
    ``feistel_slots(i)``, and slot ``s`` is stored in shard ``s // shard_sequences`` at a fixed stride, so a
    trainer reads sequentially and can resume at any slot. The files are deterministic given the rows and ``key``.

    Duplicate rows are spread across epochs: all first occurrences, then all second ones, and so on. This keeps
    an upsampled document from appearing twice in one sequence, which would teach a model to copy.

    The index has one row per sequence: ``slot``, ``sequence``, ``shard``, ``byte_offset``, ``n_tokens``
    excluding padding, the ``doc_ids`` it contains and the ``sha256`` of its bytes.

    Shards are written in ``waves`` passes, each of which shuffles only its own slot range. Each shard is
    committed by a rename, so tasks are safe to retry. To resume a run that failed before writing its manifest,
    rerun it with the same rows and arguments: completed waves are skipped. ``output`` must be accessible to
    all executors through PyArrow.

    Null and empty texts produce only the end-of-text token, and long texts span sequences. Rows are not
    deduplicated. Null ids sort last, and ties on id are broken by a hash of the text.
    Empty input produces a manifest and no shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = Folder(spark, output)
    if folder.has(MANIFEST):
        raise FileExistsError(f"{output} already holds token shards")
    tokens = _tokenize_documents(documents, vocabulary)
    part_starts, n_tokens, fingerprint = _compute_stream_offsets(tokens)
    layout = Layout(
        vocabulary.dtype,
        vocabulary.end_of_text,
        sequence_length,
        shard_sequences,
        n_tokens,
        key,
    )
    checkpoint_df = _load_checkpointed_index(
        spark, folder, json.dumps({**layout._asdict(), "fingerprint": fingerprint})
    )
    shards_per_wave = max(1, ceil(layout.n_shards / waves))
    for first_shard in range(0, max(layout.n_shards, 1), shards_per_wave):
        shards = range(first_shard, min(first_shard + shards_per_wave, layout.n_shards))
        completed_df = (
            checkpoint_df
            and checkpoint_df.filter(col("shard").between(first_shard, shards.stop - 1))
            .select("shard")
            .distinct()
        )
        if completed_df and completed_df.count() == len(shards):
            continue
        split_fn = partial(_split_at_sequence_boundaries, layout, part_starts, shards)
        segments_df = tokens.mapInArrow(
            split_fn, "shard long, slot long, position long, doc_id long, tokens binary"
        )
        n_partitions = min(
            shards_per_wave, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = segments_df.repartitionById(
            n_partitions,
            ((col("shard") - first_shard) * n_partitions / shards_per_wave).cast("int"),
        )
        index_df = partitioned_df.sortWithinPartitions("slot", "position").mapInArrow(
            partial(_write_shard_batches, layout, folder.uri), _INDEX_DDL
        )
        with lean_writes(spark):
            (
                index_df.join(completed_df, "shard", "left_anti")
                if completed_df
                else index_df
            ).write.mode("append").parquet(f"{output}/index")
    folder.create(MANIFEST, json.dumps(layout._asdict()))
    return spark.read.schema(_INDEX_DDL).parquet(f"{output}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in a shard folder in training order, starting at ``first_slot``. Does not require Spark."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as manifest:
        layout = Layout(**json.loads(manifest.read()))
    for shard, slots in groupby(
        range(first_slot, layout.n_sequences),
        lambda slot: slot // layout.shard_sequences,
    ):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            for slot in slots:
                offset = slot % layout.shard_sequences * layout.stride
                yield np.frombuffer(file.read_at(layout.stride, offset), layout.dtype)


def _load_checkpointed_index(
    spark: SparkSession, folder: Folder, plan: str
) -> DataFrame | None:
    """Return the index written by an interrupted run with the same ``plan``, if any. A new run saves its plan."""
    if not folder.has(_PLAN) and not folder.has("index"):
        folder.create(_PLAN, plan)
    elif not folder.has(_PLAN) or folder.read(_PLAN) != plan:
        raise FileExistsError(
            f"{folder.path} holds unfinished shards of other rows or arguments"
        )
    return (
        spark.read.schema(_INDEX_DDL).parquet(f"{folder.path}/index")
        if folder.has("index")
        else None
    )


def _tokenize_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's tokens, ``epoch``, range partition (``part``) and offset within that epoch and part."""
    sort_keys = ["ordinal", "digest"]
    texts_df = documents.select(
        col("doc_id").cast("bigint"), doc_sort_key(), sanitized_text()
    )
    partitioned_df = texts_df.withColumn(
        "digest", xxhash64("doc_id", "text")
    ).repartitionByRange(*sort_keys)
    # The window needs no extra shuffle and leaves each range partition sorted.
    occurrence = row_number().over(Window.partitionBy(*sort_keys).orderBy(*sort_keys))
    sorted_df = partitioned_df.withColumn(
        "epoch", (occurrence - 1) % MAX_EPOCHS
    ).withColumn("part", spark_partition_id())
    tokenize_fn = partial(
        _tokenize_batches,
        documents.sparkSession.sparkContext.broadcast(vocabulary.ranks),
    )
    schema = "doc_id long, digest long, epoch int, part int, start long, n_tokens long, tokens binary"
    return stage_table(sorted_df.mapInArrow(tokenize_fn, schema))


def _tokenize_batches(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(Vocabulary(ranks.value))
    epoch_offsets = np.zeros(MAX_EPOCHS, np.int64)
    for batch in slice_batches(batches, _ENCODER_BYTES):
        tokens, offsets = encoder(batch["text"])
        lengths = np.diff(offsets)
        epochs = batch["epoch"].to_numpy()
        starts = np.empty(len(batch), np.int64)
        for epoch in np.unique(epochs):
            bounds = epoch_offsets[epoch] + lengths_to_offsets(lengths[epochs == epoch])
            starts[epochs == epoch], epoch_offsets[epoch] = bounds[:-1], bounds[-1]
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "digest", "epoch", "part")
        }
        yield pa.record_batch(
            passthrough_cols
            | {
                "start": starts,
                "n_tokens": lengths,
                "tokens": to_binary_column(tokens, offsets),
            }
        )


def _compute_stream_offsets(tokens: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return the global token offset of each (epoch, part), the total token count and a fingerprint of all rows."""
    part_stats = (
        tokens.groupBy("epoch", "part")
        .agg(F.sum("n_tokens"), bit_xor(xxhash64("digest", "epoch")))
        .collect()
    )
    token_counts = np.zeros(
        (MAX_EPOCHS, max((row.part for row in part_stats), default=0) + 1), np.int64
    )
    fingerprint = 0
    for epoch, part, n_tokens, digest in part_stats:
        token_counts[epoch, part] = n_tokens
        fingerprint ^= digest
    offsets = lengths_to_offsets(token_counts.ravel())
    return offsets[:-1].reshape(token_counts.shape), int(offsets[-1]), fingerprint


def _split_at_sequence_boundaries(
    layout: Layout,
    part_starts: np.ndarray,
    shards: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, assign slots, and keep the segments that belong to ``shards``."""
    seq_len = layout.sequence_length
    for batch in batches:
        starts = (
            part_starts[batch["epoch"].to_numpy(), batch["part"].to_numpy()]
            + batch["start"].to_numpy()
        )
        ends = starts + batch["n_tokens"].to_numpy()
        segment_counts = (ends - 1) // seq_len - starts // seq_len + 1
        sequence_ids = concat_ranges(starts // seq_len, segment_counts)
        row_indices = np.repeat(np.arange(len(batch)), segment_counts)
        positions = np.maximum(sequence_ids * seq_len, starts[row_indices])
        lengths = (
            np.minimum((sequence_ids + 1) * seq_len, ends[row_indices]) - positions
        )
        slots = feistel_slots(sequence_ids, layout.n_sequences, layout.key)
        shard_ids = slots // layout.shard_sequences
        tokens = to_binary_column(
            to_byte_buffer(batch["tokens"])[0].view(layout.dtype),
            lengths_to_offsets(lengths),
        )
        segments = {
            "shard": shard_ids,
            "slot": slots,
            "position": positions,
            "doc_id": batch["doc_id"].take(row_indices),
            "tokens": tokens,
        }
        yield pa.record_batch(segments).filter(
            (shards.start <= shard_ids) & (shard_ids < shards.stop)
        )


def _write_shard_batches(
    layout: Layout, output: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted segments into shard files, and yield each shard's index rows once it is committed."""
    fs, path = FileSystem.from_uri(output)
    padding = np.full(
        layout.sequence_length, layout.end_of_text, layout.dtype
    ).tobytes()
    for shard, segments in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("shard")
    ):
        tmp_path = f"{path}/.{shard_name(shard)}.{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for slot, slot_segments in groupby(segments, itemgetter("slot")):
                slot_segments = list(slot_segments)
                tokens = b"".join(segment["tokens"] for segment in slot_segments)
                file.write(record := tokens + padding[len(tokens) :])
                index_rows.append(
                    {
                        "slot": slot,
                        "sequence": slot_segments[0]["position"]
                        // layout.sequence_length,
                        "shard": shard,
                        "byte_offset": len(index_rows) * layout.stride,
                        "n_tokens": len(tokens)
                        * layout.sequence_length
                        // layout.stride,
                        "doc_ids": [segment["doc_id"] for segment in slot_segments],
                        "sha256": hashlib.sha256(record).hexdigest(),
                    }
                )
        fs.move(tmp_path, f"{path}/{shard_name(shard)}")
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX)
