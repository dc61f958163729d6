"""Score texts for toxicity by running a GRU over sliding windows of words.

Each word has two representations: a whole-word embedding and a subword embedding. The subword embedding is the
sum of embeddings for the word's prefixes, suffixes and character 4-grams, so it captures character order and
generalizes to unseen word forms. All embeddings are initialized to zero and trained jointly with the network.
"""

from __future__ import annotations

from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from ledgerloom.llm import gru
from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    make_span_hasher,
)
from ledgerloom.llm.tables import join_labels, map_texts, stage_table
from ledgerloom.llm.words import (
    VOCABULARY_SLICE_BYTES,
    Grams,
    Words,
    in_word,
    split_words,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_AFFIX_LENGTHS = range(3, 9)
_GRAM_SIZE = 4
_EMBEDDING_ROWS = 1 << 19
_EMBEDDING_SIZE = 8
_HIDDEN_SIZE = 8
_WINDOW_CHUNK_SIZE = 512
_WORD_CHUNK_SIZE = 1 << 13

_BATCH_WINDOWS = 128
_STEPS_PER_ROUND = 50
_WARM_UP_STEPS = 150
# Keep the network's learning rate low, or the embedding space drifts faster than rare words can adapt.
_NETWORK_LEARNING_RATE = 0.003
_EMBEDDING_LEARNING_RATE = 5.0
_SHRINKAGE = 0.7
_HARD_WINDOWS = 500
# Labels can be noisy, so the lowest-scoring toxic texts are excluded from the positive examples.
_TRUSTED_SHARE = 0.95


class ToxicityModel(NamedTuple):
    """Hashed word and subword embeddings, and the GRU weights."""

    embeddings: np.ndarray
    weights: gru.Weights


class _Windows(NamedTuple):
    """Sliding windows as half-open ranges of word indices, with the offset of each text's first window."""

    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def over(cls, word_offsets: np.ndarray) -> _Windows:
        lengths = np.diff(word_offsets)
        counts = np.maximum(
            -(-(lengths - WINDOW_WORDS) // WINDOW_STRIDE) + 1, lengths > 0
        )
        starts = np.repeat(word_offsets[:-1], counts) + WINDOW_STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        return cls(
            starts,
            np.minimum(starts + WINDOW_WORDS, np.repeat(word_offsets[1:], counts)),
            lengths_to_offsets(counts),
        )

    def places(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index at each time step of the given windows, and a mask that is false for padding."""
        positions = self.starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        return (
            np.minimum(positions, self.ends[window_indices] - 1),
            positions < self.ends[window_indices],
        )

    def strongest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the top-scoring window for each text that has windows, taking the first on ties."""
        text_ids = segment_ids(self.text_offsets)
        return np.lexsort((-scores, text_ids))[run_starts(text_ids)]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
    steps: int = 500,
) -> ToxicityModel:
    """Train a model on the full texts of the documents whose ``label`` is 1 (toxic) or 0.

    Training uses a hash-based sample, with each class capped at half of ``sample_rows`` and half of
    ``sample_bytes``. The class prior is computed over all labelled texts. Duplicate texts and rows count
    once, and null labels and ids are ignored. If either class is missing, as with empty input, every text
    that contains words gets the same score.
    """
    labelled_df = join_labels(documents, labels.filter(col("label").isin(0, 1)))
    grouped_by_text = labelled_df.groupBy(
        xxhash64("text").alias("lot"), octet_length("text").alias("bytes"), "label"
    )
    deduplicated_df = stage_table(grouped_by_text.agg(F.min("doc_id").alias("doc_id")))
    class_counts = dict(deduplicated_df.groupBy("label").count().collect())
    model = _train_model(
        _sample_texts(
            labelled_df, deduplicated_df, sample_rows // 2, sample_bytes // 2
        ),
        steps,
    )
    # Training batches are class-balanced, so correct the bias for the class prior.
    model.weights["bias"] += np.log(
        (class_counts.get(1, 0) + 0.1) / (class_counts.get(0, 0) + 1)
    )
    return model


def _sample_texts(
    labelled_df: DataFrame, deduplicated_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    sampled_ids = []
    for label in (0, 1):
        remaining_bytes = max_bytes
        for row in (
            deduplicated_df.filter(col("label") == label).orderBy("lot").take(max_rows)
        ):
            if row.bytes <= remaining_bytes:
                sampled_ids.append(row.doc_id)
                remaining_bytes -= row.bytes
    sample_df = (
        labelled_df.filter(col("doc_id").isin(sampled_ids))
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return sample_df.toArrow().sort_by("doc_id")


def _hash_word_features(words: Words, word_indices: np.ndarray) -> list[Grams]:
    """Hash the given words to two groups of embedding rows: whole words, and prefixes, suffixes and n-grams."""
    lengths = words.ends[word_indices] - words.starts[word_indices]
    hash_spans = make_span_hasher(
        words.codes[concat_ranges(words.starts[word_indices], lengths)]
    )
    bounds = lengths_to_offsets(lengths)
    word_starts, word_ends = bounds[:-1], bounds[1:]

    def hash_to_buckets(starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
        return ((hash_spans(starts, ends) + salt) % _EMBEDDING_ROWS).astype(np.int32)

    affix_counts = (lengths - _AFFIX_LENGTHS.start).clip(0, len(_AFFIX_LENGTHS))
    gram_counts = np.maximum(lengths - _GRAM_SIZE + 1, 1)
    affix_lengths = concat_ranges(
        np.full(len(word_indices), _AFFIX_LENGTHS.start), affix_counts
    )
    gram_starts = concat_ranges(word_starts, gram_counts)
    prefix_starts = word_starts.repeat(affix_counts)
    suffix_ends = word_ends.repeat(affix_counts)
    offsets = lengths_to_offsets(2 * affix_counts + gram_counts)
    subword_buckets = np.empty(offsets[-1], np.int32)
    subword_buckets[concat_ranges(offsets[:-1], affix_counts)] = hash_to_buckets(
        prefix_starts, prefix_starts + affix_lengths, 1
    )
    subword_buckets[concat_ranges(offsets[:-1] + affix_counts, affix_counts)] = (
        hash_to_buckets(suffix_ends - affix_lengths, suffix_ends, 2)
    )
    subword_buckets[concat_ranges(offsets[1:] - gram_counts, gram_counts)] = (
        hash_to_buckets(
            gram_starts,
            np.minimum(gram_starts + _GRAM_SIZE, word_ends.repeat(gram_counts)),
            3,
        )
    )
    return [
        Grams(
            hash_to_buckets(word_starts, word_ends, 0), np.arange(len(word_indices) + 1)
        ),
        Grams(subword_buckets, offsets),
    ]


def _embed_words(model: ToxicityModel, feature_groups: list[Grams]) -> np.ndarray:
    """Return each word's input vector: its summed embeddings from each feature group, concatenated."""
    n_words = len(feature_groups[0].buckets)
    chunks = np.array_split(np.arange(n_words), n_words // _WORD_CHUNK_SIZE + 1)
    return np.vstack(
        [
            np.hstack(
                [
                    group.of(chunk).reduce(np.add, model.embeddings)
                    for group in feature_groups
                ]
            )
            for chunk in chunks
        ]
    )


def _build_masked_inputs(features: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(features.transpose(0, 2, 1)) * mask[:, None]


def _window_logits(
    model: ToxicityModel, features: np.ndarray, word_ids: np.ndarray, windows: _Windows
) -> np.ndarray:
    """Compute a logit per window. ``word_ids`` maps each word to its row in ``features``."""
    logits = np.empty(len(windows.starts))
    for start in range(0, len(logits), _WINDOW_CHUNK_SIZE):
        positions, mask = windows.places(
            chunk := slice(start, start + _WINDOW_CHUNK_SIZE)
        )
        logits[chunk] = gru.forward(
            model.weights,
            _build_masked_inputs(features.take(word_ids[positions], axis=0), mask),
            mask,
        ).logits
    return logits


def _train_step(
    model: ToxicityModel,
    feature_groups: list[Grams],
    word_ids: np.ndarray,
    mask: np.ndarray,
    targets: np.ndarray,
) -> gru.Weights:
    """Apply an SGD update to the embeddings for one batch of windows, and return the network's gradients.

    Unlike Adam, plain SGD updates an embedding in proportion to its frequency, so rare words stay neutral.
    """
    unique_ids, inverse = np.unique(word_ids, return_inverse=True)
    batch_groups = [group.of(unique_ids) for group in feature_groups]
    trace = gru.forward(
        model.weights,
        _build_masked_inputs(_embed_words(model, batch_groups)[inverse], mask),
        mask,
        training=True,
    )
    logit_grads = (gru.sigmoid(trace.logits) - targets).astype(np.float32) / len(
        targets
    )
    weight_grads, input_grads = gru.backward(model.weights, trace, logit_grads)
    for feature, feature_grads in enumerate(
        (input_grads * mask[:, None]).transpose(1, 0, 2)
    ):
        group, dim = batch_groups[feature // _EMBEDDING_SIZE], feature % _EMBEDDING_SIZE
        updates = _EMBEDDING_LEARNING_RATE * np.bincount(
            inverse.ravel(), feature_grads.ravel()
        ).astype(np.float32)
        np.subtract.at(
            model.embeddings.reshape(-1),
            group.buckets * _EMBEDDING_SIZE + dim,
            updates.repeat(np.diff(group.offsets)),
        )
    return weight_grads


def _top_windows(window_indices: np.ndarray, logits: np.ndarray, k: int) -> np.ndarray:
    return window_indices[np.argsort(-logits[window_indices])[:k]]


def _train_model(sample: pa.Table, steps: int) -> ToxicityModel:
    """Train with multiple-instance learning, since a text's label does not locate the toxic span.

    Warm-up uses random windows that inherit their text's label. Later steps use the top-scoring window of each
    text, plus hard negatives: the top-scoring windows across all clean texts. Each round soft-thresholds the
    embedding norms to remove spurious associations. The fewer the toxic texts, the stronger the shrinkage.
    """
    rng = np.random.default_rng(0)
    weights = gru.initial_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    model = ToxicityModel(
        np.zeros((_EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32), weights
    )
    words = split_words(sample["text"].combine_chunks(), in_word)
    text_labels = sample["label"].to_numpy()[np.diff(words.text_offsets) > 0]
    if len(set(text_labels)) < 2:
        return model
    word_ids, unique_indices = words.vocabulary()
    feature_groups = _hash_word_features(words, unique_indices)
    windows = _Windows.over(words.text_offsets)
    optimiser = gru.Adam(weights)
    window_counts = np.diff(np.unique(windows.text_offsets))
    negatives, positives = (
        np.flatnonzero(text_labels.repeat(window_counts) == label) for label in (0, 1)
    )
    pools, batch_labels = [negatives, negatives, positives, positives], np.repeat(
        [0, 0, 1, 1], _BATCH_WINDOWS // 4
    )
    shrinkage = _SHRINKAGE / sqrt(text_labels.sum())
    for step in range(steps):
        if step % _STEPS_PER_ROUND == 0 and step >= _WARM_UP_STEPS:
            logits = _window_logits(
                model, _embed_words(model, feature_groups), word_ids, windows
            )
            top_per_text = windows.strongest(logits)
            top_positives = _top_windows(
                top_per_text[text_labels == 1],
                logits,
                ceil(_TRUSTED_SHARE * text_labels.sum()),
            )
            pools = [
                _top_windows(negatives, logits, _HARD_WINDOWS),
                top_per_text[text_labels == 0],
                top_positives,
                top_positives,
            ]
        positions, mask = windows.places(
            np.concatenate([rng.choice(pool, _BATCH_WINDOWS // 4) for pool in pools])
        )
        optimiser.step(
            _train_step(model, feature_groups, word_ids[positions], mask, batch_labels),
            _NETWORK_LEARNING_RATE * (1 - step / steps),
        )
        if (
            step % _STEPS_PER_ROUND == _STEPS_PER_ROUND // 2
            and step + _STEPS_PER_ROUND < steps
        ):
            norms = np.linalg.norm(model.embeddings, axis=1, keepdims=True)
            model.embeddings[:] *= 1 - shrinkage / np.maximum(norms, shrinkage)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the most toxic window's ``start`` and ``end`` in code points.

    Windows of 32 words with a stride of 24 cover the whole text, and its score is the maximum window score.
    Null texts and texts without words score 0 and have a null span. There is exactly one output row per input row,
    including duplicates and rows with a null id. The score depends only on ``text``. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        documents,
        lambda texts: _score_texts(texts, ToxicityModel(*broadcast_model.value)),
        "score double, start long, end long",
        slice_bytes=VOCABULARY_SLICE_BYTES,
    )


def _score_texts(texts: pa.Array, model: ToxicityModel) -> dict:
    words = split_words(texts, in_word)
    word_ids, unique_indices = words.vocabulary()
    windows = _Windows.over(words.text_offsets)
    logits = _window_logits(
        model,
        _embed_words(model, _hash_word_features(words, unique_indices)),
        word_ids,
        windows,
    )
    top_per_text = windows.strongest(logits)
    has_no_words = np.diff(words.text_offsets) == 0
    scores = np.zeros(len(texts))
    spans = np.zeros((2, len(texts)), np.int64)
    scores[~has_no_words] = gru.sigmoid(logits[top_per_text])
    spans[:, ~has_no_words] = (
        words.starts[windows.starts[top_per_text]],
        words.ends[windows.ends[top_per_text] - 1],
    )
    start, end = (
        pa.array(offsets, mask=has_no_words)
        for offsets in spans - words.text_starts[:-1]
    )
    return {"score": scores, "start": start, "end": end}
