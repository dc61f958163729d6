"""Score documents with a Bradley-Terry model trained on pairwise preferences, and apply a quantile cutoff."""

from __future__ import annotations

import unicodedata
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    lit,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    mix64,
    segment_ids,
    segment_sums,
    run_starts,
)
from ledgerloom.llm.tables import join_facts, map_texts, stage_table
from ledgerloom.llm.words import (
    classify_code_points,
    code_points,
    not_space,
    split_words,
)
from ledgerloom.operators.joins import lookup_join

# Character classes: uppercase, other letters, numbers, punctuation and symbols, whitespace.
# The most informative individual characters each get a class of their own.
_CATEGORIES = (("Lu",), ("L", "M"), ("N",), ("P", "S"), ("Z", "C"))
_SIGNS = "\n.,!?|#*$%&<>"
_WORD_BUCKETS = 256

# Strengths are ranked in bins of 0.01, and clipped to a range beyond which the win probability saturates.
_STEPS_PER_UNIT = 100
_MAX_STRENGTH = 100


class Ranker(NamedTuple):
    """Linear Bradley-Terry model: A is preferred to B with probability ``sigmoid(strength_a - strength_b)``."""

    weights: np.ndarray
    offset: float

    def strengths(self, texts: pa.Array) -> np.ndarray:
        return (
            (extract_text_features(texts) * self.weights).sum(axis=1) - self.offset
        ).clip(-_MAX_STRENGTH, _MAX_STRENGTH)


def _character_class(character: str) -> int:
    if character in _SIGNS:
        return len(_CATEGORIES) + _SIGNS.index(character)
    return next(
        index
        for index, prefixes in enumerate(_CATEGORIES)
        if unicodedata.category(character).startswith(prefixes)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: length, word lengths, repetition, character classes and hashed word frequencies.

    Character and word frequencies are square-root transformed so that all features have a similar range.
    """
    words = split_words(texts, not_space)
    hashes = words.hashes()
    text_ids = segment_ids(words.text_offsets)
    lengths = words.ends - words.starts
    n_words = np.maximum(np.diff(words.text_offsets), 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.text_offsets) / n_words

    def duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(text_ids << 40 | (keys >> 24).astype(np.int64))
        is_duplicate = np.ones(len(sorted_keys), bool)
        is_duplicate[run_starts(sorted_keys)] = False
        return mean_per_text(is_duplicate)

    def histogram(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + bins, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    prev_hashes = np.where(np.diff(text_ids, prepend=-1) == 0, np.roll(hashes, 1), 0)
    ratios = [
        mean_per_text(hashes == prev_hashes),
        duplicate_ratio(hashes),
        duplicate_ratio(mix64(prev_hashes) ^ hashes),
    ]
    ratios += [
        mean_per_text(lengths == 1),
        mean_per_text(lengths <= 3),
        mean_per_text(lengths > 15),
    ]
    codes, text_starts = code_points(texts)
    char_freqs = histogram(
        segment_ids(text_starts),
        classify_code_points(codes, _character_class)[1:],
        len(_CATEGORIES) + len(_SIGNS),
    )
    word_freqs = histogram(
        text_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
    )
    length_features = [np.log(n_words) / 20, np.log1p(mean_per_text(lengths)) / 2]
    return np.column_stack(
        [*length_features, *ratios, np.sqrt(char_freqs), np.sqrt(word_freqs) / 2]
    )


def preferences_from_labels(
    labels: DataFrame, max_rows: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build ``winner`` and ``loser`` id pairs from the ``doc_id`` and numeric ``label`` of up to ``max_rows`` rows.

    Rows are sampled by hash, and each is paired with ``pairs_per_doc`` random rows that have a lower label.
    Rows with nulls are dropped.
    """
    valid_labels = (
        labels.select(col("doc_id").cast("bigint"), "label").dropna().distinct()
    )
    sample = (
        valid_labels.orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
        .toArrow()
        .sort_by("label")
    )
    ids = sample["doc_id"].to_numpy()
    label_values = sample["label"].to_numpy()
    n_lower = np.searchsorted(label_values, label_values)
    winners = np.repeat(np.flatnonzero(n_lower), pairs_per_doc)
    losers = (np.random.default_rng(0).random(len(winners)) * n_lower[winners]).astype(
        np.int64
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": ids[winners], "loser": ids[losers]})
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    ridge: float = 0.01,
) -> Ranker:
    """Fit a ranker by minimising logistic loss on ``winner`` - ``loser`` feature differences with Newton's method.

    Uses at most ``max_pairs`` pairs, sampled by hash. Features are extracted from the full texts on the
    executors, so the texts are never collected to the driver. Pairs with a null or unknown id are dropped.
    If there are no pairs, all texts get the same strength.
    """
    pairs = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    pairs = stage_table(pairs)
    training_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    doc_features = map_texts(
        join_facts(documents, training_ids, "doc_id", "left_semi"),
        _pack_features,
        "features binary",
    )
    rows = (
        doc_features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = extract_text_features(pa.array([""])).shape[1]
    features = (
        to_byte_buffer(rows["features"])[0].view(np.float32).reshape(-1, n_features)
    )
    row_by_id = {doc_id: row for row, doc_id in enumerate(rows["doc_id"].to_pylist())}
    valid_pairs = sorted(
        (row_by_id[winner], row_by_id[loser])
        for winner, loser in pairs.collect()
        if {winner, loser} <= row_by_id.keys()
    )
    winners, losers = np.array(valid_pairs, np.int64).reshape(-1, 2).T
    weights = fit_bradley_terry(
        (features[winners] - features[losers]).astype(np.float64), ridge
    )
    return Ranker(weights, float((features @ weights).mean()) if len(features) else 0.0)


def _pack_features(texts: pa.Array) -> dict:
    features = extract_text_features(texts).astype(np.float32)
    return {
        "features": to_binary_column(
            features.reshape(-1), np.arange(len(texts) + 1) * features.shape[1]
        )
    }


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Return the L2-regularised maximum likelihood weights for winner-minus-loser feature differences."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_probs @ differences
        scaled = differences * np.sqrt(error_probs * (1 - error_probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def rank_documents(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """Score the full ``text`` and return ``doc_id``, ``strength`` and ``quantile``, the fraction of rows ranked lower.

    Strengths that round down to the same hundredth tie. Quantiles are computed from a histogram of all rows
    to avoid a global sort. Null text is treated as empty. Returns one row per input row, including duplicates
    and rows with a null id, so empty input returns no rows. Other columns are ignored.
    """
    scored = stage_table(
        map_texts(
            documents,
            lambda texts: {"strength": ranker.strengths(texts)},
            "strength double",
        )
    )
    scored = scored.withColumn("step", floor(col("strength") * _STEPS_PER_UNIT))
    histogram = scored.groupBy("step").count().toArrow().sort_by("step")
    counts = histogram["count"].to_numpy()
    quantiles = pa.table(
        {
            "step": histogram["step"],
            "quantile": (counts.cumsum() - counts) / max(counts.sum(), 1),
        }
    )
    return scored.join(
        broadcast(documents.sparkSession.createDataFrame(quantiles)), "step"
    ).drop("step")


def find_cutoff_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the cutoff quantile that misclassifies the fewest documents with a ``label`` of 1 (keep) or 0 (drop).

    Ties are broken by the midpoint of the tied cutoffs' strength range. Returns 0 if no document is labelled 0.
    """
    by_quantile = lookup_join(
        ranked, labels.select("doc_id", "label"), "doc_id"
    ).groupBy("quantile")
    positives = count_if(col("label") == 1).alias("good")
    negatives = count_if(col("label") == 0).alias("bad")
    bins = (
        by_quantile.agg(F.min("strength").alias("strength"), positives, negatives)
        .toArrow()
        .sort_by("quantile")
    )
    quantiles, strengths, positives, negatives = (
        column.to_numpy() for column in bins.columns
    )
    if not negatives.any():
        return 0.0
    errors = np.cumsum(positives - negatives) - (positives - negatives)
    best_indices = np.flatnonzero(errors == errors.min())
    midpoint = (
        strengths[max(best_indices[0] - 1, 0)] + strengths[best_indices[-1]]
    ) / 2
    return float(
        quantiles[best_indices[np.searchsorted(strengths[best_indices], midpoint)]]
    )


def apply_quantile_cutoff(
    ranked: DataFrame, quantile: float, score_at_cut: float = 0.5
) -> DataFrame:
    """Add a ``kept`` flag for rows at or above ``quantile``, and a ``score`` from 0 to 1 that increases with strength.

    The score is the win probability against a reference strength, calibrated so that only the kept rows
    score at least ``score_at_cut``. Tied rows are kept or dropped together.
    """
    is_kept = col("quantile") >= quantile
    max_dropped = F.max(when(~is_kept, col("strength")))
    min_kept = F.min(when(is_kept, col("strength")))
    cutoff = ranked.agg(
        coalesce((max_dropped + min_kept) / 2, min_kept - 1, max_dropped + 1, lit(0.0))
    ).first()[0]
    reference_strength = cutoff - log(score_at_cut / (1 - score_at_cut))
    return ranked.withColumns(
        {"score": 1 / (1 + exp(reference_strength - col("strength"))), "kept": is_kept}
    )
