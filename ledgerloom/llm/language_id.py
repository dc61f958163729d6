"""Identify language spans in mixed-language text, using script-based candidate filtering and Viterbi decoding."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from ledgerloom.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    run_starts,
)
from ledgerloom.llm.tables import Columns, map_texts, sanitized_text
from ledgerloom.llm.words import (
    INHERITED,
    VOCABULARY_SLICE_BYTES,
    WHOLE_WORD,
    corpus_counts,
    split_words,
    accumulate_gram_counts,
)

UNDETERMINED = "und"

# Unicode ranges for each script. Han and kana share an entry because they can appear in the same word.
SCRIPTS = {
    "latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "han and kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
    "other": [(0x0000, 0x10FFFF)],
}

MAX_LANGUAGES = 2048
MIN_SCRIPT_SHARE = 0.02

_GRAM_SIZES = (1, 2, 3, WHOLE_WORD)
_SCRIPT_ROWS = len(SCRIPTS) + 1
# Scores are quantized to integers at this scale so that decoded paths do not depend on summation order.
_UNITS_PER_NAT = 64
_BLOCK_WORDS = 128


class LanguageModel(NamedTuple):
    """Hashed character n-gram scores and script usage flags for each language."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def script_of(character: str) -> int:
    """Return the 1-based ``SCRIPTS`` index for a letter, ``INHERITED`` for a combining mark, and 0 otherwise."""
    if unicodedata.category(character).startswith("M"):
        return INHERITED
    if not unicodedata.category(character).startswith("L"):
        return 0
    script_matches = (
        any(low <= ord(character) <= high for low, high in blocks)
        for blocks in SCRIPTS.values()
    )
    return next(index for index, is_match in enumerate(script_matches, 1) if is_match)


def fit_languages(documents: DataFrame, model_size: int = 1 << 21) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full ``text`` of all rows with a non-null ``lang``.

    The model has ``model_size`` parameters, split evenly across languages, regardless of corpus size.
    Duplicate rows are counted individually. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """
    labeled_df = documents.filter(col("lang").isNotNull())
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = languages or [UNDETERMINED]
    num_buckets = model_size // len(languages)
    texts = labeled_df.select(
        sanitized_text(),
        (array_position(lit(languages), col("lang")) - 1).alias("label"),
    )
    gram_counts, script_counts = np.split(
        corpus_counts(
            texts, (num_buckets + _SCRIPT_ROWS, len(languages)), _count_grams
        ),
        [num_buckets],
    )
    # Smooth frequencies toward the cross-language mean so that an unseen n-gram favors no language.
    frequencies = gram_counts / np.maximum(
        gram_counts.sum(axis=0, dtype=np.float64), 1
    ).astype(np.float32)
    mean_frequencies = frequencies.mean(axis=1, keepdims=True) + np.float32(
        1 / (1 + gram_counts.sum(dtype=np.float64))
    )
    scores = np.log(0.02 + frequencies / mean_frequencies) / len(_GRAM_SIZES)
    return LanguageModel(
        languages, scores, script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    )


def _count_grams(table: np.ndarray, batch: pa.RecordBatch) -> None:
    words = split_words(batch["text"], script_of)
    word_ids, unique_indices = words.vocabulary()
    labels = batch["label"].to_numpy()[segment_ids(words.text_offsets)]
    accumulate_gram_counts(
        table,
        words.grams(unique_indices, _GRAM_SIZES, len(table) - _SCRIPT_ROWS),
        word_ids,
        labels,
    )
    script_counts = table[-_SCRIPT_ROWS:].reshape(-1)
    script_counts += np.bincount(
        words.kinds.astype(np.int64) * table.shape[1] + labels,
        minlength=len(script_counts),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 8.0,
    keep: Columns = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``spans``, based on each row's full ``text``.

    A word is a run of letters and marks in one script. Its candidates are the languages that use that script,
    or all languages if none does. ``spans`` comes from the best label sequence, with a penalty of
    ``switch_penalty`` nats per language switch. Each span has a ``lang``, ``start`` and exclusive ``end``, with
    offsets in code points. ``lang_pred`` is the language with the most letters, with ties broken by name.
    ``score`` is that language's fraction of the letters, with each span weighted by the model's confidence.

    Null texts and texts without letters are labeled ``und``, with score 0 and no spans. Every text is ``und`` if
    the model learned no languages. Each input row produces one output row, including duplicates and rows with a
    null id, so empty input gives an empty result. Other columns are ignored. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        documents,
        lambda texts: _identify_batch(
            texts,
            LanguageModel(*broadcast_model.value),
            round(switch_penalty * _UNITS_PER_NAT),
        ),
        "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>",
        keep,
        VOCABULARY_SLICE_BYTES * 8 // max(8, len(model.languages)),
    )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: int) -> dict:
    words = split_words(texts, script_of)
    word_ids, unique_indices = words.vocabulary()
    grams_by_size = words.grams(unique_indices, _GRAM_SIZES, len(model.gram_scores))
    log_scores = sum(grams.reduce(np.add, model.gram_scores) for grams in grams_by_size)
    scores = _quantize_scores(
        log_scores, model.uses_script[words.kinds[unique_indices]], penalty
    ).take(word_ids, axis=0)
    labels = viterbi(scores, words.text_offsets, penalty)
    word_rows = segment_ids(words.text_offsets)

    span_starts = run_starts(word_rows, labels)
    span_offsets = np.append(span_starts, len(labels))
    span_rows = word_rows[span_starts]
    span_labels = labels[span_starts]
    span_letter_counts = segment_sums(words.ends - words.starts, span_offsets)
    span_scores = np.add.reduceat(scores, span_starts, dtype=np.int64) / _UNITS_PER_NAT
    exp_scores = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (span_rows, span_labels), span_letter_counts)
    np.add.at(
        weighted_counts,
        (span_rows, span_labels),
        span_letter_counts
        * exp_scores[np.arange(len(span_starts)), span_labels]
        / exp_scores.sum(axis=1),
    )

    predictions = letter_counts.argmax(axis=1)
    language_names = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": language_names.take(
            np.where(letter_counts.any(axis=1), predictions, len(model.languages))
        ),
        "score": weighted_counts[np.arange(len(texts)), predictions]
        / np.maximum(letter_counts.sum(axis=1), 1),
        "spans": to_list_column(
            lengths_to_offsets(np.bincount(span_rows, minlength=len(texts))),
            lang=language_names.take(span_labels),
            start=words.starts[span_starts] - words.text_starts[span_rows],
            end=words.ends[span_offsets[1:] - 1] - words.text_starts[span_rows],
        ),
    }


def _quantize_scores(
    log_scores: np.ndarray, candidate_mask: np.ndarray, penalty: int
) -> np.ndarray:
    """Quantize scores relative to each word's best. A non-candidate language costs more than switching out and back."""
    log_scores = np.where(
        candidate_mask | ~candidate_mask.any(axis=1, keepdims=True), log_scores, -np.inf
    )
    relative_scores = (
        log_scores - log_scores.max(axis=1, keepdims=True)
    ) * _UNITS_PER_NAT
    return (
        np.maximum(relative_scores, -2 * penalty - _UNITS_PER_NAT)
        .round()
        .astype(np.int32)
    )


def viterbi(scores: np.ndarray, text_offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return each word's state (column of ``scores``) on its text's best path. Each switch costs ``penalty``."""
    path_scores = _viterbi_forward(scores, text_offsets, penalty)
    positions = np.arange(len(scores), dtype=np.int32)
    # When backtracking, a path stays in its state until that state's score is at least ``penalty`` below the best.
    last_switch = np.maximum.accumulate(
        np.where(path_scores <= -penalty, positions, np.int32(-1)), axis=1
    )
    labels = np.full(len(scores), -1)
    starts = text_offsets[:-1]
    cursors = text_offsets[1:] - 1
    while (is_active := cursors >= starts).any():
        starts = starts[is_active]
        cursors = cursors[is_active]
        states = path_scores[:, cursors].argmax(axis=0)
        cursors = np.where(
            cursors > starts,
            np.maximum(last_switch[states, cursors - 1], starts - 1),
            starts - 1,
        )
        labels[cursors + 1] = states
    return labels[np.maximum.accumulate(np.where(labels >= 0, positions, 0))]


def _viterbi_forward(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each state's best path score after each word, relative to the highest-scoring state.

    Words are split into blocks, and the pass is vectorized across them. Each block starts from estimated scores
    and is recomputed until they match the previous block's final scores. The effect of the initial scores
    decays quickly, so this usually converges in two passes.
    """
    num_words, num_states = scores.shape
    num_blocks = num_words // _BLOCK_WORDS + 1
    emissions = np.zeros((num_blocks * _BLOCK_WORDS, num_states), np.int32)
    emissions[:num_words] = scores
    emissions = np.ascontiguousarray(
        emissions.reshape(num_blocks, _BLOCK_WORDS, num_states).transpose(1, 2, 0)
    )
    continuation_mask = np.ones(num_blocks * _BLOCK_WORDS, np.int32)
    continuation_mask[text_offsets] = 0
    continuation_mask = continuation_mask.reshape(num_blocks, _BLOCK_WORDS).T
    path_scores = np.empty_like(emissions)
    initial_scores = np.zeros((num_states, num_blocks), np.int32)
    stale_blocks = np.arange(num_blocks)
    while len(stale_blocks):
        prev_scores = initial_scores[:, stale_blocks]
        block_scores = emissions.take(stale_blocks, axis=2)
        for step_scores, step_mask in zip(
            block_scores, continuation_mask.take(stale_blocks, axis=1)
        ):
            step_scores += np.maximum(prev_scores, -penalty) * step_mask
            prev_scores = np.subtract(
                step_scores, step_scores.max(axis=0), out=step_scores
            )
        path_scores[:, :, stale_blocks] = block_scores
        stale_blocks = (
            np.flatnonzero(
                (path_scores[-1, :, :-1] != initial_scores[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_scores[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(num_states, -1)[:, :num_words]
