from collections import Counter
from itertools import pairwise, product
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.language_id import (
    fit_languages,
    identify_languages,
    script_of,
    viterbi,
)
from ledgerloom.llm.words import split_words
from tests.llm.corpora import (
    collect_by_id,
    document,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    read_rows,
)

SYLLABLES = {
    "ka": "ka lo mi ter su an",
    "zw": "zwü sch cht öff ung",
    "ru": "да не сто ли про",
}


def random_text_in_language(lang, num_words, seed=0):
    return random_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(n, random_text_in_language(lang, 200, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 5, 1)
    ]
    return fit_languages(
        create_documents_df(
            spark,
            [
                *rows,
                document(None, None, "ka"),
                document(0, random_text_in_language("zw", 9000), None),
            ],
        )
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        (lang, random_text_in_language(lang, num_words))
        for lang, num_words in [("ka", 300), ("zw", 12), ("ru", 1), ("ka", 20)]
    ]
    text = "😀 " + ", ".join(segment for _, segment in segments) + "!"
    result = identify_languages(
        create_documents_df(spark, documents_from_texts([text.upper()])), model
    ).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == segments
    assert result.lang_pred == "ka" and 0.9 < result.score < 1


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    documents_df = create_documents_df(
        spark,
        documents_from_texts(
            [
                f"{random_text_in_language('ka', 9)} ung {random_text_in_language('ka', 9)}"
            ]
        ),
    )
    assert [
        len(identify_languages(documents_df, model, penalty).first().spans)
        for penalty in (1, 20)
    ] == [3, 1]


def test_edge_cases_are_assigned_a_language_or_undetermined(spark, model):
    rows = documents_from_texts(["12 + 3 = 15 ½", "ελληνικά"]) + edge_case_documents()
    results = collect_by_id(
        identify_languages(create_documents_df(spark, rows), model), rows
    )
    assert {doc_id for doc_id, row in results.items() if row["lang_pred"] == "und"} == {
        0,
        9001,
        9002,
        9003,
    }
    assert (results[0]["score"], results[0]["spans"]) == (0, [])
    assert results[1]["lang_pred"] in SYLLABLES and results[1][
        "score"
    ] == pytest.approx(1 / 3, abs=0.05)
    assert (
        identify_languages(
            create_documents_df(spark, documents_from_texts([None])), model
        )
        .first()
        .lang_pred
        == "und"
    )


def test_split_words_keeps_attached_combining_marks_and_skips_standalone_ones():
    words = split_words(
        pa.array(["हिन्दी தமிழ் น้ำ cafe\u0301s \u0301\u0301 1\u0301"]), script_of
    )
    assert (words.ends - words.starts).tolist() == [6, 5, 3, 6]


def test_model_fitted_on_empty_corpus_predicts_undetermined(spark):
    model = fit_languages(create_documents_df(spark, []))
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
    assert (
        identify_languages(
            create_documents_df(spark, documents_from_texts(["word"])), model
        )
        .first()
        .lang_pred
        == "und"
    )


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_blocked_viterbi_finds_optimal_path(penalty):
    offsets = np.cumsum([0, 1, 0, 127, 128, 700, 2, 0])
    scores = np.random.default_rng(penalty).integers(-9, 1, (offsets[-1], 3), np.int32)
    labels = viterbi(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        best_scores = np.zeros(3, int)
        path = labels[start:end]
        for row in scores[start:end]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        assert (
            scores[np.arange(start, end), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def reference_ngrams(word):
    padded = f" {word} "
    return [
        (n, padded[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ] + [(0, padded)]


def reference_scores(counts, word):
    """Score the word for each language that uses its script, based on unhashed n-gram counts."""
    scores = dict.fromkeys(["ru"] if word[0] in SYLLABLES["ru"] else ["ka", "zw"], 0.0)
    for ngram, lang in product(reference_ngrams(word), scores):
        frequencies = {
            name: lang_counts[ngram] / lang_counts.total()
            for name, lang_counts in counts.items()
        }
        background = sum(frequencies.values()) / len(frequencies) + 1 / (
            1 + sum(lang_counts.total() for lang_counts in counts.values())
        )
        scores[lang] += log(0.02 + frequencies[lang] / background) / 4
    return scores


def test_spans_are_optimal_under_reference_ngram_model(spark):
    training_texts = {lang: random_text_in_language(lang, 40) for lang in SYLLABLES}
    rng = Random(0)
    penalty = 4
    counts = {
        lang: Counter(
            ngram
            for word in training_texts[lang].split()
            for ngram in reference_ngrams(word)
        )
        for lang in training_texts
    }
    model = fit_languages(
        create_documents_df(
            spark, [document(0, text, lang) for lang, text in training_texts.items()]
        )
    )
    lang_sequences = (rng.choices([*SYLLABLES], [3, 3, 1], k=9) for _ in range(60))
    rows = documents_from_texts(
        [
            " ".join(random_text_in_language(lang, 1, rng.random()) for lang in langs)
            for langs in lang_sequences
        ]
    )
    results = collect_by_id(
        identify_languages(create_documents_df(spark, rows), model, penalty), rows
    )

    def score_path(scores, path):
        return sum(
            word_scores[lang] for word_scores, lang in zip(scores, path)
        ) - penalty * sum(a != b for a, b in pairwise(path))

    for row in rows:
        words, result, letter_counts = (
            row["text"].split(),
            results[row["doc_id"]],
            Counter(),
        )
        scores = [reference_scores(counts, word) for word in words]
        path = [
            span["lang"]
            for span in result["spans"]
            for _ in row["text"][span["start"] : span["end"]].split()
        ]
        # Allow for quantization error: each word's scores are rounded to 1/64 nat.
        assert (
            score_path(scores, path)
            >= max(score_path(scores, candidate) for candidate in product(*scores))
            - len(words) / 64
        )
        for word, lang in zip(words, path, strict=True):
            letter_counts[lang] += len(word)
        assert result["lang_pred"] == max(sorted(letter_counts), key=letter_counts.get)


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    rows = read_rows(sample)
    results = collect_by_id(queries.document_languages(spark, sample), rows)
    is_correct = [
        results[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in rows
        if results[row["doc_id"]]["held_out"]
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
