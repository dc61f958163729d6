import zlib
from itertools import pairwise, product
from math import exp, floor, log

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.quality_ranking import (
    fit_bradley_terry,
    apply_quantile_cutoff,
    fit_ranker,
    preferences_from_labels,
    rank_documents,
    find_cutoff_quantile,
    extract_text_features,
)
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    read_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_bradley_terry_recovers_weights_from_noisy_comparisons():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    assert fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs), 0.01
    ) == pytest.approx(true_weights, abs=0.07)


def test_ranker_learns_preferences_and_cutoff_keeps_top_quantile(spark):
    texts = [
        random_text(n, 200).replace(" ", " ### ", 20 * (n % 5)) for n in range(100)
    ]
    labels_df = spark.createDataFrame(
        [(n, -(n % 5)) for n in range(60)] + [(None, 0), (61, None), (777, 0)],
        LABELS_SCHEMA,
    )
    ranker = fit_ranker(
        create_documents_df(spark, documents_from_texts(texts) + edge_case_documents()),
        preferences_from_labels(labels_df),
    )
    ranked_df = rank_documents(
        create_documents_df(spark, documents_from_texts(texts)), ranker
    )
    results = collect_by_id(
        apply_quantile_cutoff(ranked_df, 0.8, score_at_cut=0.3),
        documents_from_texts(texts),
    )
    assert {doc_id for doc_id, row in results.items() if row["kept"]} == set(
        range(0, 100, 5)
    )
    assert all(row["kept"] == (row["score"] >= 0.3) for row in results.values())
    assert (
        find_cutoff_quantile(
            ranked_df,
            spark.createDataFrame(
                [(n, int(n % 5 == 0)) for n in range(100)], LABELS_SCHEMA
            ),
        )
        == 0.8
    )

    edge_case_results = collect_by_id(
        apply_quantile_cutoff(
            rank_documents(create_documents_df(spark, edge_case_documents()), ranker),
            0.5,
        ),
        edge_case_documents(),
    )
    assert (
        all(0 <= row["score"] <= 1 for row in edge_case_results.values())
        and edge_case_results[9001]["score"] == edge_case_results[9002]["score"]
    )


def test_word_features_match_reference_counts():
    texts = [
        "",
        " \n",
        "a A a b a b",
        "one-very-long-word-indeed 😀 é",
        random_text(0, 500),
        "x",
    ]
    for text, features in zip(texts, extract_text_features(pa.array(texts))):
        words = split_words(text.lower())
        bigrams, n = list(pairwise(words)), max(len(words), 1)
        counts = [
            sum(a == b for a, b in bigrams),
            len(words) - len(set(words)),
            len(bigrams) - len(set(bigrams)),
        ]
        counts += [
            sum(low <= len(word) <= high for word in words)
            for low, high in [(1, 1), (1, 3), (16, 99)]
        ]
        length_features = [log(n) / 20, log(1 + sum(map(len, words)) / n) / 2]
        assert features[:8] == pytest.approx(
            length_features + [count / n for count in counts]
        )


def test_ranking_matches_gradient_descent_and_cutoff_matches_exhaustive_search(spark):
    texts = [random_text(n, 80).replace(" ", " # ", 2 * n) for n in range(30)] + [
        random_text(0, 80),
        "",
    ]
    labels = [(n < 15) != (n % 7 == 3) for n in range(len(texts))]
    pairs = [
        (a, b)
        for a, b in product(range(len(texts)), repeat=2)
        if labels[a] and not labels[b] and (a + b) % 4 == 0
    ]
    features = [extract_text_features(pa.array([text]))[0] for text in texts]
    feature_diffs, weights = [
        features[winner] - features[loser] for winner, loser in pairs
    ], np.zeros_like(features[0])
    for _ in range(1500):
        weights -= 0.02 * (
            weights - sum(diff / (1 + exp(diff @ weights)) for diff in feature_diffs)
        )

    documents_df = create_documents_df(spark, documents_from_texts(texts))
    ranker = fit_ranker(
        documents_df, spark.createDataFrame(pairs, "winner long, loser long"), ridge=1
    )
    ranked_df = rank_documents(documents_df, ranker)
    results = [
        row
        for _, row in sorted(
            collect_by_id(ranked_df, documents_from_texts(texts)).items()
        )
    ]
    assert [row["strength"] + ranker.offset for row in results] == pytest.approx(
        np.dot(features, weights), abs=0.005
    )
    buckets = [floor(row["strength"] * 100) for row in results]
    assert [row["quantile"] for row in results] == [
        sum(other < bucket for other in buckets) / len(buckets) for bucket in buckets
    ]

    def count_errors(cutoff):
        return sum(
            (row["quantile"] >= cutoff) != label for row, label in zip(results, labels)
        )

    cutoff = find_cutoff_quantile(
        ranked_df,
        spark.createDataFrame(list(enumerate(map(int, labels))), LABELS_SCHEMA),
    )
    assert (
        count_errors(cutoff)
        == min(count_errors(row["quantile"]) for row in results)
        > 0
    )


@pytest.mark.parametrize("texts", [[], ["a", None]])
def test_keeps_all_documents_when_preferences_are_empty(spark, texts):
    documents_df = create_documents_df(spark, documents_from_texts(texts))
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    ranked_df = rank_documents(
        documents_df, fit_ranker(documents_df, preferences_from_labels(labels_df))
    )
    assert [
        row.kept
        for row in apply_quantile_cutoff(
            ranked_df, find_cutoff_quantile(ranked_df, labels_df)
        ).collect()
    ] == [True] * len(texts)


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    results = collect_by_id(queries.quality_scores(spark, sample), read_rows(sample))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in results.items()
    )
    labeled_results = [
        (row["quality"], results[row["doc_id"]]) for row in read_rows(sample, "labels")
    ]
    assert (
        np.mean(
            [
                label == row["predicted"]
                for label, row in labeled_results
                if row["held_out"]
            ]
        )
        > 0.95
    )
