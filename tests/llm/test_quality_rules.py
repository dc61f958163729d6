from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import quality_rules, queries, robust
from tests.llm.corpora import (
    collect_by_id,
    document,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    read_rows,
    split_words,
)


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def collect_and_verify(result_df, rows):
    results = collect_by_id(result_df, rows)
    for row in rows:
        assert expected_counts(row["text"]).items() <= results[row["doc_id"]].items()
    return results


def test_counts_and_base_rules_on_edge_cases(spark):
    repeated_phrase = " ".join(f"w{n}" for n in range(9))
    texts = [
        "a " * 8,
        "a " * 9,
        "a\n\na\n \n \na\r\n<#>",
        random_text(1, 19),
        random_text(1, 20),
    ]
    texts += [
        f"{repeated_phrase} {random_text(2, filler_words)} {repeated_phrase}"
        for filler_words in (41, 42)
    ]
    rows = documents_from_texts(texts) + edge_case_documents()
    results = collect_and_verify(
        quality_rules.apply_quality_rules(create_documents_df(spark, rows)), rows
    )
    assert [results[doc_id]["base_failed"] for doc_id in (3, 4, 5, 6)] == [
        True,
        False,
        True,
        False,
    ]
    assert all(
        not row["kept"] and row["distance"] is None
        for row in results.values()
        if row["base_failed"]
    )
    assert results[9004]["distance"] == results[9005]["distance"] == pytest.approx(0)


def test_outliers_are_detected_per_group(spark):
    def make_table_text(seed):
        return random_text(seed, 100).replace(" ", " | ")

    rows = [
        document(n, make_table_text(n) if n < 16 else random_text(n, 100))
        for n in range(40)
    ]
    rows += [document(n, make_table_text(n), source="tables") for n in range(40, 50)]
    results = collect_by_id(
        quality_rules.apply_quality_rules(create_documents_df(spark, rows)), rows
    )
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == set(
        range(16)
    )


def generate_styled_text(long_word_ratio, capitalized_ratio, num_words=2000):
    """Generate text with the given proportions of long and capitalized words."""
    return " ".join(
        "wW"[n < capitalized_ratio * num_words]
        + f"{n:04d}"
        + "long" * (n < long_word_ratio * num_words)
        for n in range(num_words)
    )


def test_outlier_detection_uses_per_group_covariance(spark):
    rng = np.random.default_rng(0)

    def generate_group(source, covariance):
        ratios = rng.multivariate_normal([0.5, 0.5], covariance, 300).tolist()
        return [
            document(None, generate_styled_text(*pair), source=source)
            for pair in ratios
        ]

    rows = (
        generate_group("linked", [[0.01, 0.0099], [0.0099, 0.01]])
        + generate_group("loose", np.eye(2) / 100)
        + generate_group("tight", np.eye(2) / 10_000)
    )
    probes = [
        (source, ratios)
        for source in ("linked", "loose", "tight")
        for ratios in ((0.6, 0.6), (0.6, 0.4))
    ]
    rows += [
        document(n, generate_styled_text(*ratios), source=source)
        for n, (source, ratios) in enumerate(probes)
    ]
    results = (
        quality_rules.apply_quality_rules(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [True] * 900 + [
        True,
        False,
        True,
        True,
        False,
        False,
    ]


def points_table(spark, groups):
    rows = [
        (group, n, point.tolist(), [1e-9] * len(point))
        for group, points in enumerate(groups)
        for n, point in enumerate(points)
    ]
    return spark.createDataFrame(rows, ["group", "n", "point", "resolution"])


def test_mcd_matches_exhaustive_search_with_enough_draws(spark, monkeypatch):
    monkeypatch.setattr(robust, "SMALL_GROUP", 0)
    rng = np.random.default_rng(0)
    groups = [
        np.vstack(
            [
                rng.normal(size=(9, 2)) @ [[0.03, 0.02], [0, 0.01]],
                rng.normal(0.3, 0.2, (4, 2)),
            ]
        )
        for _ in range(6)
    ]
    for points, estimate in zip(
        groups,
        robust.fit_mcd(points_table(spark, groups), 2, draws=60)
        .orderBy("group")
        .collect(),
    ):
        best_subset = min(
            map(np.array, combinations(points, 8)),
            key=lambda subset: np.linalg.det(np.cov(subset.T)),
        )
        covariance = robust.consistency_factor(0.5, 2) * np.cov(
            best_subset.T, bias=True
        )
        assert estimate.centre == pytest.approx(best_subset.mean(axis=0))
        assert estimate.log_determinant == pytest.approx(
            np.log(np.linalg.det(covariance))
        )


def test_robust_distances_match_true_mahalanobis_distances_despite_outliers(spark):
    rng = np.random.default_rng(0)
    standard_normal = rng.normal(size=(3000, 3))
    points = np.vstack(
        [
            standard_normal @ [[0.09, 0.06, 0], [0, 0.02, 0.03], [0, 0, 0.01]],
            rng.normal(5, 1, size=(1000, 3)),
        ]
    )
    distances = [
        row.distance
        for row in robust.add_robust_distances(points_table(spark, [points]), 3)
        .orderBy("n")
        .collect()
    ]
    assert (
        distances[:3000]
        == pytest.approx(np.linalg.norm(standard_normal, axis=1), rel=0.1, abs=0.1)
        and min(distances[3000:]) > 50
    )


def test_chi_square_quantiles_match_tabulated_values():
    quantiles = [
        robust.chi_square_quantile(*args) for args in ((0.5, 2), (0.975, 6), (0.999, 1))
    ]
    assert quantiles == pytest.approx([1.386, 14.449, 10.828], abs=0.001)


def test_outlier_filter_agrees_with_quality_labels_on_sample_corpus(spark, sample):
    result_df = queries.quality_outliers(spark, sample)
    results = collect_and_verify(result_df, read_rows(sample))
    labeled_results = [
        (results[row["doc_id"]], row["quality"]) for row in read_rows(sample, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == label
                for row, label in labeled_results
                if not row["base_failed"]
            ]
        )
        > 0.98
    )


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.apply_quality_rules(create_documents_df(spark, [])).isEmpty()
