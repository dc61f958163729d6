from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from ledgerloom.llm import chosen_path, cliques, queries
from ledgerloom.llm.tiles import intersection_sizes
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


def shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows):
    """Return the expected cluster id and link count for each document id."""
    shingle_sets = [shingles(row["text"]) for row in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingle_set in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingle_set for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(shingle_set) + len(shingle_sets[j]) - n)
            }
        )
    expected = {}
    for i, row in enumerate(rows):
        component = {i}
        while (
            frontier := set().union(*(neighbors[node] for node in component))
            - component
        ):
            component |= frontier
        doc_ids = {rows[node]["doc_id"] for node in component} - {None}
        expected[row["doc_id"]] = (min(doc_ids, default=None), len(neighbors[i]))
    return expected


def assert_matches_brute_force(result_df, rows):
    assert {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in collect_by_id(result_df, rows).items()
    } == brute_force_clusters(rows)


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Return a cluster near the similarity threshold, a chain, duplicates, and unrelated texts sharing boilerplate."""
    cluster_texts = [
        apply_random_edits(random_text("crowd", 150), seed % 4, seed)
        for seed in range(60)
    ]
    chain_words = random_text("road", 500).split()
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)
    ]
    boilerplate_texts = [
        f"{random_text('boilerplate', 60)} {random_text(seed, 40)}"
        for seed in range(60)
    ]
    return (
        documents_from_texts(
            [*cluster_texts, *chain_texts, *boilerplate_texts, "a b", "A  b", "a b c"]
        )
        + edge_case_documents()
    )


def test_small_leaf_and_block_sizes_find_all_links(spark, rows):
    assert_matches_brute_force(
        chosen_path.jaccard_join(
            create_documents_df(spark, rows), leaf_size=4, block_size=16
        ),
        rows,
    )


def test_counts_dense_cluster_as_clique_and_compares_outliers(spark, monkeypatch):
    member_counts = []

    def spy_clique_links(members):
        member_counts.append(members.count())
        return cliques.clique_links(members)

    monkeypatch.setattr(chosen_path, "clique_links", spy_clique_links)
    texts = [
        apply_random_edits(
            random_text("crowd", 200), 1 if seed < 100 else seed % 6, seed
        )
        for seed in range(130)
    ]
    cluster_rows = documents_from_texts(texts + texts[:5])
    assert_matches_brute_force(
        chosen_path.jaccard_join(
            create_documents_df(spark, cluster_rows), leaf_size=16, block_size=16
        ),
        cluster_rows,
    )
    assert 100 <= member_counts[0] < 130


def test_sets_near_same_core_meet_pairwise_jaccard_threshold():
    rng = np.random.default_rng(0)
    core = np.arange(100)
    candidates = [
        np.flatnonzero(rng.random(200) < np.repeat([0.95, 0.05], 100))
        for _ in range(200)
    ]
    near_core = [
        {*candidate}
        for candidate in candidates
        if cliques.is_near_core(candidate, core, 0.8)
    ]
    assert 20 < len(near_core) < 180
    assert min(len(a & b) / len(a | b) for a in near_core for b in near_core) >= 0.8


def test_deduplicates_pairs_across_buckets(spark, rows, monkeypatch):
    def collect_unmerged_buckets(candidates_df):
        return candidates_df.groupBy("node").agg(collect_set("bucket").alias("buckets"))

    monkeypatch.setattr(chosen_path, "_merged_buckets", collect_unmerged_buckets)
    assert_matches_brute_force(
        chosen_path.jaccard_join(create_documents_df(spark, rows), recall=0.99999), rows
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    assert_matches_brute_force(
        queries.near_duplicates(spark, sample), read_rows(sample)
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = random_text("bounds", 20).split()
    text_8, text_10, text_13 = (
        " ".join(words[: n_shingles + 4]) for n_shingles in (8, 10, 13)
    )
    rows = [
        document(3, text_8),
        document(2, text_10),
        document(4, text_13),
        *[document(5, "again")] * 2,
        document(6, None),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = chosen_path.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert chosen_path.jaccard_join(create_documents_df(spark, [])).isEmpty()


def test_miss_probability_decreases_with_runs_and_increases_with_depth():
    assert chosen_path.miss_probability(0.8, []) == pytest.approx(1)
    assert chosen_path.miss_probability(1.0, [9]) == 0
    assert chosen_path.miss_probability(0.8, [1]) == pytest.approx(
        0.75 * 0.2 + 0.25 * 0.04, abs=1e-3
    )
    probabilities = [
        chosen_path.miss_probability(0.8, depths)
        for depths in ([3] * 20, [9] * 20, [9] * 10)
    ]
    assert probabilities == sorted(probabilities) and probabilities[1] < 1e-3


def test_intersection_sizes_match_python_sets():
    rng = np.random.default_rng(0)
    left, right = (
        [rng.permutation(9000)[:size] for size in sizes]
        for sizes in ([0, 5, 8000], [7000, 1])
    )
    assert intersection_sizes(left, right).tolist() == [
        [len({*a} & {*b}) for b in right] for a in left
    ]


def test_intersection_sizes_count_rare_and_frequent_elements(monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.tiles._PAIRS_AT_A_TIME", 100)
    rng = np.random.default_rng(0)
    probabilities = np.repeat([0.9, 0.05, 0.01], [50, 300, 2000])
    left, right = (
        [
            np.flatnonzero(rng.random(len(probabilities)) < probabilities)
            for _ in range(n)
        ]
        for n in (90, 70)
    )
    for other_sets in (right, left):
        assert intersection_sizes(left, other_sets).tolist() == [
            [len({*a} & {*b}) for b in other_sets] for a in left
        ]


def test_poorly_splitting_cluster_has_bounded_depth_and_finds_all_links(
    spark, monkeypatch
):
    calls = []
    similar_in_leaves = chosen_path.similar_in_leaves

    def spy_similar_in_leaves(*args):
        calls.append(args)
        assert len(calls) <= 3
        return similar_in_leaves(*args)

    monkeypatch.setattr(chosen_path, "similar_in_leaves", spy_similar_in_leaves)
    cluster_rows = documents_from_texts(
        [
            f"{random_text('licence', 60)} {random_text(seed, 4 + seed % 30)}"
            for seed in range(300)
        ]
    )
    assert_matches_brute_force(
        chosen_path.jaccard_join(
            create_documents_df(spark, cluster_rows), leaf_size=4, block_size=128
        ),
        cluster_rows,
    )
