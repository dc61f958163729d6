import hashlib
import pickle
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.automaton import Automaton
from ledgerloom.llm.decontamination import find_contamination
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    read_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalise_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items):
    """Return the word count, matched word count and matching benchmark item ids for each document id."""
    ngram_index = {}
    for item_id, words in ((item_id, normalise_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    expected = {}
    for row in rows:
        words = normalise_words(row["text"])
        matched_positions = set()
        matched_items = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_items |= ngram_index[words[start : start + size]]
        expected[row["doc_id"]] = (
            len(words),
            len(matched_positions),
            sorted(matched_items - {None}),
        )
    return expected


@pytest.mark.parametrize("automaton_words", [10**6, 15])
def test_edge_cases_match_brute_force_with_any_number_of_automata(
    spark, automaton_words
):
    question = random_text("question", 30).split()
    items = [
        (1, " ".join(question)),
        (10, "Naïve, BAYES?"),
        (2, "naïve bayes"),
        (2, "naïve bayes"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, "x"),
        (5, random_text("long", 60_000)[-70:]),
        (6, "SO"),
    ]
    texts = [
        " ".join(question[:9]),
        "--".join(question[3:15]).upper(),
        "NAÏVE bayes",
        "so naïve_Bayes",
        "unnaïve bayes",
    ]
    rows = documents_from_texts([*texts, "naïve", "bayes"]) + edge_case_documents()
    result_df = find_contamination(
        create_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        automaton_words=automaton_words,
    )
    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["items"])
        for doc_id, row in collect_by_id(result_df, rows).items()
    }
    assert actual == brute_force_contamination(rows, items)


def flatten_texts(texts):
    return np.array([word for text in texts for word in text], np.uint64), np.array(
        [*map(len, texts)], np.int64
    )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5),
    st.lists(
        st.lists(st.integers(0, 3), max_size=30).map(lambda words: words * 5),
        max_size=4,
    ),
    st.integers(1, 6),
)
def test_automaton_finds_all_matches_and_source_items(items, texts, ngram_size):
    item_ngrams = [
        {
            tuple(item[start : start + ngram_size])
            for start in range(max(len(item) - ngram_size + 1, bool(item)))
        }
        for item in items
    ]
    words, lengths = flatten_texts(texts)
    expected = [
        (offset + start, offset + end, sources)
        for offset, text in zip(lengths_to_offsets(lengths), texts)
        for start in range(len(text))
        for end in range(start + 1, min(start + ngram_size, len(text)) + 1)
        if (
            sources := [
                index
                for index, ngrams in enumerate(item_ngrams)
                if tuple(text[start:end]) in ngrams
            ]
        )
    ]
    automaton = Automaton.from_arrays(
        Automaton(*flatten_texts(items), ngram_size).arrays()
    )
    matches = zip(
        *automaton.matches(automaton.ids_of(words), lengths_to_offsets(lengths))
    )
    assert (
        sorted(
            (start, end, automaton.sources(state).tolist())
            for start, end, state in matches
        )
        == expected
    )


def test_automaton_size_per_word_is_bounded_regardless_of_ngram_size():
    words = np.random.default_rng(0).zipf(1.3, 100_000).astype(np.uint64)
    for ngram_size in (10, 50):
        assert len(
            pickle.dumps(Automaton(words, np.full(1000, 100), ngram_size).arrays())
        ) < 36 * len(words)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items_df = spark.createDataFrame(
        [("q1", "who wrote it", "ann lee")], ["item_id", "question", "answer"]
    )
    text = "😀 So: WHO   wrote\nit? Ann Lee! Yes, (ann-lee)."
    actual = find_contamination(
        create_documents_df(spark, documents_from_texts([text])),
        items_df,
        fields=["question", "answer"],
    ).first()
    assert [text[start:end] for start, end in actual.spans] == [
        "WHO   wrote\nit? Ann Lee",
        "ann-lee",
    ]
    assert (actual.n_hit, actual.items) == (7, ["q1"])


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = read_rows(sample)
    expected = brute_force_contamination(
        rows, [tuple(item.values()) for item in read_rows(sample, "benchmark")]
    )
    for doc_id, row in collect_by_id(
        queries.benchmark_overlap(spark, sample), rows
    ).items():
        n_words, n_hit, item_ids = expected[doc_id]
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert list(row.values())[1:] == [
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        ]
    assert any(item_ids for _, _, item_ids in expected.values())


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    actual = find_contamination(
        create_documents_df(spark, documents_from_texts(["a b"])),
        spark.createDataFrame([], ITEMS_SCHEMA),
    ).first()
    assert tuple(actual) == (0, 2, 0, [], [])
