import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.repeated_spans import remove_repeats
from ledgerloom.llm.suffix_sort import adjacent_lcp_lengths, suffix_array
from tests.llm.corpora import (
    collect_by_id,
    document,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    read_rows,
)


def brute_force_span_removal(rows, min_length):
    """Return the removed spans and remaining bytes for each document ID."""
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    seen = set()
    expected = {}
    for doc_id in sorted(texts, key=lambda doc_id: (doc_id is None, doc_id)):
        data, duplicate_mask = texts[doc_id], bytearray(len(texts[doc_id]))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return expected


def assert_matches_brute_force(spark, rows, min_length, **options):
    results = collect_by_id(
        remove_repeats(create_documents_df(spark, rows), min_length, **options), rows
    )
    actual = {
        doc_id: ([tuple(span.values()) for span in row["removed"]], row["kept"])
        for doc_id, row in results.items()
    }
    assert actual == brute_force_span_removal(rows, min_length)


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_and_lcp_lengths_match_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert adjacent_lcp_lengths(data, order, depth).tolist() == expected_lcp


@pytest.mark.parametrize("length, crowd", [(12, 3), (12, 500), (1, 3)])
def test_matches_brute_force_on_two_letter_alphabet_with_small_shards(
    spark, length, crowd
):
    texts = ["".join(Random(seed).choices("ab", k=seed * 3)) for seed in range(40)] + [
        "c" * 300,
        "de" * 9,
        "\0" * 13,
    ]
    assert_matches_brute_force(
        spark, documents_from_texts(texts), length, shard_bytes=60 * crowd, crowd=crowd
    )


def test_matches_brute_force_on_boilerplate_duplicates_and_edge_cases(spark):
    passage = random_text("passage", 200)
    texts = [
        f"{random_text(n, 30)} {passage[: 60 + 2 * n]} {random_text(-n, 30)}"
        for n in range(90)
    ]
    texts += [
        passage[500:600],
        passage[500:599],
        passage[500:600],
        passage[700:750],
        passage[750:800],
        passage[700:800],
    ]
    rows = (
        documents_from_texts(texts + [random_text("copy", 50)] * 80)
        + edge_case_documents()
        + [document(9500, random_text("no id", 40))]
    )
    assert_matches_brute_force(spark, rows, 100)


def test_matches_brute_force_on_sample_corpus(spark, sample):
    rows = read_rows(sample)
    results = collect_by_id(queries.repeated_substrings(spark, sample), rows)
    expected = brute_force_span_removal(rows, 100)
    for row in rows:
        size, (spans, remaining_bytes) = (
            len(row["text"].encode()),
            expected[row["doc_id"]],
        )
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert list(results[row["doc_id"]].values())[1:] == [
            size,
            size - len(remaining_bytes),
            len(spans),
            digest,
        ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
