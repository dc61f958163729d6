import hashlib
import re
from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import queries
from ledgerloom.llm.secret_scan import max_window_entropy, scan_secrets
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    read_rows,
)

# All keys, tokens and passwords in this file are fake test values.
HIGH_ENTROPY_TOKEN = "q7Vx2LmZ9pRt4KbW8nYc3HdF"

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def find_pattern_spans(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, (regex, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, rows, **options):
    results = collect_by_id(
        scan_secrets(create_documents_df(spark, rows), **options), rows
    )
    return [
        [tuple(span.values()) for span in results[row["doc_id"]]["secrets"]]
        for row in rows
    ]


def test_known_patterns_match_reference_regexes(spark):
    fragments = [
        "TOKEN",
        "api_key'",
        "Secret",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "AKIA",
        "AB12CD",
        "0123abcd" * 2,
        "\n",
        "toKen",
    ]
    texts = ["".join(Random(seed).choices(fragments, k=60)) for seed in range(200)]
    texts += [
        "token: secret: abcdefghij",
        "passwd=1234567",
        "passwd=12345678 é " * 3000,
    ]
    rows = documents_from_texts(texts) + edge_case_documents()
    for row, spans in zip(rows, collect_secret_spans(spark, rows)):
        assert [
            span for span in spans if span[0] in SECRET_PATTERNS
        ] == find_pattern_spans(row["text"])


def test_flags_high_entropy_strings_unless_allowlisted_or_already_matched(spark):
    cases = {
        f"😀 {HIGH_ENTROPY_TOKEN}.": [("entropy_base64", 2, 26)],
        "y" * 40 + HIGH_ENTROPY_TOKEN + "z" * 40: [("entropy_base64", 0, 104)],
        "9F3A7C21E8B04D65A1C9E7": [("entropy_hex", 0, 22)],
        "J5SWY3DPEHPK7PXQ2MZ4": [("entropy_base36", 0, 20)],
        f"token={HIGH_ENTROPY_TOKEN}": [("assign", 6, 30)],
        f"token={HIGH_ENTROPY_TOKEN}.{HIGH_ENTROPY_TOKEN[::-1]}": [("assign", 6, 55)],
        HIGH_ENTROPY_TOKEN[:19]: [],
        "a1" * 15 + "Z": [],
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE": [],
        "3f2b8c1e-9d47-4a65-b0c3-7e5f1a2d9c48": [],
        "QuickBrownFoxJumpsOverLazyDog org/quartz/jobs/v2/flexible-width 49901087151597812365": [],
    }
    assert collect_secret_spans(spark, documents_from_texts(list(cases))) == list(
        cases.values()
    )
    assert collect_secret_spans(
        spark, documents_from_texts([f"{HIGH_ENTROPY_TOKEN}EXAMPLE"]), allow_list=[]
    ) == [[("entropy_base64", 0, 31)]]


def test_long_candidates_are_scanned_in_full(spark):
    rows = documents_from_texts(["ab/" * 20_000, "a1" * 20_000 + HIGH_ENTROPY_TOKEN])
    assert collect_secret_spans(spark, rows, patterns=[]) == [
        [],
        [("entropy_base64", 0, 40_024)],
    ]


def test_incremental_entropy_matches_full_recomputation(spark):
    def entropy(window):
        return -sum(count / 6 * log2(count / 6) for count in Counter(window).values())

    values = ["".join(Random(seed).choices("abcde", k=5 + seed)) for seed in range(30)]
    results = (
        spark.createDataFrame(zip(values), ["value"])
        .select(max_window_entropy(col("value"), "abcde", 6))
        .collect()
    )
    expected = [
        max(
            (entropy(value[start : start + 6]) for start in range(len(value) - 5)),
            default=None,
        )
        for value in values
    ]
    assert [row[0] for row in results] == pytest.approx(expected)


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, sample):
    result_df = queries.secret_findings(spark, sample)
    rows = read_rows(sample)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    results = collect_by_id(result_df, rows)
    for row in rows:
        spans, actual = (
            find_pattern_spans(row["text"], whole_match=True),
            results[row["doc_id"]],
        )
        assert (
            actual["base_sha256"]
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest()
        )
        assert [actual[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
    assert any(row["spans"] for row in results.values())


def test_assignment_span_includes_keyword_but_only_value_is_validated(spark, tmp_path):
    cases = {
        f'😀 Token = "{"0a" * 16}"': "assign:2:43,hex:11:43",
        "api_key:AKIAAAAABBBBCCCC passwd=12345678": "assign:0:24,access:8:24,assign:25:40",
        f"{'0' * 31}apikey=12345678": "hex:0:32,assign:31:46",
        "password = 1234567": "",
    }
    rows = documents_from_texts(list(cases))
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_id(queries.secret_findings(spark, str(tmp_path)), rows)
    for row, spans in zip(rows, cases.values()):
        actual = results[row["doc_id"]]
        assert (actual["spans"], actual["base_sha256"]) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert [actual[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            spans.count(kind) for kind in SECRET_PATTERNS
        ]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()
