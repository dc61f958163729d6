import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import queries, queries_sql
from ledgerloom.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    evaluate_standard_filters,
)
from ledgerloom.llm.tables import settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    document,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    run_sql,
    split_words,
)


def failed_filters(row, rows):
    def sort_key(doc):
        return 2**63 if doc["doc_id"] is None else doc["doc_id"]

    text = row["text"] or ""
    words = split_words(row["text"])
    filter_results = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            (other["text"] or "") == text and sort_key(other) < sort_key(row)
            for other in rows
        ),
    }
    return {name for name, failed in filter_results.items() if failed}


def brute_force_filter_audit(rows):
    steps, shapley = [], Counter()
    for source in {row["source"] or "" for row in rows}:
        failures_per_doc = [
            failed_filters(row, rows) for row in rows if (row["source"] or "") == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = failures_per_doc
            for step, name in enumerate(order, 1):
                removed = sum(name in failed for failed in remaining)
                remaining = [failed for failed in remaining if name not in failed]
                redundant = sum(name in failed for failed in failures_per_doc) - removed
                steps.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        removed,
                        redundant,
                        failures_per_doc.count({name}),
                    )
                )
                shapley[source, name] += removed
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_filter_interactions_match_sql_on_sample_corpus(spark, sample):
    assert_same_rows(
        queries.filter_interactions(spark, sample),
        run_sql(queries_sql.FILTER_INTERACTIONS_SQL, sample),
    )


def test_audit_matches_brute_force_on_edge_cases_and_thresholds(spark):
    def make_text(num_words, num_distinct):
        return " ".join(f"w{n % num_distinct}" for n in range(num_words))

    boundary_texts = [
        make_text(199, 199),
        make_text(200, 100),
        make_text(200, 99),
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "a|b",
        make_text(200, 100),
    ]
    rows = (
        edge_case_documents()
        + documents_from_texts(boundary_texts)
        + [document(50, "a|b", source=""), document(None, "a|b", source="books")]
    )
    audit_df = audit_filters(
        evaluate_standard_filters(create_documents_df(spark, rows)),
        STANDARD_FILTERS,
        col("source"),
    )
    assert sorted(map(tuple, audit_df.collect())) == brute_force_filter_audit(rows)


def test_custom_filters_handle_nulls_loss_metrics_and_column_name_collisions(spark):
    rows = [(True, True, 1), (True, None, 1), (False, True, None), (None, False, 1)]
    df = spark.createDataFrame(rows, "mask boolean, kept boolean, part int")
    audit_df = audit_filters(
        df,
        {"x": "mask", "y": col("kept")},
        lit(None),
        {"marked lost": col("part") == 1},
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        ("", "xy", 1, 2, 2, 0, 1, 2, 3),
        ("", "xy", 2, 1, 1, 1, 1, 0, 3),
        ("", "yx", 1, 2, 2, 0, 1, 1, 3),
        ("", "yx", 2, 1, 1, 1, 1, 1, 3),
    ]


def test_group_count_is_not_capped_by_cte_recursion_row_limit(spark):
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "10"}):
        assert (
            audit_filters(
                spark.range(30), {"x": col("id") > 3, "y": col("id") > 9}, col("id")
            ).count()
            == 120
        )


def test_empty_input_returns_no_rows(spark):
    assert audit_filters(
        evaluate_standard_filters(create_documents_df(spark, [])),
        STANDARD_FILTERS,
        col("source"),
    ).isEmpty()


def test_rejects_filter_name_longer_than_one_letter(spark):
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(spark.range(1), {"long": lit(True)}, col("id"))
