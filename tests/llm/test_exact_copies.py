from collections import Counter, defaultdict
from itertools import product

from ledgerloom.llm import queries, queries_sql
from ledgerloom.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from ledgerloom.llm.tables import BROADCAST_ROWS_SETTING, settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    document,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    run_sql,
)


def assert_matches_brute_force(result_df, rows):
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    expected = Counter()
    for doc_ids in ids_by_text.values():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, doc_ids[0], len(doc_ids), rank == 0)
            for rank, doc_id in enumerate(doc_ids)
        )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.exact_duplicates(spark, sample),
        run_sql(queries_sql.EXACT_DUPLICATES_SQL, sample),
    )


def test_handles_edge_cases_and_texts_differing_only_in_suffix(spark):
    long_text = random_text("long", 60_000)
    rows = edge_case_documents() + documents_from_texts(
        [
            long_text,
            long_text[:-1] + "!",
            long_text + " ",
            "a",
            "A",
            "a ",
            "a\0",
            "é",
            "é",
            None,
        ]
    )
    rows += [document(None, "twice without an id")] * 2 + [
        document(None, "a"),
        document(3, "another text of id 3"),
    ]
    assert_matches_brute_force(
        find_exact_duplicates(create_documents_df(spark, rows)), rows
    )


def test_handles_split_multibyte_characters_and_hot_key_without_broadcast(spark):
    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("aéè", repeat=length)
    ]
    rows = documents_from_texts(texts + texts[::2] + ["éèa"] * 60)
    with settings(
        spark,
        {BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_matches_brute_force(
            find_exact_duplicates(
                create_documents_df(spark, rows), first_digit=1, widest_digit=2
            ),
            rows,
        )


def test_deduplication_keeps_one_full_row_per_text(spark):
    documents_df = create_documents_df(spark, edge_case_documents())
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        -(2**63),
        0,
        *range(9002, 9009),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
