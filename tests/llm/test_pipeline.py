from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.sources.scratch import materialize
from tests.llm.corpora import (
    SCHEMA,
    document,
    create_documents_df,
    edge_case_documents,
    random_text,
)

QUESTION = random_text("question", 25)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_filters_or_upsamples_expected_documents(spark, folder):
    rows = [
        document(n, random_text(n, 200), source="abc"[n % 3]) for n in range(30)
    ] + edge_case_documents()
    rows += [
        document(30, random_text(0, 200)),
        document(31, random_text(1, 200) + " more"),
        document(32, f"{random_text(32, 90)} {QUESTION}"),
    ]
    documents_df = create_documents_df(spark, [*rows, document(33, "1 2 3")])
    id_counts_by_stage = [Counter(row.doc_id for row in documents_df.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = documents_df, materialize(
            stage(spark, documents_df, folder)
        )
        assert documents_df.dtypes == input_df.dtypes and set(
            documents_df.collect()
        ) <= set(input_df.collect())
        id_counts_by_stage.append(Counter(row.doc_id for row in documents_df.collect()))
    assert [
        set(id_counts_by_stage[n] - id_counts_by_stage[n + 1]) for n in range(3)
    ] == [{33, 9001, 9002, 9003}, {30, 31, 9007}, {32}]
    assert max(id_counts_by_stage[4].values()) == 2
    index_df = corpus_pipeline.write_shards(spark, documents_df, folder)
    assert {doc_id for row in index_df.collect() for doc_id in row.doc_ids} == set(
        id_counts_by_stage[4]
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
