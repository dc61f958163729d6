"""Check that labels of held-out documents do not leak into any score."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_rows


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.toxicity_scores, 4, 2),
        (queries.quality_scores, 5, 0),
        (queries.document_languages, 5, 0),
    ],
)
def test_changing_held_out_labels_does_not_affect_scores(
    spark, sample, tmp_path, query, folds, fold
):
    data_dir = sample.replace("sf0.01", "sf0.001")
    for table_name, overrides in (
        ("documents", {"lang": "xx"}),
        ("labels", {"quality": 0, "toxic": 1}),
    ):
        rows = [
            (
                row | overrides
                if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold
                else row
            )
            for row in read_rows(data_dir, table_name)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table_name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, data_dir))
