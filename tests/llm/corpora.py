"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size score kept spans label group node copies ordinal variant words lines row offset part n_words".split()


def random_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ter su an bre nix o pel"
) -> str:
    rng = Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def edge_case_documents() -> list[dict]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and ids, and Unicode."""
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \n\t\r\n"),
        document(9004, random_text("no lang", 40), lang=None),
        document(9005, random_text("no source", 40), source=None),
        document(None, random_text("no id", 40)),
        document(9006, random_text("long", 60_000)),
        *[document(9007, random_text("twice", 40))] * 2,
        document(9008, "İß 😀 naïve 中文 \x00 ǅ " * 12),
        document(-(2**63), "x"),
    ]


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns that collide with internal column names."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents_from_texts(texts: list[str | None], **overrides: str) -> list[dict]:
    return [document(doc_id, text, **overrides) for doc_id, text in enumerate(texts)]


def collect_by_id(
    result_df: DataFrame, input_rows: list[dict]
) -> dict[int | None, dict]:
    """Collect the result keyed by ``doc_id``, asserting that there is one output row per input row."""
    result_rows = result_df.toArrow().to_pylist()
    assert sorted((row["doc_id"] for row in result_rows), key=str) == sorted(
        (row["doc_id"] for row in input_rows), key=str
    )
    return {row["doc_id"]: row for row in result_rows}


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "labels"):
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return connection.sql(sql).to_arrow_table()
