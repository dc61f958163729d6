"""Pipeline that turns raw documents into token shards in training order.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last return rows with the full ``documents`` schema. See each stage's operator for
how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ledgerloom.llm.chosen_path import drop_near_duplicates
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.language_id import fit_languages, identify_languages
from ledgerloom.llm.mixing import apply_mix, plan_mix
from ledgerloom.llm.queries import MIX
from ledgerloom.llm.tables import read_table, stage_table
from ledgerloom.llm.token_shards import new_shard_folder, write_token_shards
from ledgerloom.llm.tokenizer import Vocabulary
from ledgerloom.session import configure

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The language model is fitted on ``lang``. If that column is all null, every text with a letter is kept.
    """
    configure(spark)
    scored_df = identify_languages(
        docs, fit_languages(docs), keep=[struct("*").alias("row")]
    )
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates."""
    configure(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    overlap_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), keep=[struct("*").alias("row")]
    )
    return overlap_df.filter("n_hit = 0").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights. Texts without words are dropped."""
    configure(spark)
    return apply_mix(docs, plan_mix(docs, **MIX))


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shards: str | None = None
) -> DataFrame:
    """Write token shards to the ``shards`` directory (default: the warehouse) and return the shard index."""
    return write_token_shards(
        docs, Vocabulary.load(), shards or new_shard_folder(configure(spark))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, shards: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, sf_dir))
    return write_shards(spark, docs, sf_dir, shards)
