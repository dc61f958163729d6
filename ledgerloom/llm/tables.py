"""Corpus reading and DataFrame helpers shared by most corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import SLICE_BYTES, slice_batches
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import configure
from ledgerloom.sources.scratch import materialize

# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_ROWS_SETTING = "spark.ledgerloom.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

Columns = Sequence[Column | str]

_MAX_DOC_ID = 2**63 - 1

_STAGING_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply the library's settings to the session and read ``<folder>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` sanitized for Python workers: nulls become empty strings and invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def doc_sort_key() -> Column:
    """Return ``doc_id`` as a non-null join and sort key. Null ids sort last."""
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("ordinal")


def map_texts(
    documents: DataFrame,
    map_fn: Callable[[pa.Array], dict],
    schema: str,
    passthrough_cols: Columns = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` plus the ``schema`` columns that ``map_fn`` computes from each slice of texts."""
    passthrough_schema = documents.select(*passthrough_cols).schema

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | map_fn(batch["text"])
            )

    return documents.select(*passthrough_cols, sanitized_text()).mapInArrow(
        map_batches, StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def lean_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression and the cleanup of shuffle files after each write.

    A multi-step job then only needs enough disk space for its largest step, rather than for all steps combined.
    """
    return settings(spark, _STAGING_WRITE_CONF)


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage so that it survives executor loss."""
    with lean_writes(df.sparkSession):
        return materialize(df)


def stage_small_table(df: DataFrame) -> DataFrame:
    """Like ``stage_table``, for tables far smaller than the corpus: write one file per core, not per shuffle partition.

    Repartitioning adds a shuffle, so upstream stages keep their full parallelism.
    """
    return stage_table(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def join_facts(
    texts: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join the wide ``texts`` table to ``lookup_df``, a materialized table with a few numeric columns.

    The lookup table is counted first. If it has at most ``spark.ledgerloom.maxBroadcastRows`` rows, it is
    broadcast to avoid shuffling the texts. Otherwise a shuffle join is used.
    """
    max_broadcast_rows = int(
        texts.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup_df.count() <= max_broadcast_rows:
        return texts.join(broadcast(lookup_df), on, how)
    return lookup_join(texts, lookup_df, on, how)


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for labelled documents, using the maximum label per document."""
    max_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return join_facts(
        documents.select("doc_id", sanitized_text()), stage_table(max_labels), "doc_id"
    )
