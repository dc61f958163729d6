"""Exact deduplication using most-significant-digit (MSD) radix partitioning on text bytes.

Documents are first bucketed by length. Each level then splits every bucket on the next digit (chunk of bytes).
A document in a singleton bucket is unique, and documents that finish in the same bucket are byte-identical,
so no digest is needed. Only unresolved documents move to the next level, with the compared prefix removed.

Digit width grows with each level: a short first digit separates most documents, and long duplicate texts need
only a few more levels. Buckets are never collected in one place. Their sizes come from partial aggregation,
and rows are assigned to child buckets by a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
)

from ledgerloom.llm.tables import Columns, join_facts, stage_table
from ledgerloom.operators.joins import lookup_join, union_tables

FIRST_DIGIT_BYTES = 64
WIDEST_DIGIT_BYTES = 1 << 20
DIGIT_GROWTH = 32

_CHILD_BUCKET_KEY = ["bucket", "digit"]


def _digit_widths(width: int, max_width: int) -> Iterator[int]:
    while True:
        yield width
        width = min(width * DIGIT_GROWTH, max_width)


def _split_buckets(df: DataFrame, width: int) -> DataFrame:
    """Assign each row to a child bucket based on its next ``width`` bytes. Singletons get a null bucket."""
    df = df.select(
        "doc_id",
        "carried",
        "bucket",
        "rest",
        substring("rest", 1, width).alias("digit"),
    )
    child_buckets_df = stage_table(
        df.groupBy(*_CHILD_BUCKET_KEY)
        .agg(count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
        .filter("group_size > 1")
        .withColumn("child", monotonically_increasing_id())
    )
    if width <= FIRST_DIGIT_BYTES:
        joined_df = join_facts(df, child_buckets_df, _CHILD_BUCKET_KEY, "left")
    else:
        # Force a sort-merge join: wide digits compress so well that file size misleads Spark's broadcast decision.
        joined_df = lookup_join(df, child_buckets_df.hint("merge"), _CHILD_BUCKET_KEY)
    return stage_table(
        joined_df.selectExpr(
            "doc_id",
            "carried",
            "child AS bucket",
            f"CASE WHEN child IS NOT NULL AND length(rest) > {width} THEN substring(rest, {width + 1}) END AS rest",
            "if(child IS NULL, doc_id, keep_id) AS keep_id",
            "coalesce(group_size, 1L) AS group_size",
            "monotonically_increasing_id() AS row_id",
        )
    )


def _mark_survivors(resolved_df: DataFrame) -> DataFrame:
    """Add a ``kept`` flag that is true for exactly one row per group, even if several share the highest id."""
    group_keys = ["level", "bucket"]
    duplicates_df = resolved_df.filter("bucket IS NOT NULL")
    survivors_df = (
        duplicates_df.filter("doc_id <=> keep_id")
        .groupBy(*group_keys)
        .agg(F.min("row_id").alias("row_id"))
    )
    flagged_df = duplicates_df.join(
        survivors_df.withColumn("kept", lit(True)), [*group_keys, "row_id"], "left"
    ).fillna({"kept": False})
    return flagged_df.unionByName(
        resolved_df.filter("bucket IS NULL").withColumn("kept", lit(True))
    )


def find_exact_duplicates(
    documents: DataFrame,
    keep: Columns = ("doc_id",),
    first_digit: int = FIRST_DIGIT_BYTES,
    widest_digit: int = WIDEST_DIGIT_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus ``keep_id``, ``group_size`` and ``kept`` for each document.

    Rows are duplicates if their texts are byte-identical. Each group keeps the row with the highest ``doc_id``,
    with null ids ranked lowest. Null texts are treated as empty, and empty texts are duplicates of each other.
    Fully identical rows also count as duplicates, and only one of them can be kept. Texts are compared in full,
    at most ``widest_digit`` bytes at a time. Other columns are ignored, and empty input gives an empty result.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    df = documents.select(
        "doc_id",
        struct(*keep).alias("carried"),
        length(text_bytes).alias("bucket"),
        text_bytes.alias("rest"),
    )
    resolved_dfs = []
    for level, width in enumerate(_digit_widths(first_digit, widest_digit)):
        df = _split_buckets(df, width)
        resolved_dfs.append(
            df.filter("rest IS NULL").drop("rest").withColumn("level", lit(level))
        )
        df = df.filter("rest IS NOT NULL")
        if df.isEmpty():
            break
    return _mark_survivors(union_tables(resolved_dfs)).select(
        "carried.*", "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all columns."""
    return (
        find_exact_duplicates(documents, keep=[struct("*").alias("row")])
        .filter("kept")
        .select("row.*")
    )
