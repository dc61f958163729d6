"""Find cliques of near-duplicates in large buckets, with one comparison per set instead of one per pair.

For any set ``C``, two sets share at least ``|A & C| + |B & C| - |C|`` elements, and they are linked if they
share ``t / (1 + t) * (|A| + |B|)``. All sets with ``|A & C| - |C| / 2 > t / (1 + t) * |A|`` therefore form a
clique. The choice of the *core* set ``C`` only affects how many sets qualify. The rest are compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from ledgerloom.llm.tables import stage_table, stage_small_table
from ledgerloom.operators.joins import lookup_join

_CORE_SAMPLE_SIZE = 15
_MEMBER_COLUMNS = ["bucket", "node", "copies"]


def find_clique_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``bucket``, ``node`` and ``copies`` for a clique in each bucket whose total ``load`` exceeds 1.

    The core consists of the ``tokens`` present in the majority of a small random sample of members.
    """
    large_buckets = stage_small_table(
        members.groupBy("bucket")
        .agg(F.sum("load").alias("load"))
        .filter("load > 1")
        .select("bucket")
    )
    if large_buckets.isEmpty():
        return members.select(*_MEMBER_COLUMNS).limit(0)
    sample_rank = row_number().over(
        Window.partitionBy("bucket").orderBy(xxhash64("node"))
    )
    sample = (
        lookup_join(members, large_buckets, "bucket", "left_semi")
        .withColumn("turn", sample_rank)
        .filter(col("turn") <= _CORE_SAMPLE_SIZE)
    )
    cores = (
        sample.select("bucket", "tokens")
        .groupBy("bucket")
        .applyInArrow(_compute_core, "bucket long, core binary")
    )
    members_with_core = lookup_join(
        members.select(*_MEMBER_COLUMNS, "tokens"),
        stage_small_table(cores),
        "bucket",
        "inner",
    )
    return stage_table(
        members_with_core.mapInArrow(
            partial(_filter_near_core, threshold), "bucket long, node long, copies long"
        )
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's ``bucket``, ``node``, ``root`` and ``partners`` (total copies of all other members)."""
    totals = cliques.groupBy("bucket").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    links = lookup_join(cliques, stage_small_table(totals), "bucket", "inner")
    return links.selectExpr(
        "bucket", "node", "root", "total - copies AS partners"
    ).filter("partners > 0")


def is_near_core(tokens: np.ndarray, core: np.ndarray, threshold: float) -> bool:
    """Check whether a set overlaps ``core`` enough to guarantee a link to every other set that passes this check."""
    overlap = len(np.intersect1d(tokens, core, assume_unique=True))
    return (2 * overlap - len(core)) * (1 + threshold) > 2 * threshold * len(tokens)


def _compute_core(voters: pa.Table) -> pa.Table:
    tokens, counts = np.unique(
        np.frombuffer(b"".join(voters["tokens"].to_pylist()), np.int64),
        return_counts=True,
    )
    return pa.table(
        {
            "bucket": voters["bucket"][:1],
            "core": [tokens[2 * counts > len(voters)].tobytes()],
        }
    )


def _filter_near_core(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, cores = (
            (np.frombuffer(value.as_py(), np.int64) for value in batch[name])
            for name in ("tokens", "core")
        )
        yield batch.select(_MEMBER_COLUMNS).filter(
            [is_near_core(tokens, core, threshold) for tokens, core in zip(sets, cores)]
        )
