"""Intermediate tables, written to the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.counts import RowCounter
from ledgerloom.sources.files import TemporaryFolder

# Stored as a local property because Spark propagates those to a job's child threads.
_SCOPE_PROPERTY = "ledgerloom.scratch"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return TemporaryFolder(spark, parent).path


def new_path(spark: SparkSession) -> str:
    """Return a unique path in scratch space."""
    scope_path = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return f"{scope_path or _application_folder(spark, get_checkpoint_root(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit, so that they do not accumulate in a long-running session."""
    sc = spark.sparkContext
    outer_scope_path = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_path)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back.

    Unlike an RDD checkpoint, Parquet supports column pruning and has accurate size statistics,
    which Spark uses to choose broadcast joins.
    """
    spark = rows.sparkSession
    path = new_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_any(rows: DataFrame) -> DataFrame | None:
    """Like ``materialize``, but return ``None`` if there are no rows. Rows are counted during the write."""
    counter = RowCounter(rows)
    materialized_df = materialize(counter.rows)
    return materialized_df if counter.count() else None


def read_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read materialized DataFrames that share a schema in a single scan, keeping the plan size constant."""
    files = [file for df in dfs for file in df.inputFiles()]
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*files)
