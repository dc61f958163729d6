from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from ledgerloom import Bank, build_session
from ledgerloom.session import GROUP_ROWS_SETTING
from tests.crowded_bank import generate_dense_tables
from tests.rows import write_extracts

# The tests run many tiny plans once each, so the JVM's optimizing JIT compiler is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the sample bank dataset (1,500 customers)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def crowded(spark, tmp_path_factory) -> str:
    """Return the directory of a tiny bank dataset with conflicting requests and frequent edge cases of every kind."""
    return write_extracts(
        tmp_path_factory.mktemp("crowded"), generate_dense_tables(seed=1)
    )


@pytest.fixture
def bank_of(spark, tmp_path):
    """Return a factory that builds a ``Bank`` with a warehouse from lists of rows. Omitted tables are empty."""

    def create_bank(**tables: list[dict]) -> Bank:
        return Bank(
            spark, write_extracts(tmp_path / "extracts", tables), tmp_path / "warehouse"
        )

    return create_bank


@pytest.fixture
def broadcast_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of each broadcast in the query plans of the tables written during a test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def visit(node) -> None:
        node_name = node.nodeName()
        if node_name == "BroadcastExchange":
            row_counts.append(node.metrics().apply("numOutputRows").value())
        if node_name == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            visit(node.plan())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def write_and_record_broadcasts(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        visit(execution.executedPlan())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_broadcasts)
    return row_counts


@pytest.fixture(scope="session")
def group_rows(spark):
    """Return a context manager that limits the rows per key in a task, so that small tables have hot keys."""

    @contextmanager
    def limit_group_rows(max_rows: int) -> Iterator[None]:
        spark.conf.set(GROUP_ROWS_SETTING, max_rows)
        try:
            yield
        finally:
            spark.conf.unset(GROUP_ROWS_SETTING)

    return limit_group_rows
