"""Table statistics that need no extra scan: row counts observed on write and maxima from Parquet footers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

# Only the V2 Parquet source supports aggregate pushdown. All other reads keep the default source.
_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class RowCounter:
    """Counts the ``rows`` that meet a condition while they are being written."""

    def __init__(self, rows: DataFrame, condition: Column | bool = True):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, count_if(lit(condition)))

    def count(self) -> int:
        """Return the count observed by the first action on ``rows``, blocking until that action completes."""
        # If Spark optimizes away an empty plan, it reports an empty row that PySpark cannot convert.
        metrics = self._observation._jo.getRow()
        return metrics.getLong(0) if metrics.length() else 0


@cache
def _footer_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    filesystem_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if not name.startswith("spark.")
    }
    for name, value in (filesystem_conf | _FOOTER_SETTINGS).items():
        session.conf.set(name, value)
    return session


def max_from_footers(
    spark: SparkSession, folders: Sequence[str], column: str
) -> DataFrame:
    """Return one row with the maximum of a ``bigint`` column, using Parquet footers without reading data pages.

    The files must have column statistics, as those written by Spark do, and no row group may be all null in the column.
    """
    reader = (
        _footer_session(spark)
        .read.schema(f"{column} bigint")
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(*folders).agg(F.max(column))
