"""CSV parsing that preserves the raw text of malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_csv

from ledgerloom.functions.payloads import parse_field
from ledgerloom.schema import Table


def read_csv_lines(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Return each raw ``line`` under ``paths``, its typed columns and a ``fits`` flag for schema validity.

    Files hold the columns in their declared order, one record per line, and may start with a header.
    Values are parsed strictly, because the CSV reader alone would round an amount with three decimals.
    """
    raw_ddl = ", ".join(
        f"{name} string" for name in (*table.columns, "_corrupt_record")
    )
    lines_df = (
        spark.read.option("recursiveFileLookup", "true").text(list(paths)).toDF("line")
    )
    lines_df = lines_df.filter(~col("line").isin("", ",".join(table.columns)))
    parse_checks = (
        f"(texts.{name} IS NULL OR {name} IS NOT NULL)" for name in table.columns
    )
    return (
        # The explode blocks predicate pushdown, which would reparse the line for each field a filter references.
        lines_df.withColumn("texts", explode(array(from_csv("line", raw_ddl))))
        .selectExpr(
            "*",
            *(
                f"{parse_field(f'texts.{field.name}', field)} AS {field.name}"
                for field in table.fields
            ),
        )
        .selectExpr(
            "line",
            *table.columns,
            f"texts._corrupt_record IS NULL AND {' AND '.join(parse_checks)} AS fits",
        )
    )
