"""Incremental file ingestion: each file is read once, so a job's cost scales with new data, not total history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.warehouse import empty_dataframe


class FileBatch(NamedTuple):
    """The ``rows`` of the files that a consumer has not processed yet. Falsy if there are no new files."""

    rows: DataFrame
    receipts: dict[str, DataFrame] | None

    def __bool__(self) -> bool:
        return self.receipts is not None

    def acknowledge(self, change: ChangeSet) -> None:
        """Mark the files as processed once ``change`` is committed."""
        for log_name, files_df in (self.receipts or {}).items():
            change.append(log_name, files_df)


def read_new_files(
    bank: Bank, name: str, consumer: str, raw: bool = False
) -> FileBatch:
    """Read the files that ``consumer`` has not processed from a table, or from its extract if ``raw`` is set.

    Files are identified by path, size and modification time. New files can still contain old rows: feeds
    send duplicates, and a rewritten table is read again in full. An extract given as a DataFrame is too.
    """
    table = TABLES[name]
    log_name = f"{consumer}_{name}_files"
    df = bank.extract(name).select(*table.columns) if raw else bank[name]
    if (
        isinstance(bank.extracts, Mapping)
        and name in bank.extracts
        and (raw or not bank.stores(name))
    ):
        return FileBatch(df, {})
    if input_paths := list(map(unquote, df.inputFiles())):
        files_df = (
            bank.spark.read.format("binaryFile").load(input_paths).drop("content")
        )
        new_files = (
            files_df.join(bank[log_name], files_df.columns, "left_anti")
            if bank.stores(log_name)
            else files_df
        ).toArrow()
        if paths := new_files["path"].to_pylist():
            return FileBatch(
                bank.spark.read.schema(table.ddl).parquet(*paths),
                {log_name: bank.spark.createDataFrame(new_files)},
            )
    return FileBatch(empty_dataframe(bank.spark, table.ddl), None)


def refresh_derived_table(
    bank: Bank, name: str, source: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the new files of ``source``, append the new distinct rows and return the full table."""
    batch = read_new_files(bank, source, name)
    if batch or not bank.stores(name):
        df = transform(batch.rows).dropna().distinct()
        with bank.change() as change:
            change.append(
                name, bank.unseen(df, name, df.columns, clustered_by=df.columns[0])
            )
            batch.acknowledge(change)
    return bank[name]
