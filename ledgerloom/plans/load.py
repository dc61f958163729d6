"""Initial warehouse load with schema validation, plus table reads and compaction."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.operators.intake import pending_files
from ledgerloom.operators.maintenance import is_partitioned_by_day, validate_rows
from ledgerloom.schema import AUDIT_TABLES, BANK_TABLES, LOAD_SUMMARY, Table
from ledgerloom.sources.bank import Bank, Source, open_bank

_SOUND = "size(broken_rules) = 0"


def _load_marker_name(table: Table) -> str:
    return f"loaded_{table.name}"


def _load_table(raw: Bank, target: Bank, table: Table, parents: list[Future]) -> None:
    for parent in parents:
        parent.result()
    if _load_marker_name(table) in target.warehouse.notes:
        return
    new_files = pending_files(raw, table.name) if table.feed else None
    # Extract rows that share a key are exact duplicates. Only nested records can differ for the same key.
    rows = (
        raw[table.name].distinct() if table.feed or table.nested_in else raw[table.name]
    )
    unique_fields = [
        field for field in table.fields if field.unique and not field.parent
    ]
    validated = validate_rows(
        target,
        table,
        rows,
        [table.fields[0], *unique_fields] if table.nested_in else unique_fields,
    )
    with target.change() as change:
        rows_loaded, rows_quarantined = (
            df.count()
            for df in change.sift(table.name, validated, expr(_SOUND), table.columns)
        )
        rows_read = raw[table.name].count()
        counts = {
            "rows_read": rows_read,
            "copies_dropped": rows_read - rows_loaded - rows_quarantined,
            "rows_loaded": rows_loaded,
            "rows_quarantined": rows_quarantined,
        }
        change.note(**{_load_marker_name(table): counts})
        if new_files:
            new_files.acknowledge(change)


def _load_tables(raw: Bank, target: Bank) -> None:
    """Load tables concurrently, starting each one as soon as its parent tables are loaded."""
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(BANK_TABLES)) as pool:
        for table in BANK_TABLES:
            parents = [futures[field.parent] for field in table.foreign_keys]
            task = inheritable_thread_target(raw.spark)(_load_table)
            futures[table.name] = pool.submit(task, raw, target, table, parents)
    for task in futures.values():
        task.result()


def load_bank(spark: SparkSession, source: Source) -> DataFrame:
    """Load the extracts into an empty warehouse as fourteen flat tables, and create the audit tables.

    Rows that fail validation, or whose parent row was not loaded, go to ``<table>_quarantine`` with
    the violated rules. All tables are published atomically, and a rerun loads only the missing
    tables. Returns the row counts for each table.
    """
    bank = open_bank(spark, source)
    if not bank.stores(LOAD_SUMMARY):
        if bank.warehouse.tables:
            raise ValueError("The first load needs an empty warehouse.")
        with bank.draft("load") as draft, draft.change() as change:
            _load_tables(bank, draft)
            counts = [
                {
                    "table_name": table.name,
                    **draft.warehouse.notes[_load_marker_name(table)],
                }
                for table in BANK_TABLES
            ]
            change.replace(
                LOAD_SUMMARY,
                spark.createDataFrame(pa.Table.from_pylist(counts)).coalesce(1),
            )
            for audit_table in AUDIT_TABLES:
                change.replace(audit_table.name, bank[audit_table.name])
    return bank[LOAD_SUMMARY]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Return the current rows of a bank, audit, outcome log or quarantine table."""
    bank = open_bank(spark, source)
    if name not in bank.table_names():
        raise ValueError(
            f"There is no table {name}. Choose from {', '.join(sorted(bank.table_names()))}."
        )
    return bank[name]


def compact_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Compact a stored table into one directory and return it. Streaming adds a directory per micro-batch.

    Tables overwritten by daily partition already have one directory per day and are skipped.
    """
    bank = open_bank(spark, source)
    if not is_partitioned_by_day(bank, name):
        with bank.change() as change:
            change.fold(name)
    return bank[name]
