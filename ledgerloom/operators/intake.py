"""Incremental ingestion of logins and cash events that arrive after the initial load.

Until a feed is stored, jobs read its extract directly. After that they read the stored table, so rows from
new files are validated as in the initial load and appended to the table or its quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators.maintenance import store_or_quarantine, validate_rows
from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.deliveries import FileBatch, read_new_files
from ledgerloom.sources.scratch import materialize


def _filter_new_rows(
    bank: Bank, feed_name: str, stored_table: str, df: DataFrame
) -> DataFrame:
    return bank.unseen(
        df,
        stored_table,
        TABLES[feed_name].key,
        clustered_by=TABLES[feed_name].columns[0],
    )


def _validate_and_store(
    bank: Bank, change_set: ChangeSet, feed_name: str, df: DataFrame
) -> None:
    new_rows = _filter_new_rows(
        bank,
        feed_name,
        feed_name,
        _filter_new_rows(bank, feed_name, f"{feed_name}_quarantine", df),
    ).distinct()
    store_or_quarantine(
        change_set,
        TABLES[feed_name],
        materialize(validate_rows(bank, TABLES[feed_name], new_rows, unique=[])),
    )


def pending_files(bank: Bank, feed_name: str) -> FileBatch:
    """Return the feed's extract files that have not been ingested yet."""
    return read_new_files(bank, feed_name, "intake", raw=True)


def current_feed(bank: Bank, feed_name: str) -> DataFrame:
    """Return the up-to-date feed, first ingesting any pending files if the feed is stored."""
    if bank.stores(feed_name) and (file_batch := pending_files(bank, feed_name)):
        with bank.change() as change_set:
            _validate_and_store(bank, change_set, feed_name, file_batch.rows)
            file_batch.acknowledge(change_set)
    return bank[feed_name]


def ingest_batch(bank: Bank, feed_name: str, batch: DataFrame) -> DataFrame:
    """Ingest a micro-batch of a feed and return its non-quarantined rows."""
    if not bank.stores(feed_name):
        return batch
    with bank.change() as change_set:
        _validate_and_store(bank, change_set, feed_name, batch)
    return _filter_new_rows(bank, feed_name, f"{feed_name}_quarantine", batch)
