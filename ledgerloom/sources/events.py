"""Deduplicated cash events and failed logins.

Deduplicating a feed is the largest shuffle in most queries that read it, so only the required
columns are shuffled. The step is skipped if the feeds were cleaned when the warehouse was loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from ledgerloom.functions.text import code, is_code
from ledgerloom.policy import CASH_MOVEMENTS
from ledgerloom.schema import LOAD_SUMMARY, SERVICE_TYPES, TABLES
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet

EVENT_KEY = TABLES["cash_transactions"].key


def _deduplicate_if_needed(bank: Bank, df: DataFrame) -> DataFrame:
    return df if bank.stores(LOAD_SUMMARY) else df.distinct()


def select_event_columns(feed_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the event key, the service type (null if unknown) and ``columns`` from a cash feed."""
    return feed_df.select(
        *EVENT_KEY, code("service_type", SERVICE_TYPES).alias("service_type"), *columns
    )


def filter_unlogged_events(
    bank: Bank, events_df: DataFrame, log_name: str
) -> DataFrame:
    """Return the cash events missing from a log written by ``append_to_daily_log``, scanning only their dates."""
    dated_df = events_df.withColumn("recorded_day", to_date("recorded_at"))
    return bank.unseen(
        dated_df, log_name, EVENT_KEY, clustered_by="recorded_day"
    ).select(*events_df.columns)


def append_to_daily_log(
    change: ChangeSet, log_name: str, events_df: DataFrame
) -> DataFrame:
    """Append cash events to a log partitioned by arrival date and return the written rows."""
    dated_df = events_df.withColumn("recorded_day", to_date("recorded_at"))
    return change.record(log_name, dated_df, by=["recorded_day"]).drop("recorded_day")


def cash_events(bank: Bank, *columns: str | Column) -> DataFrame:
    return _deduplicate_if_needed(
        bank, select_event_columns(bank["cash_transactions"], *columns)
    )


def cash_movements(bank: Bank, *columns: str | Column) -> DataFrame:
    """Return the deposit and withdrawal events."""
    return cash_events(bank, *columns).filter(col("service_type").isin(*CASH_MOVEMENTS))


def failed_logins(bank: Bank, *columns: str | Column) -> DataFrame:
    failed_df = bank["online_banking_logins"].filter(is_code("login_status", "Failed"))
    return _deduplicate_if_needed(bank, failed_df.select("login_id", *columns))
