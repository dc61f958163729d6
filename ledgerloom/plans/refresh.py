"""Refresh summary tables by merging increments instead of recomputing them in full."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    timestamp_micros,
    to_date,
    unix_micros,
)

from ledgerloom.functions.money import total
from ledgerloom.jobs.accounts import parse_account_updates
from ledgerloom.jobs.requests import (
    UPDATE_ACCOUNT,
    outcome_log_name,
    get_pending_requests,
)
from ledgerloom.operators.intake import current_feed
from ledgerloom.operators.joins import lookup_join, prefilter_by_batch_keys
from ledgerloom.reports.holdings import filter_known_branches, home_branches
from ledgerloom.reports.views import branch_performance
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.deliveries import read_new_files
from ledgerloom.sources.events import (
    select_event_columns,
    append_to_daily_log,
    filter_unlogged_events,
)
from ledgerloom.sources.scratch import materialize

DAILY_SUMMARY = "daily_transaction_summary"
SUMMARIZED_EVENTS = "daily_transaction_summary_events"
BRANCH_TOTALS = "branch_totals"
MERGED_BALANCES = "branch_totals_balances"

Merge = Callable[[Bank, DataFrame], None]


def _split_into_increments(
    feed: DataFrame, time_column: str, count: int
) -> Iterator[DataFrame]:
    """Split the feed into ``count`` equal time ranges. The range filters are pushed down to the scan."""
    min_micros, max_micros = feed.agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    min_micros, span_micros = min_micros or 0, (max_micros or 0) - (min_micros or 0) + 1
    boundaries = (
        timestamp_micros(lit(min_micros + span_micros * step // count))
        for step in range(count + 1)
    )
    for start, end in pairwise(boundaries):
        yield feed.filter((col(time_column) >= start) & (col(time_column) < end))


def add_to_totals(
    bank: Bank, change: ChangeSet, name: str, events: DataFrame, by: Sequence[str]
) -> None:
    """Add the count and total amount of ``events`` to a summary table that stores only one row per group."""
    rows = events.selectExpr(*by, "1L AS transaction_count", "amount AS total_amount")
    if bank.stores(name):
        rows = rows.unionByName(bank[name])
    aggregations = F.sum("transaction_count").alias("transaction_count"), total(
        "total_amount"
    ).alias("total_amount")
    change.replace(name, rows.groupBy(*by).agg(*aggregations))


def _merge_new_files(
    bank: Bank,
    summary_table: str,
    feed: str,
    time_column: str,
    increments: int,
    merge: Merge,
) -> None:
    """Merge unprocessed files into a summary. The merge is idempotent, so an interrupted run is safe to retry."""
    new_files = read_new_files(bank, feed, summary_table)
    if new_files or not bank.stores(summary_table):
        for increment in _split_into_increments(
            new_files.rows, time_column, increments
        ):
            merge(bank, increment)
        with bank.change() as change:
            new_files.acknowledge(change)


def merge_cash_increment(bank: Bank, increment: DataFrame) -> None:
    """Add unprocessed events to the daily summary by event date, however late they arrive."""
    new_events = filter_unlogged_events(bank, increment, SUMMARIZED_EVENTS)
    events = select_event_columns(
        new_events,
        "recorded_at",
        "amount",
        to_date("service_date").alias("service_day"),
    ).distinct()
    with bank.change() as change:
        events = append_to_daily_log(
            change,
            SUMMARIZED_EVENTS,
            events.withColumnRenamed("service_type", "transaction_type"),
        )
        add_to_totals(
            bank,
            change,
            DAILY_SUMMARY,
            events,
            ["service_day", "channel", "transaction_type"],
        )


def refresh_daily_transaction_summary(
    spark: SparkSession, source: Source, increments: int = 3
) -> DataFrame:
    """Refresh and return the stored count and total amount of cash events by day, channel and type.

    Files that arrived since the last refresh are split by arrival time into ``increments`` batches,
    each merged and committed separately.
    """
    bank = open_bank(spark, source)
    current_feed(bank, "cash_transactions")
    _merge_new_files(
        bank,
        DAILY_SUMMARY,
        "cash_transactions",
        "recorded_at",
        increments,
        merge_cash_increment,
    )
    return bank[DAILY_SUMMARY]


def _with_home_branch(bank: Bank, accounts: DataFrame) -> DataFrame:
    return lookup_join(
        accounts,
        home_branches(bank).withColumnRenamed("cust_id", "customer_id"),
        "customer_id",
        "inner",
    )


def init_branch_totals(bank: Bank) -> None:
    """Write the initial branch totals and the balance each account contributes to them."""
    accounts = read_new_files(bank, "accounts", BRANCH_TOTALS)
    totals = branch_performance(bank.spark, bank)
    balances = _with_home_branch(bank, bank["accounts"]).selectExpr(
        "account_id",
        "branch_id",
        "account_balance AS balance",
        "CAST(NULL AS struct<requested_at: timestamp, request_id: bigint>) AS set_at",
    )
    with bank.change() as change:
        change.replace(MERGED_BALANCES, balances)
        change.replace(
            BRANCH_TOTALS,
            totals.selectExpr(
                "branch_id",
                "total_accounts",
                "total_balance AS opening_balance",
                "total_balance",
            ),
        )
        accounts.acknowledge(change)


def _apply_balance_deltas(bank: Bank, change: ChangeSet, accounts: DataFrame) -> None:
    """Add ``new_balance - balance`` and the count of ``new`` accounts to the branch totals, and upsert the balances."""
    accounts = materialize(accounts)
    deltas = accounts.selectExpr(
        "branch_id",
        "bigint(new) AS total_accounts",
        "if(new, new_balance, NULL) AS opening_balance",
        "new_balance - coalesce(balance, 0) AS total_balance",
    )
    current_totals = bank[BRANCH_TOTALS].join(
        deltas.select("branch_id").distinct(), "branch_id"
    )
    balance_sums = (
        total(name).alias(name) for name in ("opening_balance", "total_balance")
    )
    updated_totals = (
        current_totals.unionByName(deltas)
        .groupBy("branch_id")
        .agg(F.sum("total_accounts").alias("total_accounts"), *balance_sums)
    )
    change.upsert(
        BRANCH_TOTALS, filter_known_branches(bank, updated_totals), "branch_id"
    )
    balances = accounts.selectExpr(
        "account_id", "branch_id", "new_balance AS balance", "set_at"
    )
    change.upsert(MERGED_BALANCES, balances, "account_id")


def sync_account_changes(bank: Bank) -> None:
    """Merge the accounts that jobs have opened, updated or debited since the last refresh.

    Balances come from the accounts table, except those set by an update request that is still pending.
    """
    if not (new_files := read_new_files(bank, "accounts", BRANCH_TOTALS)):
        return
    changed_accounts = bank["accounts"].join(new_files.rows, "account_id", "left_semi")
    current_balances = _with_home_branch(bank, changed_accounts).selectExpr(
        "account_id", "branch_id", "account_balance AS new_balance"
    )
    merged_balances = bank[MERGED_BALANCES].selectExpr(
        "account_id", "balance", "set_at", "set_at.request_id", "false AS new"
    )
    with bank.change() as change:
        joined = current_balances.join(
            prefilter_by_batch_keys(new_files.rows, merged_balances, "account_id"),
            "account_id",
            "left",
        )
        changed_balances = materialize(
            joined.fillna({"new": True}).filter("new OR NOT balance <=> new_balance")
        )
        pending_updates = bank.unseen(
            changed_balances.dropna(subset="request_id"),
            outcome_log_name(UPDATE_ACCOUNT),
            ["request_id"],
            "request_id",
        )
        _apply_balance_deltas(
            bank,
            change,
            changed_balances.join(pending_updates, "account_id", "left_anti"),
        )
        new_files.acknowledge(change)


def merge_balance_increment(bank: Bank, increment: DataFrame) -> None:
    """Apply each account's latest pending balance update to the totals if it is newer than the last one merged.

    Increments can therefore overlap, repeat or arrive out of order. Updates that jobs have applied are
    already reflected in the accounts table.
    """
    latest_updates = (
        parse_account_updates(get_pending_requests(bank, increment, UPDATE_ACCOUNT))
        .filter("valid AND sets_account_balance")
        .groupBy("account_id")
        .agg(
            F.max("turn").alias("turn"),
            max_by("account_balance", "turn").alias("new_balance"),
        )
    )
    newer_updates = (
        bank[MERGED_BALANCES]
        .join(latest_updates, "account_id")
        .filter("set_at IS NULL OR set_at < turn")
    )
    with bank.change() as change:
        _apply_balance_deltas(
            bank,
            change,
            newer_updates.withColumns({"set_at": col("turn"), "new": lit(False)}),
        )


def refresh_branch_performance(
    spark: SparkSession, source: Source, increments: int = 3
) -> DataFrame:
    """Refresh and return the stored account totals for each branch.

    Totals reflect both account changes made by jobs and pending update requests. Request files that
    arrived since the last refresh are merged in ``increments`` batches, each committed separately.
    """
    bank = open_bank(spark, source)
    if bank.stores(BRANCH_TOTALS):
        sync_account_changes(bank)
    else:
        init_branch_totals(bank)
    _merge_new_files(
        bank,
        BRANCH_TOTALS,
        "change_requests",
        "requested_at",
        increments,
        merge_balance_increment,
    )
    return bank[BRANCH_TOTALS]
