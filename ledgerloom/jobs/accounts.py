"""Account jobs: apply keyed updates, freeze risky accounts and unfreeze them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, when

from ledgerloom.functions.money import zero_fill_columns
from ledgerloom.functions.payloads import parse_updates
from ledgerloom.functions.text import is_code
from ledgerloom.jobs.requests import (
    UPDATE_ACCOUNT,
    first_matching_outcome,
    with_request_order,
    log_outcomes,
    read_outcome_log,
    get_pending_requests,
)
from ledgerloom.operators.joins import lookup_join, prefilter_by_batch_keys
from ledgerloom.operators.maintenance import update_rows
from ledgerloom.policy import RISK_LIMIT, RISKY_ACCOUNT_TYPES
from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

ACCOUNTS = TABLES["accounts"]
UPDATABLE = ("account_balance", "status")
FROZEN = "Account Frozen"


def parse_account_updates(requests_df: DataFrame) -> DataFrame:
    return parse_updates(
        with_request_order(requests_df), [ACCOUNTS[name] for name in UPDATABLE]
    )


def evaluate_account_updates(bank: Bank, requests_df: DataFrame) -> DataFrame:
    """Return each request with its ``outcome``, parsed values, account owner and ``opening_balance``."""
    accounts_df = bank["accounts"].selectExpr(
        "account_id",
        "customer_id",
        "account_balance AS opening_balance",
        "true AS is_known",
    )
    outcome = first_matching_outcome(
        "updated", invalid="NOT valid", unknown_account="is_known IS NULL"
    )
    updates_df = lookup_join(
        parse_account_updates(requests_df),
        prefilter_by_batch_keys(requests_df, accounts_df, "account_id"),
        "account_id",
    )
    return updates_df.withColumn("outcome", outcome)


def get_latest_values(evaluated_df: DataFrame) -> DataFrame:
    """Return each column's latest accepted value per account as ``new_<column>``, or null if none was set."""
    aggs = (
        max_by(name, when(col(f"sets_{name}"), col("turn"))).alias(f"new_{name}")
        for name in UPDATABLE
    )
    return evaluated_df.filter("outcome = 'updated'").groupBy("account_id").agg(*aggs)


def merge_account_updates(accounts: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Merge the output of ``get_latest_values`` into the accounts, flagging modified rows as ``changed``."""
    has_changed = " OR ".join(
        f"new_{name} IS NOT NULL AND NOT new_{name} <=> {name}" for name in UPDATABLE
    )
    flagged_df = accounts.join(latest_df, "account_id", "left").withColumn(
        "changed", expr(has_changed)
    )
    return flagged_df.withColumns(
        {name: coalesce(f"new_{name}", name) for name in UPDATABLE}
    )


def _store(change: ChangeSet, accounts: DataFrame, flag_column: str) -> None:
    """Update the accounts table and record the number of flagged rows as ``accounts_<flag_column>``."""
    change.update(
        "accounts",
        accounts,
        changed=col(flag_column),
        counted_as=f"accounts_{flag_column}",
    )


def update_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Merge partial balance and status updates into the accounts, keeping the latest value per column.

    Records the number of changed rows as ``accounts_changed``. Returns all accounts, each with its
    number of accepted updates.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        evaluated_df = materialize(
            evaluate_account_updates(
                bank,
                get_pending_requests(bank, bank["change_requests"], UPDATE_ACCOUNT),
            )
        )
        log_outcomes(change, UPDATE_ACCOUNT, evaluated_df, "account_id")
        _store(
            change,
            merge_account_updates(bank["accounts"], get_latest_values(evaluated_df)),
            "changed",
        )
    accepted_df = read_outcome_log(bank, UPDATE_ACCOUNT).filter("outcome = 'updated'")
    counts_df = accepted_df.groupBy("account_id").agg(
        count("*").alias("updates_applied")
    )
    result_df = bank["accounts"].join(counts_df, "account_id", "left")
    return result_df.select(*ACCOUNTS.columns, *zero_fill_columns("updates_applied"))


def freeze(bank: Bank, change: ChangeSet, risk_limit: Decimal) -> DataFrame:
    """Freeze risky accounts and return all accounts after the update, with a ``frozen`` flag."""
    is_eligible = is_code("account_type", *RISKY_ACCOUNT_TYPES) & is_code(
        "status", "Active"
    )
    is_risky = is_eligible & (col("account_balance") < risk_limit)
    accounts_df = update_rows(
        bank["accounts"], is_risky, {"status": lit(FROZEN)}, "frozen"
    )
    _store(change, accounts_df, "frozen")
    return accounts_df


def freeze_risky_accounts(
    spark: SparkSession, source: Source, risk_limit: Decimal = RISK_LIMIT
) -> DataFrame:
    """Freeze active Business and Investment accounts with a balance below ``risk_limit``.

    Records the count as ``accounts_frozen``. Returns all accounts, flagging newly frozen ones as ``frozen``.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        return freeze(bank, change, risk_limit)


def unfreeze_accounts(
    spark: SparkSession,
    source: Source,
    risk_limit: Decimal = RISK_LIMIT,
    recovered_only: bool = False,
) -> DataFrame:
    """Reactivate frozen accounts. With ``recovered_only``, require a balance of at least ``risk_limit``.

    Records the count as ``accounts_unfrozen``. Returns all accounts, with ``recovered`` populated
    for the unfrozen ones.
    """
    bank = open_bank(spark, source)
    is_recovered = coalesce(col("account_balance") >= risk_limit, lit(False))
    should_unfreeze = is_code("status", FROZEN) & (
        is_recovered | lit(not recovered_only)
    )
    accounts_df = update_rows(
        bank["accounts"], should_unfreeze, {"status": lit("Active")}, "unfrozen"
    )
    with bank.change() as change:
        _store(change, accounts_df, "unfrozen")
    recovered_flag = when(col("unfrozen"), is_recovered).alias("recovered")
    return accounts_df.select(
        "account_id", "account_balance", "status", "unfrozen", recovered_flag
    )
