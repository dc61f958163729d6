"""Pay out the interest and matured principal of fixed deposits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, when

from ledgerloom.functions.money import TOTAL_TYPE, coalesce_zero, total
from ledgerloom.functions.text import is_code
from ledgerloom.jobs.requests import first_matching_outcome, get_rejections
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.maintenance import select_distinct_keys
from ledgerloom.policy import BUSINESS_DATE, EVERYDAY_ACCOUNT_TYPES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

SETTLEMENTS = "deposit_settlements"
REJECTED = "rejected_settlements"


def _is_due(as_of: date) -> Column:
    return is_code("status", "Scheduled") & (col("scheduled_date") <= as_of)


def _get_due_payouts(bank: Bank, as_of: date) -> DataFrame:
    """Return the active deposits that have matured or have interest due, with their ``payout`` and ``account_id``."""
    due_entries = (
        bank["interest_schedule"].filter(_is_due(as_of)).groupBy("fixeddeposits_id")
    )
    interest = due_entries.agg(
        coalesce_zero(total("interest_amount")).alias("interest")
    )
    deposits = (
        bank["fixed_deposits"]
        .filter(is_code("status", "Active"))
        .join(interest, "fixeddeposits_id", "left")
    )
    is_matured = coalesce(col("maturity_date") <= as_of, lit(False))
    payouts = deposits.filter(is_matured | isnotnull("interest")).select(
        "fixeddeposits_id",
        "customer_id",
        is_matured.alias("matured"),
        (coalesce_zero("interest") + coalesce_zero(when(is_matured, col("amount"))))
        .cast(TOTAL_TYPE)
        .alias("payout"),
    )
    eligible_accounts = bank["accounts"].filter(
        is_code("status", "Active") & is_code("account_type", *EVERYDAY_ACCOUNT_TYPES)
    )
    payout_accounts = eligible_accounts.groupBy("customer_id").agg(
        F.min("account_id").alias("account_id"),
        coalesce_zero(min_by("account_balance", "account_id")).alias("opening"),
    )
    return lookup_join(
        payouts,
        payout_accounts.join(
            select_distinct_keys(bank, "customers", "customer_id"), "customer_id"
        ),
        "customer_id",
    )


def evaluate_settlements(payouts: DataFrame) -> DataFrame:
    """Add ``outcome`` to each payout. If an account's balance would overflow, all of its payouts are rejected."""
    closing_balance = (
        (F.max("opening") + total("payout"))
        .try_cast("decimal(12,2)")
        .alias("account_balance")
    )
    with_balances = lookup_join(
        payouts, payouts.groupBy("account_id").agg(closing_balance), "account_id"
    )
    outcome = first_matching_outcome(
        "interest_paid",
        no_account="account_id IS NULL",
        overflow="account_balance IS NULL",
        closed="matured",
    )
    return with_balances.select(
        "fixeddeposits_id",
        "account_id",
        "payout",
        outcome.alias("outcome"),
        "account_balance",
    )


def _record_settlements(
    bank: Bank, change: ChangeSet, outcomes: DataFrame, as_of: date
) -> None:
    outcomes = change.record(
        SETTLEMENTS, outcomes.withColumn("business_date", lit(as_of))
    )
    change.append(REJECTED, get_rejections(outcomes).drop("account_balance"))
    paid = outcomes.filter("account_balance IS NOT NULL")

    closing_balances = paid.groupBy("account_id").agg(
        F.max("account_balance").alias("closing")
    )
    accounts = bank["accounts"].join(closing_balances, "account_id", "left")
    change.update(
        "accounts",
        accounts.withColumn("account_balance", coalesce("closing", "account_balance")),
        isnotnull("closing"),
    )
    is_settled = isnotnull("outcome")
    for table_name, condition, status in (
        ("fixed_deposits", col("outcome") == "closed", "Closed"),
        ("interest_schedule", is_settled & _is_due(as_of), "Paid"),
    ):
        rows = lookup_join(
            bank[table_name],
            paid.select("fixeddeposits_id", "outcome"),
            "fixeddeposits_id",
        )
        updated_rows = rows.withColumn(
            "status", when(condition, status).otherwise(col("status"))
        )
        # Replace a deposit's entire schedule, because raw entry ids may be null or duplicated.
        change.update(table_name, updated_rows, is_settled, "fixeddeposits_id")


def settle_fixed_deposits(
    spark: SparkSession, source: Source, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Pay the amounts due on active deposits by ``as_of`` into their owners' accounts, and close matured deposits.

    Payouts go to the owner's lowest-numbered active Savings or Checking account. A deposit is left unchanged
    if there is no such account or its balance would overflow. Interest is marked as paid, so reruns
    never pay it twice. Returns that day's payout, outcome and closing account balance for each deposit.
    """
    bank = open_bank(spark, source)
    on_business_date = col("business_date") == as_of
    with bank.change() as change:
        payouts = _get_due_payouts(bank, as_of)
        if bank.stores(SETTLEMENTS):
            payouts = payouts.join(
                bank[SETTLEMENTS].filter(on_business_date),
                "fixeddeposits_id",
                "left_anti",
            )
        _record_settlements(
            bank, change, evaluate_settlements(materialize(payouts)), as_of
        )
    return bank[SETTLEMENTS].filter(on_business_date).drop("business_date")
