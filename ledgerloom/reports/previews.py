"""Read-only previews of job inputs for staff to review before running a job."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators.joins import lookup_join, tiled_join
from ledgerloom.policy import BUSINESS_DATE, RISK_LIMIT
from ledgerloom.reports import holdings
from ledgerloom.sources.bank import Bank, Source, open_bank


def _select_for_known_customers(
    bank: Bank, rows: DataFrame, *columns: str
) -> DataFrame:
    return rows.selectExpr("customer_id AS cust_id", *columns).join(
        bank["customers"], "cust_id", "left_semi"
    )


def _filter_by_values(rows: DataFrame, **filters: int | str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters whose value is ``None``."""
    for name, value in filters.items():
        rows = rows if value is None else rows.filter(col(name) == value)
    return rows


def loan_applicant_profile(
    spark: SparkSession, source: Source, application_id: int | None = None
) -> DataFrame:
    """Return the loan review inputs for one or all applications, excluding applicants without an account."""
    bank = open_bank(spark, source)
    applications = _filter_by_values(
        bank["loan_applications"], application_id=application_id
    )
    applicants = holdings.customer_names(bank, "cust_name", "credit_score").join(
        holdings.account_totals(bank), "cust_id"
    )
    if application_id is not None:
        # Filter on a literal customer ID so the predicate is pushed down to the customer and account scans.
        applicants = applicants.filter(
            col("cust_id").isin([row.customer_id for row in applications.take(1)])
        )
    return lookup_join(
        applications.withColumnRenamed("customer_id", "cust_id"),
        applicants,
        "cust_id",
        "inner",
    ).selectExpr(
        "cust_id",
        "cust_name",
        "credit_score",
        "application_id",
        "amount_requested",
        "account_total AS total_balance",
    )


def card_payment_options(
    spark: SparkSession,
    source: Source,
    customer_id: int | None = None,
    account_id: int | None = None,
    card_id: int | None = None,
) -> DataFrame:
    """Return each customer's card-account pairs with both balances, optionally filtered by the given IDs."""
    bank = open_bank(spark, source)
    cards = _filter_by_values(
        bank["credit_cards"], customer_id=customer_id, card_id=card_id
    )
    accounts = _filter_by_values(
        bank["accounts"], customer_id=customer_id, account_id=account_id
    )
    return tiled_join(
        _select_for_known_customers(bank, cards, "card_id", "outstanding_balance"),
        accounts.selectExpr("customer_id AS cust_id", "account_id", "account_balance"),
        "cust_id",
        "card_id",
        "account_id",
    )


def cash_activity_with_holdings(
    spark: SparkSession,
    source: Source,
    channel: str | None = None,
    branch_id: str | None = None,
) -> DataFrame:
    """Join cash events to their branch's vaults without posting them, optionally filtered by channel or branch."""
    bank = open_bank(spark, source)
    columns = [
        "channel",
        "transaction_id",
        "branch_id",
        "service_type",
        "service_date",
        "amount",
    ]
    events = (
        _filter_by_values(
            bank["cash_transactions"], channel=channel, branch_id=branch_id
        )
        .select(*columns)
        .distinct()
    )
    return events.join(bank["vaults"], "branch_id").select(
        *columns, "vault_id", "holdings_amount"
    )


def low_balance_accounts(
    spark: SparkSession, source: Source, limit: Decimal = RISK_LIMIT
) -> DataFrame:
    """Return freeze candidates: all accounts with a balance below ``limit``, regardless of type or status."""
    return open_bank(spark, source)["accounts"].filter(col("account_balance") < limit)


def undeletable_customers(
    spark: SparkSession, source: Source, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Join each loan application to the same customer's active, unmatured deposits.

    Only customers with both are returned, although either is enough to block a deletion.
    """
    bank = open_bank(spark, source)
    applications = _select_for_known_customers(
        bank, bank["loan_applications"], "application_id"
    )
    deposits = holdings.unmatured_deposits(bank, as_of).selectExpr(
        "customer_id AS cust_id",
        "fixeddeposits_id",
        "'Active' AS status",
        "maturity_date",
    )
    return tiled_join(
        applications, deposits, "cust_id", "application_id", "fixeddeposits_id"
    )


def deposit_lookup(
    spark: SparkSession,
    source: Source,
    keys: DataFrame | None = None,
    customer_id: int | None = None,
    deposit_id: int | None = None,
) -> DataFrame:
    """Look up deposits by deposit ID, customer ID or a ``keys`` DataFrame of any size.

    ``keys`` has a ``customer_id`` or ``fixeddeposits_id`` column. If neither ID is given, it defaults to
    the customers with a deletion request.
    """
    bank = open_bank(spark, source)
    deposits = _filter_by_values(
        bank["fixed_deposits"], customer_id=customer_id, fixeddeposits_id=deposit_id
    )
    if keys is None and (customer_id, deposit_id) != (None, None):
        return deposits
    if keys is None:
        keys = (
            bank["change_requests"]
            .filter("request_type = 'delete_customer'")
            .select("customer_id")
        )
    return lookup_join(deposits, keys.distinct(), keys.columns, "left_semi").select(
        *deposits.columns
    )
