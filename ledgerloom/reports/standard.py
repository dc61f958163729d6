"""The bank's eight standard reports.

Two of them have historically overstated totals because of join fan-out. They retain the legacy
figure so that readers can compare it over time, and report the corrected figure alongside it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    min_by,
)

from ledgerloom.functions.money import TOTAL_TYPE, total, zero_fill_columns
from ledgerloom.functions.text import code, full_name, is_code, match_key
from ledgerloom.operators.joins import lookup_join, tiled_join
from ledgerloom.policy import EVERYDAY_ACCOUNT_TYPES, HIGH_CARD_DEBT
from ledgerloom.reports import holdings
from ledgerloom.schema import ATM
from ledgerloom.sources.bank import Source, open_bank
from ledgerloom.sources.events import cash_movements


def employee_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all employees, including non-managers, with their branch label and address."""
    employees = (
        open_bank(spark, source)
        .with_nested("employees")
        .withColumnRenamed("employees", "employee")
    )
    return (
        employees.filter("employee IS NOT NULL")
        .select(
            "employee.employee_id",
            full_name("employee.first_name", "employee.last_name").alias(
                "employee_name"
            ),
            "employee.job_title",
            concat("branch_id", lit(" - "), "branch_name").alias("managed_branch"),
            "address",
        )
        .orderBy("employee_id")
    )


def customer_balance_summary(
    spark: SparkSession, source: Source, sort_by_value: bool = False
) -> DataFrame:
    """Return each customer's contact details, account count and total balance formatted as a string.

    Rows are sorted descending by that string, so '$ 9.00' precedes '$ 10.00', unless ``sort_by_value`` is set.
    """
    bank = open_bank(spark, source)
    return (
        holdings.customer_names(bank, "customer_name", "cust_email", "cust_phone")
        .join(holdings.account_totals(bank), "cust_id", "left")
        .withColumn("total_accounts", expr("coalesce(accounts, 0)"))
        .withColumn("total_account_balance", concat(lit("$ "), "account_total"))
        .orderBy(
            desc_nulls_last(
                "account_total" if sort_by_value else "total_account_balance"
            ),
            "cust_id",
        )
        .drop("accounts", "account_total")
    )


def atm_branch_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum ATM deposits and withdrawals per branch, including those that could not be posted to a vault."""
    bank = open_bank(spark, source)
    events = cash_movements(bank, "branch_id", "amount").filter(col("channel") == ATM)
    totals = events.groupBy("branch_id", "service_type").agg(
        total("amount").alias("branch_transaction")
    )
    branch_totals = (
        bank["branches"].select("branch_id", "branch_name").join(totals, "branch_id")
    )
    return branch_totals.orderBy("branch_name", "branch_id", "service_type")


def open_tickets_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Count unresolved tickets per customer. ``active_accounts`` counts the accounts with at least one."""
    bank = open_bank(spark, source)
    return holdings.customer_names(bank, "customer_name").join(
        holdings.open_ticket_totals(bank), "cust_id"
    )


def high_balance_card_totals(cards: DataFrame, threshold: Decimal) -> DataFrame:
    """Return total debt and card count per customer, including only cards with a balance above ``threshold``."""
    high_balance_cards = cards.filter(col("outstanding_balance") > threshold)
    return holdings.aggregate_by_customer(
        high_balance_cards,
        total_debt=total("outstanding_balance"),
        number_of_accounts=count("*"),
    )


def high_card_debt(
    spark: SparkSession, source: Source, threshold: Decimal = HIGH_CARD_DEBT
) -> DataFrame:
    """Return customers with any card balance above ``threshold``, sorted by descending debt on those cards."""
    bank = open_bank(spark, source)
    customers = bank["customers"].select("cust_id", "cust_first_name", "cust_last_name")
    return customers.join(
        high_balance_card_totals(bank["credit_cards"], threshold), "cust_id"
    ).orderBy(desc("total_debt"), "cust_id")


def deposits_with_accounts(
    spark: SparkSession, source: Source, active_deposits_only: bool = False
) -> DataFrame:
    """Join each fixed deposit to its eligible payout accounts: the owner's active Savings and Checking accounts."""
    bank = open_bank(spark, source)
    deposits = bank["fixed_deposits"].withColumnsRenamed(
        {"customer_id": "cust_id", "amount": "fixed_deposit_amount"}
    )
    if active_deposits_only:
        deposits = deposits.filter(is_code("status", "Active"))
    deposits = deposits.join(
        holdings.customer_names(bank, "cust_name", "cust_email"), "cust_id"
    ).select(
        "cust_id",
        "cust_name",
        "cust_email",
        "fixeddeposits_id",
        "fixed_deposit_amount",
        "maturity_date",
    )
    accounts = (
        bank["accounts"]
        .filter(
            is_code("status", "Active")
            & is_code("account_type", *EVERYDAY_ACCOUNT_TYPES)
        )
        .select(
            col("customer_id").alias("cust_id"),
            col("account_id").alias("primary_account_id"),
            code("account_type", EVERYDAY_ACCOUNT_TYPES).alias("primary_account_type"),
            col("account_balance").alias("primary_account_balance"),
        )
    )
    return tiled_join(
        deposits, accounts, "cust_id", "fixeddeposits_id", "primary_account_id"
    )


def beneficiary_deposit_holdings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's deposit total for each of their beneficiaries, largest first.

    Name matching is case- and accent-insensitive. ``total_fixed_deposit_holdings`` is overstated: it
    counts the deposits once per listing of the name. ``corrected_holdings`` counts them once.
    """
    bank = open_bank(spark, source)
    owners = bank["accounts"].select("account_id", col("customer_id").alias("cust_id"))
    beneficiaries = (
        bank["account_beneficiaries"]
        .join(owners, "account_id")
        .groupBy("cust_id", match_key("beneficiary_name"))
        .agg(
            min_by("beneficiary_name", "beneficiary_id").alias("beneficiary_name"),
            count("*").alias("listings"),
        )
    )
    customer_deposits = bank["customers"].join(
        holdings.deposit_totals(bank), "cust_id", "left"
    )
    return (
        lookup_join(beneficiaries, customer_deposits, "cust_id", "inner")
        .selectExpr(
            "cust_id",
            "cust_first_name",
            "cust_last_name",
            "beneficiary_name",
            f"CAST(deposit_total * listings AS {TOTAL_TYPE}) AS total_fixed_deposit_holdings",
            "deposit_total AS corrected_holdings",
        )
        .orderBy(
            desc_nulls_last("total_fixed_deposit_holdings"),
            "cust_id",
            "beneficiary_name",
        )
    )


def customer_total_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's combined account and deposit balance, largest first.

    ``total_balance`` is overstated: it counts each account once per deposit and each deposit once per
    account. ``corrected_balance`` counts each once.
    """
    bank = open_bank(spark, source)
    customers = holdings.customer_names(bank, "customer_name")
    legacy_total_expr = (
        "account_total * greatest(deposits, 1) + deposit_total * greatest(accounts, 1)"
    )
    return (
        holdings.left_join_all(
            customers,
            "cust_id",
            holdings.account_totals(bank),
            holdings.deposit_totals(bank),
        )
        .select(
            "cust_id",
            "customer_name",
            *zero_fill_columns(
                "accounts", "account_total", "deposits", "deposit_total"
            ),
        )
        .selectExpr(
            "cust_id",
            "customer_name",
            f"CAST({legacy_total_expr} AS {TOTAL_TYPE}) AS total_balance",
            "account_total + deposit_total AS corrected_balance",
        )
        .orderBy(desc("total_balance"), "cust_id")
    )
