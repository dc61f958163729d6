"""Per-customer aggregates shared by many queries.

Child tables are pre-aggregated to one row per customer before joining. This avoids data skew from
customers with many accounts and prevents join fan-out between child tables.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.money import total, zero_fill_columns
from ledgerloom.functions.text import full_name, is_code
from ledgerloom.policy import OPEN_TICKET_STATUSES
from ledgerloom.sources.bank import Bank


def aggregate_by_customer(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``customer_id``, aliased to the ``cust_id`` join key."""
    grouped = rows.groupBy(col("customer_id").alias("cust_id"))
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))


def left_join_all(rows: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    return reduce(lambda joined, other: joined.join(other, key, "left"), others, rows)


def customer_names(bank: Bank, alias: str, *columns: str) -> DataFrame:
    return bank["customers"].select("cust_id", full_name().alias(alias), *columns)


def home_branches(bank: Bank) -> DataFrame:
    return bank["customers"].select("cust_id", "branch_id")


def filter_known_branches(bank: Bank, rows: DataFrame) -> DataFrame:
    return rows.join(bank["branches"], "branch_id", "left_semi")


def account_totals(bank: Bank) -> DataFrame:
    return aggregate_by_customer(
        bank["accounts"], accounts=count("*"), account_total=total("account_balance")
    )


def deposit_totals(bank: Bank) -> DataFrame:
    return aggregate_by_customer(
        bank["fixed_deposits"], deposits=count("*"), deposit_total=total("amount")
    )


def active_deposit_totals(bank: Bank) -> DataFrame:
    return aggregate_by_customer(
        bank["fixed_deposits"].filter(is_code("status", "Active")),
        deposit_total=total("amount"),
    )


def card_totals(bank: Bank) -> DataFrame:
    return aggregate_by_customer(
        bank["credit_cards"], cards=count("*"), card_debt=total("outstanding_balance")
    )


def open_ticket_totals(bank: Bank) -> DataFrame:
    open_tickets = bank["service_tickets"].filter(
        is_code("status", *OPEN_TICKET_STATUSES)
    )
    accounts_with_tickets = bank["accounts"].join(
        open_tickets.groupBy("account_id").count(), "account_id"
    )
    return aggregate_by_customer(
        accounts_with_tickets, active_accounts=count("*"), open_tickets=F.sum("count")
    )


def customer_positions(bank: Bank) -> DataFrame:
    """Return each customer's account total, deposit total and card debt across all statuses, defaulting to 0."""
    totals = (account_totals(bank), deposit_totals(bank), card_totals(bank))
    joined = left_join_all(bank["customers"], "cust_id", *totals)
    return joined.select(
        "cust_id", *zero_fill_columns("account_total", "deposit_total", "card_debt")
    )


def unmatured_deposits(bank: Bank, as_of: date) -> DataFrame:
    """Return active deposits that mature after ``as_of``."""
    return bank["fixed_deposits"].filter(
        is_code("status", "Active") & (col("maturity_date") > as_of)
    )
