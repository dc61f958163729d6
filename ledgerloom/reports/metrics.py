"""The bank's five metrics, computed in batch for all customers, deposits or cards.

Where supported, ``limit`` returns only the first N rows by ID, or the top N by metric value if ``highest`` is set.
Each task then emits at most N rows, which avoids a full sort.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions import formulas
from ledgerloom.policy import BUSINESS_DATE
from ledgerloom.reports import holdings
from ledgerloom.sources.bank import Source, open_bank


def _limit_by_metric(
    rows: DataFrame, key: str, metric_expr: str, limit: int | None, highest: bool
) -> DataFrame:
    """Apply an optional ``limit``, ordering by the metric (descending, nulls last) if ``highest``, then by ``key``."""
    if limit is None:
        return rows
    return rows.orderBy(
        *([expr(metric_expr).desc_nulls_last()] if highest else []), key
    ).limit(limit)


def debt_to_liquidity(
    spark: SparkSession, source: Source, limit: int | None = None, highest: bool = False
) -> DataFrame:
    """Compute the ratio of card debt to account balances for customers with both cards and accounts.

    ``debt_to_liquidity`` is the bank's customary metric, distorted by join fan-out: it counts each card once
    per account and each account once per card. ``corrected_ratio`` counts each once.
    """
    bank = open_bank(spark, source)
    totals = holdings.card_totals(bank).join(holdings.account_totals(bank), "cust_id")
    ratios = totals.join(bank["customers"], "cust_id", "left_semi").selectExpr(
        "cust_id",
        f"{formulas.debt_ratio('card_debt * accounts', 'account_total * cards')} AS debt_to_liquidity",
        f"{formulas.debt_ratio('card_debt', 'account_total')} AS corrected_ratio",
    )
    return _limit_by_metric(ratios, "cust_id", "debt_to_liquidity", limit, highest)


def deposit_annual_return(
    spark: SparkSession, source: Source, limit: int | None = None, highest: bool = False
) -> DataFrame:
    """Compute the annual interest on each active deposit.

    ``apr_return`` rounds the rate to a whole percent first, matching the bank's quotes.
    ``corrected_return`` uses the exact rate.
    """
    returns = open_bank(spark, source)["fixed_deposits"].selectExpr(
        "customer_id",
        "fixeddeposits_id",
        "amount",
        "interest_rate",
        "status",
        f"{formulas.annual_return('amount', 'round(interest_rate)', 'status')} AS apr_return",
        f"{formulas.annual_return('amount', 'interest_rate', 'status')} AS corrected_return",
    )
    return _limit_by_metric(returns, "fixeddeposits_id", "apr_return", limit, highest)


def account_suggestion(
    spark: SparkSession,
    source: Source,
    as_of: date = BUSINESS_DATE,
    known_ages_only: bool = False,
) -> DataFrame:
    """Suggest a product for each customer based on their age on ``as_of``.

    Customers without a birth date default to the senior product, or to null if ``known_ages_only`` is set.
    """
    customers = holdings.customer_names(
        open_bank(spark, source), "full_name", "cust_birth_date"
    )
    suggestion = formulas.suggested_product("cust_birth_date", as_of)
    if known_ages_only:
        suggestion = f"if(cust_birth_date IS NULL, NULL, {suggestion})"
    return customers.selectExpr(
        "cust_id", "full_name", f"{suggestion} AS suggested_account"
    )


def card_utilization(
    spark: SparkSession, source: Source, limit: int | None = None, highest: bool = False
) -> DataFrame:
    """Return each card's credit utilization as a percentage string, such as '7.50%'."""
    utilization = formulas.utilization("outstanding_balance", "credit_limit")
    return _limit_by_metric(
        open_bank(spark, source)["credit_cards"], "card_id", utilization, limit, highest
    ).selectExpr(
        "card_id",
        "customer_id",
        "card_type",
        "outstanding_balance",
        "credit_limit",
        f"concat({utilization}, '%') AS utilization_percentage",
    )


def active_deposit_total(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each customer's active fixed deposits regardless of maturity date, defaulting to 0."""
    bank = open_bank(spark, source)
    customers = bank["customers"].join(
        holdings.active_deposit_totals(bank), "cust_id", "left"
    )
    return customers.selectExpr(
        "cust_id", "coalesce(deposit_total, 0) AS total_fd_balance"
    )
