"""Formulas for banking metrics.

Each function takes and returns SQL expression strings, so the DataFrame queries and the functions
registered for analysts share one definition.
"""

from __future__ import annotations

from datetime import date

from ledgerloom.functions.money import rounded_quotient
from ledgerloom.policy import CREDIT_SCORE_RANGE, PRODUCTS_BY_AGE, SENIOR_PRODUCT


def debt_ratio(debt: str, liquidity: str) -> str:
    """Build SQL for the debt-to-liquidity ratio, to 6 decimal places. Null if liquidity is 0 or null."""
    return f"CAST({rounded_quotient(debt, liquidity, 6)} AS double)"


def utilization(balance: str, limit: str) -> str:
    """Build SQL for percent utilization, to 2 decimal places. 0 if the limit is 0; null at 1000% or more."""
    percent = rounded_quotient(f"100 * {balance}", limit, 2)
    return f"try_cast(CASE WHEN {limit} = 0 THEN 0 ELSE {percent} END AS decimal(5,2))"


def annual_return(amount: str, rate_pct: str, status: str) -> str:
    """Build SQL for the annual interest on a deposit. Null unless the deposit is active."""
    return f"CAST(CASE WHEN lower(trim({status})) = 'active' THEN {amount} * {rate_pct} * 0.01 END AS double)"


def age(birth_date: str, as_of: date) -> str:
    """Build SQL for age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = (
        f"(month({birth_date}), day({birth_date})) > ({as_of.month}, {as_of.day})"
    )
    return f"({as_of.year} - year({birth_date}) - int({before_birthday}))"


def suggested_product(birth_date: str, as_of: date) -> str:
    """Build SQL that maps a customer's age band to a product. A null age defaults to the senior product."""
    bands = " ".join(
        f"WHEN {age(birth_date, as_of)} <= {max_age} THEN '{name}'"
        for max_age, name in PRODUCTS_BY_AGE
    )
    return f"CASE {bands} ELSE '{SENIOR_PRODUCT}' END"


def loan_score(credit_score: str, balance: str, amount: str) -> str:
    """Build SQL for the mean of two ratios: credit score to maximum score, and balance to loan amount.

    The ratios use a common denominator so that the score is rounded only once, to 4 decimal places.
    """
    max_score = CREDIT_SCORE_RANGE[1]
    score = rounded_quotient(
        f"{credit_score} * {amount} + {max_score} * {balance}",
        f"{2 * max_score} * {amount}",
        4,
    )
    return f"CAST(CASE WHEN {amount} = 0 THEN 0 ELSE {score} END AS decimal(24,4))"
