"""Register the bank's tables, views and metrics in the session catalog for analysts who work in SQL."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions import formulas
from ledgerloom.functions.money import TOTAL_TYPE
from ledgerloom.jobs.loans import loan_status_view
from ledgerloom.policy import BUSINESS_DATE
from ledgerloom.reports import metrics, views
from ledgerloom.sources.bank import Source, open_bank

VIEWS = {
    "customer_account_overview": views.customer_account_overview,
    "loan_status": loan_status_view,
    "branch_performance": views.branch_performance,
    "transaction_summary": views.transaction_summary,
    # Each metric is both a scalar function for one customer, deposit or card, and a view over all of them.
    "debt_to_liquidity": metrics.debt_to_liquidity,
    "deposit_annual_return": metrics.deposit_annual_return,
    "account_suggestion": metrics.account_suggestion,
    "card_utilization": metrics.card_utilization,
    "active_deposit_total": metrics.active_deposit_total,
}

ACCOUNT_HOLDER_BRIEFING = """
SELECT
    cust_id,
    number_of_beneficiaries,
    active_deposit_total(cust_id) AS total_fd_balance,
    account_suggestion(cust_id) AS suggested_account
FROM customer_account_overview
"""


def _sql_function_definitions(as_of: date) -> dict[str, str]:
    """Map SQL UDF signatures to bodies. Spark inlines them and rewrites lookups by ID as one join for all rows."""
    suggestion_sql = formulas.suggested_product("max(cust_birth_date)", as_of)
    return {
        f"debt_to_liquidity(debt {TOTAL_TYPE}, liquidity {TOTAL_TYPE}) RETURNS double": formulas.debt_ratio(
            "debt", "liquidity"
        ),
        "card_utilization(balance decimal(10,2), credit_limit decimal(10,2)) RETURNS decimal(5,2)": (
            formulas.utilization("balance", "credit_limit")
        ),
        "deposit_annual_return(deposit bigint) RETURNS double": (
            "SELECT max(apr_return) FROM deposit_annual_return WHERE fixeddeposits_id = deposit"
        ),
        "account_suggestion(customer bigint) RETURNS string": (
            f"SELECT {suggestion_sql} FROM customers WHERE cust_id = customer"
        ),
        f"active_deposit_total(customer bigint) RETURNS {TOTAL_TYPE}": (
            "SELECT coalesce(max(total_fd_balance), 0) FROM active_deposit_total WHERE cust_id = customer"
        ),
    }


def register_sql(
    spark: SparkSession,
    source: Source,
    query: str = ACCOUNT_HOLDER_BRIEFING,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Register all tables, the views and the five metrics in the session, then run ``query``.

    The temporary views reflect the current snapshot of the tables. Register again to see later commits.
    """
    bank = open_bank(spark, source)
    for name in bank.table_names():
        bank[name].createOrReplaceTempView(name)
    for name, build_view in (
        VIEWS | {"account_suggestion": partial(metrics.account_suggestion, as_of=as_of)}
    ).items():
        build_view(spark, bank).createOrReplaceTempView(name)
    for signature, body in _sql_function_definitions(as_of).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return spark.sql(query)
