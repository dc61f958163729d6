"""The bank's reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerloom.functions.money import total, zero_fill_columns
from ledgerloom.operators.joins import lookup_join
from ledgerloom.reports import holdings
from ledgerloom.schema import COUNTER
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.events import cash_events


def customer_account_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account holder's balance and beneficiary count.

    ``total_balance`` is overstated: it counts each account once per beneficiary.
    ``corrected_balance`` counts each account once.
    """
    bank = open_bank(spark, source)
    beneficiary_counts = (
        bank["account_beneficiaries"]
        .groupBy("account_id")
        .agg(count("*").alias("payees"))
    )
    totals = holdings.aggregate_by_customer(
        bank["accounts"].join(beneficiary_counts, "account_id", "left"),
        total_balance=total(expr("account_balance * coalesce(payees, 1)")),
        corrected_balance=total("account_balance"),
        number_of_beneficiaries=expr("sum(coalesce(payees, 0))"),
    )
    return holdings.customer_names(bank, "customer_name").join(totals, "cust_id")


def applications_with_reviews(bank: Bank, reviews: DataFrame) -> DataFrame:
    """Join each application to its ``reviews``, with null review columns if it has none.

    ``review_id`` is the ID of the review request, or null for a bulk review of all applications.
    """
    applications = bank["loan_applications"].selectExpr(
        "application_id", "customer_id AS cust_id", "amount_requested AS loanamount"
    )
    reviews = reviews.selectExpr(
        "application_id",
        "request_id AS review_id",
        "decision AS loanstatus",
        "la_score AS score",
    )
    # Use an inner join plus an anti join: Spark cannot split skewed review partitions in an outer join.
    reviewed = lookup_join(reviews, applications, "application_id", "inner")
    unreviewed = applications.join(
        reviews.select("application_id").distinct(), "application_id", "left_anti"
    )
    all_applications = reviewed.unionByName(unreviewed, allowMissingColumns=True)
    return lookup_join(
        all_applications,
        holdings.customer_names(bank, "customer_name"),
        "cust_id",
        "inner",
    ).select(
        "application_id",
        "review_id",
        "cust_id",
        "customer_name",
        "loanamount",
        "loanstatus",
        "score",
    )


def branch_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the account count and total balance per branch, grouping accounts by their owner's home branch."""
    bank = open_bank(spark, source)
    totals = (
        holdings.home_branches(bank)
        .join(holdings.account_totals(bank), "cust_id")
        .groupBy("branch_id")
        .agg(
            F.sum("accounts").alias("total_accounts"),
            total("account_total").alias("total_balance"),
        )
    )
    branches = bank["branches"].join(totals, "branch_id", "left")
    return branches.select(
        "branch_id",
        "branch_name",
        *zero_fill_columns("total_accounts"),
        "total_balance",
    )


def transaction_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum counter transactions by service type. Unknown types are grouped under null."""
    return (
        cash_events(open_bank(spark, source), "amount")
        .filter(col("channel") == COUNTER)
        .groupBy(col("service_type").alias("transaction_type"))
        .agg(
            count("*").alias("transaction_count"), total("amount").alias("total_amount")
        )
    )
