"""Management summaries of customers, branches, cards, deposits and service tickets."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
    rank,
    row_number,
    size,
    struct,
    trunc,
    when,
)

from ledgerloom.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    total,
    zero_fill_columns,
)
from ledgerloom.functions.text import normalize_category, code, is_code
from ledgerloom.operators.joins import lookup_join
from ledgerloom.policy import (
    BUSINESS_DATE,
    HIGH_CARD_DEBT,
    OPEN_TICKET_STATUSES,
    RATING_RANGE,
)
from ledgerloom.reports import holdings
from ledgerloom.reports.standard import high_balance_card_totals
from ledgerloom.schema import CARD_TYPES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.events import cash_movements, failed_logins


def _array_total(amounts: Column | str) -> Column:
    zero = lit(0).cast(TOTAL_TYPE)
    return coalesce(
        aggregate(array_compact(amounts), zero, lambda acc, amount: acc + amount), zero
    )


def customer_financial_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Build one wide row per customer with balances, card debt, loan requests, open tickets and login activity."""
    bank = open_bank(spark, source)
    logins = bank["online_banking_logins"]
    joined = holdings.left_join_all(
        bank["customers"],
        "cust_id",
        holdings.account_totals(bank),
        holdings.active_deposit_totals(bank),
        holdings.card_totals(bank),
        holdings.aggregate_by_customer(
            bank["loan_applications"], loans_requested=total("amount_requested")
        ),
        holdings.open_ticket_totals(bank),
        holdings.aggregate_by_customer(
            failed_logins(bank, "customer_id"), failed_logins=count("*")
        ),
        holdings.aggregate_by_customer(
            logins.filter(is_code("login_status", "Success")),
            last_login=F.max("login_timestamp"),
        ),
    )
    return joined.select(
        "cust_id",
        *zero_fill_columns("account_total", "deposit_total", "card_debt"),
        (
            coalesce_zero("account_total")
            + coalesce_zero("deposit_total")
            - coalesce_zero("card_debt")
        ).alias("net_position"),
        *zero_fill_columns("loans_requested", "open_tickets", "failed_logins"),
        "last_login",
    )


def branch_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize headcount, payroll, customers, balances and cash flow for each branch, ranked by balance."""
    bank = open_bank(spark, source)
    employee_totals = (
        bank["employees"]
        .groupBy("branch_id")
        .agg(count("*").alias("employee_count"), total("salary").alias("payroll"))
    )
    customer_totals = (
        holdings.home_branches(bank)
        .join(holdings.account_totals(bank), "cust_id", "left")
        .groupBy("branch_id")
        .agg(
            count("*").alias("customer_count"),
            total("account_total").alias("total_balance"),
        )
    )
    cash_totals = (
        cash_movements(bank, "branch_id", "amount")
        .groupBy("branch_id")
        .agg(
            total(expr("if(service_type = 'Deposit', amount, NULL)")).alias("cash_in"),
            total(expr("if(service_type = 'Withdrawal', amount, NULL)")).alias(
                "cash_out"
            ),
        )
    )
    measures = zero_fill_columns(
        "employee_count",
        "payroll",
        "customer_count",
        "total_balance",
        "cash_in",
        "cash_out",
    )
    # The unpartitioned window is safe because there is only one row per branch.
    return (
        holdings.left_join_all(
            bank["branches"], "branch_id", employee_totals, customer_totals, cash_totals
        )
        .select("branch_id", *measures)
        .withColumn("balance_rank", rank().over(Window.orderBy(desc("total_balance"))))
    )


def card_exposure_by_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up card debt and credit limits by home branch and card type, with branch subtotals and a grand total."""
    bank = open_bank(spark, source)
    card_type = coalesce(code("card_type", CARD_TYPES), lit("Other"))
    cards = bank["credit_cards"].dropna(subset=["outstanding_balance", "credit_limit"])
    exposure_by_type = (
        cards.join(holdings.home_branches(bank), col("customer_id") == col("cust_id"))
        .groupBy("branch_id", card_type.alias("card_type"))
        .agg(
            count("*").alias("cards"),
            expr("count_if(outstanding_balance > credit_limit)").alias("over_limit"),
            total("outstanding_balance").alias("total_debt"),
            total("credit_limit").alias("total_limit"),
        )
    )
    measures = ["cards", "over_limit", "total_debt", "total_limit"]
    return (
        holdings.filter_known_branches(bank, exposure_by_type)
        .rollup("branch_id", "card_type")
        .agg(
            grouping_id().alias("level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .selectExpr(
            "CASE level WHEN 0 THEN 'type' WHEN 1 THEN 'branch' ELSE 'bank' END AS grain",
            "branch_id",
            "card_type",
            *measures,
            "coalesce(try_divide(100 * double(total_debt), double(total_limit)), 0) AS utilization",
        )
    )


def top_debtors_by_branch(
    spark: SparkSession,
    source: Source,
    top: int = 10,
    threshold: Decimal = HIGH_CARD_DEBT,
) -> DataFrame:
    """Return the ``top`` customers per branch by card debt, counting only cards with a balance above ``threshold``."""
    bank = open_bank(spark, source)
    debtors = holdings.home_branches(bank).join(
        high_balance_card_totals(bank["credit_cards"], threshold), "cust_id"
    )
    debt_window = Window.partitionBy("branch_id").orderBy(desc("total_debt"), "cust_id")
    # Spark applies the rank filter in each task before the shuffle, so a large branch shuffles only its top rows.
    top_debtors = debtors.withColumn(
        "debt_rank", row_number().over(debt_window)
    ).filter(col("debt_rank") <= top)
    return top_debtors.join(bank["branches"], "branch_id").select(
        "branch_id", "debt_rank", "cust_id", "total_debt"
    )


def deposit_maturity_ladder(
    spark: SparkSession, source: Source, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Sum the principal and annual interest of active deposits maturing after ``as_of``, by maturity month."""
    interest = F.round(F.sum(expr("amount * coalesce(interest_rate, 0) * 0.01")), 2)
    monthly_totals = (
        holdings.unmatured_deposits(open_bank(spark, source), as_of)
        .filter("amount IS NOT NULL")
        .groupBy(trunc("maturity_date", "month").alias("maturity_month"))
        .agg(
            count("*").alias("deposits"),
            total("amount").alias("principal"),
            interest.cast(TOTAL_TYPE).alias("annual_interest"),
        )
    )
    # The unpartitioned window is safe because there is only one row per month.
    return monthly_totals.withColumn(
        "cumulative_principal",
        F.sum("principal").over(Window.orderBy("maturity_month")),
    )


def _is_due(entry: Column, as_of: date) -> Column:
    return is_code(entry["status"], "Scheduled") & (entry["scheduled_date"] <= as_of)


def _sum_nested_interest(bank: Bank, as_of: date) -> DataFrame:
    """Add due and paid interest totals to each deposit from its nested schedule, which requires no shuffle."""
    due_entries = F.filter("interest_schedule", lambda entry: _is_due(entry, as_of))
    paid_entries = F.filter(
        "interest_schedule", lambda entry: is_code(entry["status"], "Paid")
    )
    deposits = bank.extract("fixed_deposits").withColumns(
        {"due": due_entries, "paid": paid_entries}
    )
    return deposits.withColumns(
        {
            "payments_due": size("due").cast("bigint"),
            "oldest_due": array_min("due.scheduled_date"),
            "interest_due": _array_total("due.interest_amount"),
            "interest_paid": _array_total("paid.interest_amount"),
        }
    )


def _sum_flat_interest(bank: Bank, as_of: date) -> DataFrame:
    """Add interest totals from the flat schedule table, aggregating before the join as schedules are unbounded."""
    is_due = _is_due(struct("status", "scheduled_date"), as_of)
    schedules = bank["interest_schedule"].groupBy("fixeddeposits_id")
    interest_totals = schedules.agg(
        count_if(is_due).alias("payments_due"),
        F.min(when(is_due, col("scheduled_date"))).alias("oldest_due"),
        coalesce_zero(total(when(is_due, col("interest_amount")))).alias(
            "interest_due"
        ),
        coalesce_zero(
            total(when(is_code("status", "Paid"), col("interest_amount")))
        ).alias("interest_paid"),
    )
    return bank["fixed_deposits"].join(interest_totals, "fixeddeposits_id")


def deposit_interest_due(
    spark: SparkSession, source: Source, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return active deposits with unpaid interest scheduled on or before ``as_of``."""
    bank = open_bank(spark, source)
    sum_interest = (
        _sum_nested_interest
        if bank.is_nested("interest_schedule")
        else _sum_flat_interest
    )
    return (
        sum_interest(bank, as_of)
        .filter(is_code("status", "Active") & (col("payments_due") > 0))
        .select(
            "fixeddeposits_id",
            "customer_id",
            "payments_due",
            "oldest_due",
            "interest_due",
            "interest_paid",
        )
    )


def ticket_feedback_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize ticket backlog and mean rating by the customer's home branch and issue category."""
    bank = open_bank(spark, source)
    rating = col("feedback.rating")
    tickets = bank.with_nested("feedback").select(
        "account_id",
        normalize_category("issue_category").alias("category"),
        is_code("status", *OPEN_TICKET_STATUSES).alias("is_open"),
        when(rating.between(*RATING_RANGE), rating).alias("rating"),
    )
    account_owners = bank["accounts"].selectExpr("account_id", "customer_id AS cust_id")
    return (
        lookup_join(
            tickets,
            account_owners.join(holdings.home_branches(bank), "cust_id"),
            "account_id",
        )
        .groupBy("branch_id", "category")
        .agg(
            count("*").alias("tickets"),
            count_if("is_open").alias("open_tickets"),
            count("rating").alias("ratings"),
            avg("rating").alias("mean_rating"),
        )
    )
