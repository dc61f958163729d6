"""Open accounts and delete customers.

The two operations constrain each other: a deleted customer cannot open an account, and a new account
blocks its owner's deletion. Even so, no sequential processing is needed. If a customer's first deletion
request is rejected, so are all later ones, because blocking records are never removed. Comparing each
customer's earliest deletion request with their earliest blocking record therefore determines who is
deleted and when, and every outcome follows from that.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from ledgerloom.functions.payloads import parse_inserts
from ledgerloom.jobs.requests import (
    DELETE_CUSTOMER,
    OPEN_ACCOUNT,
    REQUEST_ORDER,
    first_matching_outcome,
    with_request_order,
    log_outcomes,
    read_outcome_log,
    columns_for_outcome,
    get_pending_requests,
)
from ledgerloom.operators.intake import current_feed
from ledgerloom.operators.joins import (
    flag_matches,
    lookup_join,
    prefilter_by_batch_keys,
    union_tables,
)
from ledgerloom.operators.maintenance import (
    assign_ids,
    delete_rows,
    delete_restricted_keys,
    id_high_water_mark,
    select_distinct_keys,
)
from ledgerloom.policy import BUSINESS_DATE, EVERYDAY_ACCOUNT_TYPES, Limits
from ledgerloom.reports.holdings import unmatured_deposits
from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.deliveries import refresh_derived_table
from ledgerloom.sources.scratch import materialize

ACCOUNTS = TABLES["accounts"]
LOGINS = "online_banking_logins"


def below_minimum(limits: Limits) -> str:
    """Return the SQL predicate for a new account that is below the minimum opening balance."""
    account_types = tuple(
        account_type.lower() for account_type in EVERYDAY_ACCOUNT_TYPES
    )
    return f"lower(trim(account_type)) IN {account_types} AND account_balance < {limits.minimum_opening_balance}"


def validate_openings(requests: DataFrame, limits: Limits) -> DataFrame:
    """Parse account opening requests and add a provisional ``outcome`` that assumes the customer exists."""
    outcome = first_matching_outcome(
        "opened", invalid="NOT valid", below_minimum=below_minimum(limits)
    )
    return parse_inserts(with_request_order(requests), ACCOUNTS.fields[2:]).withColumn(
        "outcome", outcome
    )


def evaluate_openings(
    bank: Bank,
    validated: DataFrame,
    last_id: int,
    deleted_customers: DataFrame | None = None,
) -> DataFrame:
    """Reject openings for unknown or deleted customers, and assign ids after ``last_id`` to the accepted ones."""
    customers = prefilter_by_batch_keys(
        validated, select_distinct_keys(bank, "customers", "customer_id"), "customer_id"
    )
    with_owner_flag = flag_matches(validated, customers, "has_owner")
    if deleted_customers is not None:
        owner_exists = expr("has_owner AND (until IS NULL OR turn < until)")
        with_owner_flag = lookup_join(
            with_owner_flag, deleted_customers, "customer_id"
        ).withColumn("has_owner", owner_exists)
    outcome = expr(
        "if(outcome = 'opened' AND NOT has_owner, 'unknown_customer', outcome)"
    )
    outcomes = with_owner_flag.withColumn("outcome", outcome)
    return assign_ids(
        outcomes, "account_id", col("outcome") == "opened", REQUEST_ORDER, last_id
    )


def _below_minimum_audit_columns(bank: Bank) -> list[Column]:
    message = f"'{bank.limits.below_minimum_message}'"
    return columns_for_outcome(
        "below_minimum",
        amount_recorded="bigint(round(account_balance))",
        message=message,
    )


def audit_below_minimum_openings(
    bank: Bank, change: ChangeSet, outcomes: DataFrame
) -> None:
    """Audit the openings rejected for being below the minimum balance. ``request_id`` may be null."""
    attempts = outcomes.filter("outcome = 'below_minimum'").select(
        "request_id", "customer_id", *_below_minimum_audit_columns(bank)
    )
    change.append(
        "minimum_balance_audit",
        attempts.withColumnRenamed("message", "action_description"),
    )


def record_openings(bank: Bank, change: ChangeSet, outcomes: DataFrame) -> None:
    detail_columns = ("customer_id", "account_id", "amount_recorded", "message")
    log_outcomes(
        change,
        OPEN_ACCOUNT,
        outcomes.select("*", *_below_minimum_audit_columns(bank)),
        *detail_columns,
    )
    change.append(
        "accounts", outcomes.filter("outcome = 'opened'").select(*ACCOUNTS.columns)
    )
    audit_below_minimum_openings(bank, change, outcomes)


def evaluate_deletions(
    bank: Bank,
    requests: DataFrame,
    as_of: date,
    new_references: DataFrame | None = None,
) -> DataFrame:
    """Add ``outcome`` to each deletion request.

    ``new_references`` has the ``customer_id`` and ``turn`` of each request in the same run that would
    create a record blocking the customer's deletion.
    """
    requests = with_request_order(requests)
    flag_dfs = [
        select_distinct_keys(bank, "customers", "customer_id").selectExpr(
            "customer_id", "true AS is_known"
        ),
        bank["loan_applications"].selectExpr("customer_id", "true AS is_obliged"),
        unmatured_deposits(bank, as_of).selectExpr("customer_id", "true AS is_obliged"),
        delete_restricted_keys(bank, "customers").selectExpr(
            "key AS customer_id", "true AS is_held"
        ),
    ]
    flag_aggs = (
        bool_or(flag).alias(flag) for flag in ("is_known", "is_obliged", "is_held")
    )
    customer_flags = (
        prefilter_by_batch_keys(requests, union_tables(flag_dfs), "customer_id")
        .groupBy("customer_id")
        .agg(*flag_aggs)
    )
    request_order_dfs = [
        requests.selectExpr("customer_id", "turn AS request"),
        (requests.limit(0) if new_references is None else new_references).selectExpr(
            "customer_id", "turn AS hold"
        ),
    ]
    earliest_aggs = F.min("request").alias("first_request"), F.min("hold").alias(
        "first_hold"
    )
    customer_state = (
        union_tables(request_order_dfs)
        .groupBy("customer_id")
        .agg(*earliest_aggs)
        .join(customer_flags, "customer_id", "left")
    )
    outcome = first_matching_outcome(
        "deleted",
        has_obligations="is_known AND is_obliged",
        still_referenced="is_known AND (is_held OR first_hold < first_request)",
        unknown_customer="is_known IS NULL OR first_request < turn",
    )
    return lookup_join(requests, customer_state, "customer_id").select(
        *requests.columns, outcome.alias("outcome")
    )


def get_deleted_customers(deletions: DataFrame) -> DataFrame:
    return deletions.filter("outcome = 'deleted'").selectExpr(
        "customer_id", "turn AS until"
    )


def record_deletions(
    bank: Bank, change: ChangeSet, outcomes: DataFrame, cards: DataFrame
) -> None:
    """Delete the customers, cascade to their ``cards``, and log the number of cards deleted for each."""
    deleted_ids = get_deleted_customers(outcomes).select("customer_id")
    cards_to_delete = materialize(
        lookup_join(
            cards.select("customer_id", "card_id"),
            deleted_ids,
            "customer_id",
            "left_semi",
        )
    )
    with_card_counts = lookup_join(
        outcomes, cards_to_delete.groupBy("customer_id").count(), "customer_id"
    )
    cards_deleted = expr(
        "if(outcome = 'deleted', coalesce(count, 0), 0) AS cards_deleted"
    )
    log_outcomes(
        change, DELETE_CUSTOMER, with_card_counts, "customer_id", cards_deleted
    )
    delete_rows(bank, change, "customers", deleted_ids, credit_cards=cards_to_delete)


def online_customers(bank: Bank) -> DataFrame:
    """Return the ids of customers who have logged in. Updated incrementally, so a micro-batch reads only new logins."""
    current_feed(bank, LOGINS)
    return refresh_derived_table(
        bank, "online_customers", LOGINS, lambda logins: logins.select("customer_id")
    )


def open_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Open the requested accounts. A Checking or Savings account below the minimum balance is rejected and audited.

    Returns each request's outcome, with the new id or the audited amount and message.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        openings = validate_openings(
            get_pending_requests(bank, bank["change_requests"], OPEN_ACCOUNT),
            bank.limits,
        )
        record_openings(
            bank,
            change,
            evaluate_openings(bank, openings, id_high_water_mark(bank, "accounts")),
        )
    return read_outcome_log(bank, OPEN_ACCOUNT).drop("customer_id")


def delete_customers(
    spark: SparkSession, source: Source, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Delete the requested customers and their cards.

    A request is rejected if the customer has a loan application or a deposit maturing after ``as_of``,
    or is referenced by any other record. Returns each outcome with the number of cards deleted.
    """
    bank = open_bank(spark, source)
    current_feed(bank, LOGINS)
    with bank.change() as change:
        requests = get_pending_requests(bank, bank["change_requests"], DELETE_CUSTOMER)
        record_deletions(
            bank,
            change,
            materialize(evaluate_deletions(bank, requests, as_of)),
            bank["credit_cards"],
        )
    return read_outcome_log(bank, DELETE_CUSTOMER).select(
        "request_id", "customer_id", "outcome", "cards_deleted"
    )
