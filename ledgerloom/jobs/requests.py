"""Shared helpers for jobs that process requests.

Each request type has an outcome log, ``<type>_outcomes``, which is committed atomically with
the tables that the requests changed. Requests already in the log are skipped, so processing is
idempotent no matter how often or how late a request is redelivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from ledgerloom.functions.text import map_codes
from ledgerloom.policy import REJECTION_MESSAGES
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet

ADD_CUSTOMER = "add_customer"
DELETE_CUSTOMER = "delete_customer"
OPEN_ACCOUNT = "open_account"
UPDATE_ACCOUNT = "update_account"
ISSUE_CARD = "issue_card"
UPDATE_CARD = "update_card"
REVIEW_LOAN = "review_loan"
PAY_CARD = "pay_card"

REQUEST_ORDER = ("requested_at", "request_id")

# Feed columns used by each request type.
ARGUMENTS = {
    ADD_CUSTOMER: ("new_values",),
    DELETE_CUSTOMER: ("customer_id",),
    OPEN_ACCOUNT: ("customer_id", "new_values"),
    UPDATE_ACCOUNT: ("account_id", "new_values"),
    ISSUE_CARD: ("customer_id", "card_id", "new_values"),
    UPDATE_CARD: ("card_id", "new_values"),
    REVIEW_LOAN: ("application_id",),
    PAY_CARD: ("customer_id", "account_id", "card_id", "amount"),
}


def outcome_log_name(request_type: str) -> str:
    return f"{request_type}_outcomes"


def _select_requests(feed: DataFrame, request_type: str) -> DataFrame:
    if request_type != PAY_CARD:
        feed = feed.filter(col("request_type") == request_type)
    return feed.select("request_id", "requested_at", *ARGUMENTS[request_type])


def get_distinct_requests(feed: DataFrame, request_type: str) -> DataFrame:
    """Return the deduplicated requests of the given type."""
    return _select_requests(feed, request_type).distinct()


def get_pending_requests(bank: Bank, feed: DataFrame, request_type: str) -> DataFrame:
    """Return the deduplicated requests of the given type that have not been processed yet."""
    requests = _select_requests(feed, request_type)
    return bank.unseen(
        requests,
        outcome_log_name(request_type),
        ["request_id"],
        clustered_by="request_id",
    ).distinct()


def with_request_order(requests: DataFrame) -> DataFrame:
    """Add ``turn``, a struct sort key for the request order, unless the column already exists."""
    return (
        requests
        if "turn" in requests.columns
        else requests.withColumn("turn", struct(*REQUEST_ORDER))
    )


def first_matching_outcome(default_outcome: str, **conditions: str) -> Column:
    """Return the name of the first true SQL condition, in argument order, or ``default_outcome`` if none match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in conditions.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{default_outcome}' END")


def get_rejections(outcomes: DataFrame) -> DataFrame:
    """Return the rejected requests with their ``reason`` and ``message``, using the reason's default message if unset."""
    rejections = outcomes.filter(
        col("outcome").isin(list(REJECTION_MESSAGES))
    ).withColumnRenamed("outcome", "reason")
    default_message = map_codes(col("reason"), REJECTION_MESSAGES)
    return rejections.withColumn(
        "message",
        (
            coalesce("message", default_message)
            if "message" in outcomes.columns
            else default_message
        ),
    )


def log_rejections(change: ChangeSet, request_type: str, outcomes: DataFrame) -> None:
    """Append rejections to ``rejected_requests``, keeping ids but not payloads, which may contain an SSN or card number."""
    id_columns = (
        name if name in ARGUMENTS[request_type] else f"bigint(NULL) AS {name}"
        for name in ("customer_id", "account_id", "card_id", "application_id")
    )
    rejections = get_rejections(outcomes).selectExpr(
        f"'{request_type}' AS request_type",
        *REQUEST_ORDER,
        *id_columns,
        "reason",
        "message",
    )
    change.append("rejected_requests", rejections)


def log_outcomes(
    change: ChangeSet,
    request_type: str,
    outcomes: DataFrame,
    *extra_columns: str | Column,
) -> None:
    """Log all ``outcomes`` with any ``extra_columns``, then log the rejections. ``outcomes`` should be materialized."""
    change.append(
        outcome_log_name(request_type),
        outcomes.select("request_id", "requested_at", "outcome", *extra_columns),
    )
    log_rejections(change, request_type, outcomes)


def columns_for_outcome(outcome: str, **expressions: str) -> list[Column]:
    """Build named columns that evaluate their SQL expression for the given ``outcome`` and are null otherwise."""
    return [
        expr(f"if(outcome = '{outcome}', {expression}, NULL) AS {name}")
        for name, expression in expressions.items()
    ]


def read_outcome_log(bank: Bank, request_type: str) -> DataFrame:
    """Return the outcomes of all processed requests of the given type."""
    return bank[outcome_log_name(request_type)].drop("requested_at")
