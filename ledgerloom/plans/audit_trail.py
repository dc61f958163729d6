"""Audit trail and rejection summary across all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerloom.jobs.cards import get_update_block_audit_rows
from ledgerloom.jobs.cash import evaluate_pending_events
from ledgerloom.jobs.guards import validate_openings
from ledgerloom.jobs.loans import join_applications
from ledgerloom.jobs.payments import evaluate_payments, get_posted_payments
from ledgerloom.jobs.requests import (
    OPEN_ACCOUNT,
    PAY_CARD,
    REVIEW_LOAN,
    get_pending_requests,
    get_rejections,
    get_distinct_requests,
)
from ledgerloom.operators.joins import union_tables
from ledgerloom.operators.timeline import Timeline
from ledgerloom.sources.bank import Source, open_bank
from ledgerloom.sources.events import failed_logins
from ledgerloom.sources.scratch import materialize


def customer_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's audit events, numbered chronologically.

    Covers rejected account openings, card blocks, card payments, loan reviews and failed logins.
    Processed payments and card updates use their recorded outcomes. All other events are what each
    job would audit if it ran alone on the current tables. No tables are modified.
    """
    bank = open_bank(spark, source)
    requests_df = bank["change_requests"]
    openings_df = validate_openings(
        get_distinct_requests(requests_df, OPEN_ACCOUNT), bank.limits
    )
    failed_logins_df = failed_logins(bank, "customer_id", "login_timestamp")
    events_by_kind = {
        "account_refused": openings_df.filter("outcome = 'below_minimum'"),
        "card_blocked": get_update_block_audit_rows(
            bank, requests_df
        ).withColumnRenamed("blocked_on", "requested_at"),
        "card_payment": get_posted_payments(bank),
        "loan_review": join_applications(
            bank, get_distinct_requests(requests_df, REVIEW_LOAN)
        ),
        "login_failed": failed_logins_df.selectExpr(
            "customer_id",
            "login_id AS request_id",
            "to_timestamp_ltz(login_timestamp) AS requested_at",
        ),
    }
    event_dfs = (
        df.selectExpr(
            "customer_id AS cust_id",
            f"'{kind}' AS kind",
            "request_id AS source_id",
            "requested_at AS occurred_at",
        )
        for kind, df in events_by_kind.items()
    )
    events_df = materialize(
        union_tables(event_dfs).join(bank["customers"].select("cust_id"), "cust_id")
    )
    timeline = Timeline.of(
        events_df, ["cust_id"], ["occurred_at", "kind", "source_id"]
    ).running(sums={"seq": lit(1)})
    return timeline.rows.select("cust_id", "seq", "kind", "source_id", "occurred_at")


def refusal_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected requests and cash events by day, kind and reason, to show where they fail.

    ``kind`` is the request type or the event channel. ``is_recorded`` is true for rejections already
    recorded by any job, and false for pending payments and events that a close would reject now.
    No tables are modified.
    """
    bank = open_bank(spark, source)
    payments_df = evaluate_payments(
        bank, get_pending_requests(bank, bank["payment_requests"], PAY_CARD)
    )
    request_exprs = ("date(requested_at) AS day", "request_type AS kind")
    event_exprs = ("date(recorded_at) AS day", "channel AS kind")
    rejection_sources = (
        (bank.get("rejected_requests"), request_exprs, True),
        (bank.get("rejected_cash_events"), event_exprs, True),
        (
            get_rejections(payments_df).withColumn("request_type", lit(PAY_CARD)),
            request_exprs,
            False,
        ),
        (
            get_rejections(evaluate_pending_events(bank, bank["cash_transactions"])),
            event_exprs,
            False,
        ),
    )
    rejections_df = union_tables(
        df.selectExpr(*exprs, "reason", f"{is_recorded} AS is_recorded")
        for df, exprs, is_recorded in rejection_sources
        if df is not None
    )
    return rejections_df.groupBy(*rejections_df.columns).agg(
        count("*").alias("refusals")
    )
