"""Streaming versions of the jobs that modify the bank's tables.

The tables themselves hold the state. Each micro-batch runs the same code as a batch job against
the latest committed tables, so hot keys are split the same way and streaming and batch runs can
resume from each other.

Requests are evaluated on arrival and re-evaluated if an earlier one arrives late (see ``judging``). Cash events
are buffered until no earlier event can arrive, since the bank rejects any that are more than a day late.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, least, lit

from ledgerloom.jobs import cash, customers, loans, logins
from ledgerloom.jobs.requests import (
    ADD_CUSTOMER,
    DELETE_CUSTOMER,
    OPEN_ACCOUNT,
    PAY_CARD,
    REVIEW_LOAN,
    UPDATE_CARD,
    read_outcome_log,
)
from ledgerloom.operators.intake import ingest_batch
from ledgerloom.operators.joins import union_tables
from ledgerloom.policy import BUSINESS_DATE, CASH_LATENESS_THRESHOLD
from ledgerloom.session import max_group_rows
from ledgerloom.sources.bank import Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    read_backlog,
    checkpoint_path,
    run_stream,
    read_feed,
    with_arrival_time,
)
from ledgerloom.streaming.live import run_request_stream
from ledgerloom.streaming.waiting import (
    buffer_until_watermark,
    compute_next_watermark,
    materialize_expired_rows,
    read_buffered_rows,
)

_CASH = "cash_transactions"
_CASH_SLOT = timedelta(hours=1)


def _now() -> datetime:
    return datetime.now(UTC)


def stream_failed_login_audit(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Audit each failed login once, stamped with the processing time. Returns the audit records."""
    bank = open_bank(spark, source)

    def audit_batch(change: ChangeSet, batch: DataFrame) -> None:
        logins.audit_logins(
            bank, change, ingest_batch(bank, "online_banking_logins", batch), _now()
        )

    run_stream(
        bank,
        "failed_login_audit",
        read_feed(bank, "online_banking_logins", pace),
        audit_batch,
        pace,
    )
    return bank[logins.AUDIT].select(
        "login_id", "table_name", "action_type", "action_description"
    )


def stream_customer_onboarding(
    spark: SparkSession,
    source: Source,
    ssn_key: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add and audit new customers, keeping emails and phones unique across batches. Returns the added customers."""
    bank = open_bank(spark, source)
    run_request_stream(
        bank,
        "customer_onboarding",
        [ADD_CUSTOMER],
        pace,
        ssn_key=bank.key_or_demo(ssn_key),
    )
    added_customers = bank[customers.AUDIT].filter("request_id IS NOT NULL")
    return added_customers.select(
        "request_id", "customer_id", *customers.AUDITED_DETAILS
    )


def stream_card_blocks(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Apply card updates and block any card that an update puts over its limit. Returns the blocks."""
    bank = open_bank(spark, source)
    run_request_stream(bank, "card_blocks", [UPDATE_CARD], pace)
    blocks = bank["blocked_card_audit"].filter(col("request_type") == UPDATE_CARD)
    return blocks.select("request_id", "card_id", "customer_id", "blocked_on", "reason")


def stream_change_guards(
    spark: SparkSession,
    source: Source,
    as_of: date = BUSINESS_DATE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Open accounts and delete customers, validating each request against earlier ones. Returns every outcome."""
    bank = open_bank(spark, source)
    request_types = (OPEN_ACCOUNT, DELETE_CUSTOMER)
    run_request_stream(bank, "change_guards", request_types, pace, as_of)
    return union_tables(
        read_outcome_log(bank, request_type).selectExpr(
            "request_id", f"'{request_type}' AS request_type", "customer_id", "outcome"
        )
        for request_type in request_types
    )


def stream_card_payments(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Post card payments, carrying balances forward across batches. Returns every outcome."""
    bank = open_bank(spark, source)
    run_request_stream(bank, "card_payments", [PAY_CARD], pace)
    return read_outcome_log(bank, PAY_CARD).select(
        "request_id", "outcome", "account_balance", "card_balance"
    )


def stream_loan_reviews(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Score and decide loan applications as review requests arrive. Returns every decision."""
    bank = open_bank(spark, source)
    feed = read_feed(bank, "change_requests", pace)
    run_stream(
        bank,
        "loan_reviews",
        feed,
        lambda change, batch: loans.process_review_requests(
            bank, change, batch, _now()
        ),
        pace,
    )
    return read_outcome_log(bank, REVIEW_LOAN).selectExpr(
        "request_id", "application_id", "la_score", "outcome AS decision"
    )


def stream_vault_holdings(
    spark: SparkSession,
    source: Source,
    patience: timedelta = CASH_LATENESS_THRESHOLD,
    feed_ends: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Post events from both cash channels to the vaults in event-time order.

    ``patience`` is the allowed lateness: events recorded later than that, or missing a timestamp, are rejected as
    ``late``. The rest are buffered in Spark's state store, keyed by hour and id range to avoid skew from busy
    branches, and posted once the feed is ``patience`` past their hour. To keep one bad timestamp from advancing
    the watermark, only on-time events count, and their recorded time is capped at the file's arrival. A run that
    reads all files in one batch posts the backlog in that batch and buffers only the final ``patience`` interval.

    Returns the outcome of every event, including provisional outcomes for buffered events. These are committed
    only if ``feed_ends`` indicates that no more data will arrive.
    """
    bank = open_bank(spark, source)
    is_late = coalesce(col("service_date") < col("recorded_at") - patience, lit(True))
    feed = with_arrival_time(read_feed(bank, _CASH, pace))
    watermark_col = least("recorded_at", "arrived_at")
    id_bucket = expr(f"transaction_id div {max_group_rows(spark)}")
    checkpoint = checkpoint_path(bank, "vault_holdings")
    next_watermark = None
    expired_dfs = []
    if (backlog := read_backlog(bank, _CASH, pace)) is not None:
        next_watermark = compute_next_watermark(
            checkpoint,
            with_arrival_time(backlog).filter(~is_late),
            watermark_col,
            patience,
        )
    if next_watermark is not None:
        expired_dfs.append(
            materialize_expired_rows(
                read_buffered_rows(spark, checkpoint, feed.schema),
                "service_date",
                _CASH_SLOT,
                next_watermark,
            )
        )
    ready_events = buffer_until_watermark(
        feed.filter(~is_late),
        "service_date",
        watermark_col,
        patience,
        _CASH_SLOT,
        id_bucket,
        next_watermark,
    )

    def post_events(change: ChangeSet, batch: DataFrame) -> None:
        events = ingest_batch(bank, _CASH, materialize(batch.drop("arrived_at")))
        rejected_events = cash.get_pending_events(
            bank, events.filter(is_late)
        ).withColumn("outcome", lit("late"))
        evaluated_events = cash.evaluate_pending_events(bank, events.filter(~is_late))
        cash.record_events(
            bank, change, union_tables([evaluated_events, rejected_events]), _now()
        )

    def post_with_expired_events(change: ChangeSet, batch: DataFrame) -> None:
        post_events(change, union_tables([batch, *expired_dfs]))

    run_stream(
        bank,
        "vault_holdings",
        ready_events.unionByName(feed.filter(is_late)),
        post_with_expired_events,
        pace,
    )
    buffered_events = materialize(
        read_buffered_rows(spark, checkpoint, feed.schema).drop("arrived_at")
    )
    if feed_ends:
        with bank.change() as change:
            post_events(change, buffered_events)
    outcomes = union_tables(
        [
            bank[cash.CASH_LOG],
            cash.evaluate_pending_events(
                bank, ingest_batch(bank, _CASH, buffered_events)
            ),
        ]
    )
    return outcomes.select(
        "channel", "transaction_id", "branch_id", "outcome", "holdings_amount"
    )
