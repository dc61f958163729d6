"""Post and reconcile payments from accounts to credit cards."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.money import from_cents, coalesce_zero, to_cents, total
from ledgerloom.functions.text import canonicalize_code
from ledgerloom.jobs.cards import audit_blocks, snapshot_original_cards
from ledgerloom.jobs.requests import (
    PAY_CARD,
    REQUEST_ORDER,
    first_matching_outcome,
    read_outcome_log,
    outcome_log_name,
    get_pending_requests,
    log_rejections,
)
from ledgerloom.operators.card_states import is_live
from ledgerloom.operators.joins import (
    lookup_join,
    prefilter_by_batch_keys,
    union_tables,
)
from ledgerloom.operators.maintenance import select_distinct_keys, with_audit_ids
from ledgerloom.operators.paired_balances import (
    balance_after,
    is_covered,
    paired_balances,
)
from ledgerloom.operators.timeline import Timeline
from ledgerloom.policy import BUSINESS_TIME, MAX_POSTING
from ledgerloom.schema import CARD_STATUSES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

AUDIT = "card_payment_audit"
RECONCILIATIONS = "payment_reconciliations"

_REQUEST = (
    "request_id",
    "requested_at",
    "customer_id",
    "account_id",
    "card_id",
    "amount",
)
_ENTITY = ("side", "entity_id", "customer_id")


class ReconciliationError(RuntimeError):
    """Raised when balance changes do not match the audited payments."""


def with_opening_balances(
    bank: Bank, requests: DataFrame, cards: DataFrame, *card_columns: str
) -> DataFrame:
    """Add the amount and the opening account and card balances in cents, plus any extra ``card_columns``.

    Also adds ``eligible``: the amount is in range, and the customer exists and owns both the account and the card.
    """

    def get_opening_balances(
        df: DataFrame, side: str, balance_column: str, *extra_columns: str
    ) -> DataFrame:
        opening_balance = to_cents(coalesce_zero(balance_column)).alias(
            f"{side}_opening"
        )
        return prefilter_by_batch_keys(
            requests,
            df.select(f"{side}_id", "customer_id", opening_balance, *extra_columns),
            f"{side}_id",
        )

    customers = prefilter_by_batch_keys(
        requests, select_distinct_keys(bank, "customers", "customer_id"), "customer_id"
    )
    accounts = get_opening_balances(
        bank["accounts"], "account", "account_balance"
    ).join(customers, "customer_id", "left_semi")
    cards = get_opening_balances(cards, "card", "outstanding_balance", *card_columns)
    requests = lookup_join(
        lookup_join(requests, accounts, ["account_id", "customer_id"]),
        cards,
        ["card_id", "customer_id"],
    )
    requests = requests.withColumn(
        "cents", when(col("amount").between(0, MAX_POSTING), to_cents(col("amount")))
    )
    return requests.withColumn(
        "eligible", expr("(cents + account_opening + card_opening) IS NOT NULL")
    )


def compute_payment_outcomes(
    running_balances: DataFrame, ineligible: DataFrame
) -> DataFrame:
    """Return each request with its outcome and, if posted, the resulting account and card balances."""

    def get_resulting_balance(side: str, data_type: str) -> Column:
        return when(is_covered(), from_cents(balance_after(side), data_type)).alias(
            f"{side}_balance"
        )

    outcome = first_matching_outcome(
        "posted",
        amount_out_of_range="cents IS NULL",
        not_owner="NOT eligible",
        insufficient_funds="account_before < cents",
        overpayment="card_before < cents",
    )
    return union_tables([running_balances, ineligible]).select(
        *_REQUEST,
        outcome.alias("outcome"),
        get_resulting_balance("account", "decimal(12,2)"),
        get_resulting_balance("card", "decimal(10,2)"),
    )


def evaluate_payments(bank: Bank, requests: DataFrame) -> DataFrame:
    """Evaluate deduplicated requests in request order. Null balances count as 0; rejections do not affect balances."""
    enriched = materialize(with_opening_balances(bank, requests, bank["credit_cards"]))
    no_reset = lit(None).cast("bigint")
    movements = enriched.filter("eligible").withColumns(
        {"account_reset": no_reset, "card_reset": no_reset}
    )
    running_balances = paired_balances(
        Timeline.of(movements, ["customer_id"], REQUEST_ORDER)
    )
    return compute_payment_outcomes(running_balances, enriched.filter("NOT eligible"))


def get_all_outcomes(bank: Bank, feed: DataFrame) -> DataFrame:
    """Return the logged outcomes plus the projected outcomes of the pending requests in ``feed``."""
    outcomes = evaluate_payments(bank, get_pending_requests(bank, feed, PAY_CARD))
    return (
        outcomes.unionByName(bank[outcome_log_name(PAY_CARD)])
        if bank.stores(outcome_log_name(PAY_CARD))
        else outcomes
    )


def get_posted_payments(bank: Bank) -> DataFrame:
    """Return the posted payments plus the pending ones that would be posted if processed now."""
    return get_all_outcomes(bank, bank["payment_requests"]).filter("outcome = 'posted'")


def record_payments(
    bank: Bank, change: ChangeSet, outcomes: DataFrame, now: datetime
) -> DataFrame:
    """Log outcomes and rejections, and audit the posted payments. Returns the posted payments."""
    outcomes = change.record(outcome_log_name(PAY_CARD), outcomes)
    posted = outcomes.filter("outcome = 'posted'")
    amount = col("amount").cast("decimal(6,2)").alias("payment_amount")
    audit_rows = posted.select(
        *_REQUEST[:-1], amount, timestamp_literal(now).alias("posted_at")
    )
    change.append(AUDIT, with_audit_ids(bank, AUDIT, audit_rows, REQUEST_ORDER))
    log_rejections(change, PAY_CARD, outcomes)
    return posted


def post_payments(
    bank: Bank, change: ChangeSet, feed: DataFrame, now: datetime
) -> None:
    """Post the pending requests in ``feed``, and block cards that still exceed their credit limit after a payment."""
    posted = record_payments(
        bank,
        change,
        evaluate_payments(bank, get_pending_requests(bank, feed, PAY_CARD)),
        now,
    )
    total_paid = F.sum("amount").alias("paid")

    def subtract_payments(
        df: DataFrame, balance_column: str, payments: DataFrame
    ) -> DataFrame:
        remaining_balance = (col(balance_column) - coalesce_zero("paid")).cast(
            df.schema[balance_column].dataType
        )
        return df.join(payments, payments.columns[0], "left").withColumn(
            balance_column, remaining_balance
        )

    accounts = subtract_payments(
        bank["accounts"],
        "account_balance",
        posted.groupBy("account_id").agg(total_paid),
    )
    change.update("accounts", accounts, changed=isnotnull("paid"))

    # Payments only reduce a balance, so the credit limit only needs checking after each card's first payment.
    first_payment = F.min(struct(*REQUEST_ORDER, "card_balance")).alias("first")
    cards = (
        subtract_payments(
            bank["credit_cards"],
            "outstanding_balance",
            posted.groupBy("card_id").agg(total_paid, first_payment),
        )
        .withColumn("old_status", canonicalize_code("status", CARD_STATUSES))
        .withColumn(
            "blocked",
            is_live(col("old_status")) & expr("first.card_balance > credit_limit"),
        )
        .withColumn("status", expr("if(blocked, 'Blocked', status)"))
    )
    snapshot_original_cards(bank, change, bank["credit_cards"], posted)
    change.update("credit_cards", cards, changed=isnotnull("paid"))
    audit_blocks(
        change,
        PAY_CARD,
        cards.filter("blocked").select("*", "first.*"),
        "card_balance",
        "credit_limit",
    )


def post_card_payments(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Post card payments in request order, rejecting those that fail the ownership or balance checks.

    Returns each request's outcome, the resulting balances, and whether it triggered a card block.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        post_payments(bank, change, bank["payment_requests"], now)
    card_blocks = (
        bank["blocked_card_audit"]
        .filter(col("request_type") == PAY_CARD)
        .select("request_id", "new_status")
    )
    outcomes = read_outcome_log(bank, PAY_CARD).join(card_blocks, "request_id", "left")
    card_blocked = isnotnull("new_status").alias("card_blocked")
    return outcomes.select(
        "request_id", "outcome", "account_balance", "card_balance", card_blocked
    )


def card_payment_audit(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Post pending card payments, then return the audit table with each payment's customer, account, card and amount.

    ``transaction_id`` is a gapless sequence in posting order.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        post_payments(bank, change, bank["payment_requests"], now)
    legacy_column_names = {
        "customer_id": "cust_id",
        "account_id": "checkings_id",
        "posted_at": "date",
    }
    return bank[AUDIT].withColumnsRenamed(legacy_column_names)


def account_daily_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate card payments per account and day, with the balance before the first payment and after the last.

    Processed requests use their logged outcomes, and pending requests are evaluated as if they were
    posted now. Read-only.
    """
    sort_key = struct(*REQUEST_ORDER)
    return (
        get_posted_payments(open_bank(spark, source))
        .groupBy(
            "account_id", "customer_id", to_date("requested_at").alias("payment_day")
        )
        .agg(
            min_by(expr("account_balance + amount"), sort_key)
            .cast("decimal(12,2)")
            .alias("opening_balance"),
            count("*").alias("payments"),
            total("amount").alias("amount_paid"),
            max_by("account_balance", sort_key).alias("closing_balance"),
        )
    )


def _get_balances(bank: Bank, name: str) -> DataFrame:
    accounts = bank["accounts"].selectExpr(
        "'account'", "account_id", "customer_id", "account_balance"
    )
    cards = bank["credit_cards"].selectExpr(
        "'card'", "card_id", "customer_id", "outstanding_balance"
    )
    return accounts.union(cards).toDF(*_ENTITY, name)


def _get_audited_movements(bank: Bank, sign: int) -> DataFrame:
    """Unpivot each audited payment into an account row and a card row, with count and amount multiplied by ``sign``."""
    return bank[AUDIT].selectExpr(
        "stack(2, 'account', account_id, 'card', card_id) AS (side, entity_id)",
        "customer_id",
        f"{sign} AS payments",
        f"{sign} * payment_amount AS amount_paid",
    )


def reconcile(before: Bank, after: Bank) -> DataFrame:
    """Return a reconciliation row for every account and card with payments between two bank snapshots.

    Raises ``ReconciliationError`` if any balance does not match the audit, including balances with no payments.
    """
    balances = [
        _get_balances(before, "opening_balance"),
        _get_balances(after, "closing_balance"),
    ]
    aggregations = {
        "opening_balance": F.max,
        "payments": F.sum,
        "amount_paid": total,
        "closing_balance": F.max,
    }
    mismatch_condition = "closing_balance <> opening_balance - amount_paid"
    reconciliation = materialize(
        union_tables(
            [
                *balances,
                _get_audited_movements(after, 1),
                _get_audited_movements(before, -1),
            ]
        )
        .groupBy(*_ENTITY)
        .agg(
            *(
                coalesce_zero(aggregate(name)).alias(name)
                for name, aggregate in aggregations.items()
            )
        )
        .filter(f"payments <> 0 OR {mismatch_condition}")
    )
    mismatches = reconciliation.filter(mismatch_condition)
    if example := mismatches.first():
        raise ReconciliationError(
            f"{mismatches.count()} balances differ from the audit, such as {example}"
        )
    return reconciliation


def payment_reconciliation(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Post pending payments, and publish the run only if the written balances reconcile with the written audit.

    Returns the opening balance, amount paid and closing balance of every affected account and card.
    These rows are stored with their ``run`` number. If nothing is posted, the previous run's rows are returned.
    """
    bank = open_bank(spark, source)
    # Use a unique draft name so that a run that failed reconciliation is never resumed.
    with bank.draft(f"payments-{uuid.uuid4().hex}") as draft:
        with draft.change() as change:
            post_payments(draft, change, draft["payment_requests"], now)
        with draft.change() as change:
            reconciliation = reconcile(bank, draft)
            last_run = bank.warehouse.notes.get("payment_runs", 0)
            change.append(
                RECONCILIATIONS, reconciliation.withColumn("run", lit(last_run + 1))
            )
            change.note(
                payment_runs=last_run if reconciliation.isEmpty() else last_run + 1
            )
    return (
        bank[RECONCILIATIONS]
        .filter(col("run") == bank.warehouse.notes["payment_runs"])
        .drop("run")
    )
