"""Post ATM and counter events to the branch vaults."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.money import (
    TOTAL_TYPE,
    from_cents,
    coalesce_zero,
    to_cents,
    total,
)
from ledgerloom.jobs.requests import first_matching_outcome, get_rejections
from ledgerloom.operators.floored_balance import floored_balances
from ledgerloom.operators.intake import current_feed
from ledgerloom.operators.joins import lookup_join, union_tables
from ledgerloom.operators.maintenance import id_high_water_mark
from ledgerloom.operators.timeline import Timeline
from ledgerloom.policy import BUSINESS_TIME, CASH_MOVEMENTS, MAX_POSTING
from ledgerloom.schema import ATM, COUNTER
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.events import EVENT_KEY, cash_movements, select_event_columns
from ledgerloom.sources.scratch import materialize

AUDIT = "branch_transaction_audit"
CASH_LOG = "cash_outcomes"
EVENT_ORDER = ("service_date", "channel", "transaction_id")
EVENT_DETAILS = ("branch_id", "service_date", "amount", "recorded_at")

_MOVES_CASH = f"coalesce(service_type IN {CASH_MOVEMENTS}, false)"
_SIGNED_AMOUNT = "if(service_type = 'Deposit', amount, -amount)"


def get_eligible_vaults(bank: Bank) -> DataFrame:
    """Return vaults eligible for posting: each is its branch's only vault and has non-null holdings."""
    vaults = bank["vaults"].withColumn(
        "vaults", count("*").over(Window.partitionBy("branch_id"))
    )
    return vaults.filter("vaults = 1 AND holdings_amount IS NOT NULL").drop("vaults")


def _net_postings(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.filter("outcome = 'posted'")
        .groupBy("branch_id")
        .agg(F.sum(expr(_SIGNED_AMOUNT)).alias("moved"))
    )


def _get_opening_vaults(bank: Bank) -> DataFrame:
    """Return the eligible vaults with their holdings before any event was posted."""
    vaults = get_eligible_vaults(bank)
    if not bank.stores(CASH_LOG):
        return vaults
    opening_balance = col("holdings_amount") - coalesce_zero("moved")
    return vaults.join(_net_postings(bank[CASH_LOG]), "branch_id", "left").withColumn(
        "holdings_amount", opening_balance
    )


def _filter_unprocessed_events(bank: Bank, events: DataFrame) -> DataFrame:
    return bank.unseen(events, CASH_LOG, EVENT_KEY, clustered_by="transaction_id")


def get_pending_events(bank: Bank, feed: DataFrame) -> DataFrame:
    """Return the unprocessed events, deduplicated."""
    return select_event_columns(
        _filter_unprocessed_events(bank, feed), *EVENT_DETAILS
    ).distinct()


def evaluate_events(
    bank: Bank, events: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add ``outcome`` to deduplicated events, and the resulting ``holdings_amount`` to those that are posted.

    Each branch's events are applied in timestamp order, nulls last, and rejected events leave the balance unchanged.
    ``place`` numbers the events that reach the vault, in that order. See ``Timeline.of`` for ``census``.
    """
    opening_balances = get_eligible_vaults(bank).select(
        "branch_id", to_cents(col("holdings_amount")).alias("opening")
    )
    # Split into three subsets whose filters are pushed down to the scan, so each event is shuffled in only one.
    movements = events.filter(_MOVES_CASH)
    ineligible_dfs = [
        events.filter(f"NOT {_MOVES_CASH}"),
        movements.join(opening_balances, "branch_id", "left_anti"),
    ]

    signed_cents = to_cents(expr(_SIGNED_AMOUNT))
    floor_cents = ceil(bank.limits.vault_floor * 100)
    postable_cents = when(F.abs("amount") <= MAX_POSTING, signed_cents).otherwise(0)
    changes = lookup_join(movements, opening_balances, "branch_id", "inner").withColumn(
        "change", postable_cents
    )
    running_balances = floored_balances(
        Timeline.of(changes, ["branch_id"], EVENT_ORDER, census), floor_cents
    )
    outcome = first_matching_outcome(
        "posted",
        unsupported_type=f"NOT {_MOVES_CASH}",
        no_single_vault="before IS NULL",
        below_floor=f"after < {floor_cents}",
        amount_out_of_range=f"amount IS NULL OR abs(amount) > {MAX_POSTING}",
    )
    return (
        union_tables([running_balances, *ineligible_dfs])
        .withColumn("after", col("before") + signed_cents)
        .withColumn("outcome", outcome)
        .withColumn(
            "holdings_amount",
            when(col("outcome") == "posted", from_cents(col("after"))),
        )
        .select(*events.columns, "outcome", "holdings_amount", "place")
    )


def _build_audit_rows(bank: Bank, posted_events: DataFrame, now: datetime) -> DataFrame:
    """Build audit rows, allocating an id range per branch and using ``place`` as the offset to avoid another sort."""
    last_id = id_high_water_mark(bank, AUDIT) if bank.stores(AUDIT) else 0
    # The running sum processes only one row per branch.
    preceding_branches = (
        Window.partitionBy("last_id")
        .orderBy("branch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_sizes = posted_events.groupBy("branch_id").agg(
        F.max("place").alias("size"), F.max(lit(last_id)).alias("last_id")
    )
    id_offsets = range_sizes.select(
        "branch_id",
        (col("last_id") + coalesce_zero(F.sum("size").over(preceding_branches))).alias(
            "after"
        ),
    )
    return lookup_join(posted_events, id_offsets, "branch_id", "inner").select(
        expr("after + place AS branch_transactions"),
        col("channel").alias("method"),
        "transaction_id",
        "service_type",
        "branch_id",
        col("amount").cast("decimal(6,2)").alias("payment_amount"),
        timestamp_literal(now).alias("posted_at"),
    )


def record_events(
    bank: Bank, change: ChangeSet, outcomes: DataFrame, now: datetime
) -> None:
    """Log event outcomes, apply posted events to the vaults and audit them, and record the rejected events."""
    outcomes = change.record(CASH_LOG, outcomes)
    net_postings = _net_postings(outcomes)
    holdings = (
        (col("holdings_amount") + coalesce_zero("moved"))
        .cast(TOTAL_TYPE)
        .alias("holdings_amount")
    )
    change.replace(
        "vaults",
        bank["vaults"]
        .join(net_postings, "branch_id", "left")
        .select("vault_id", holdings, "branch_id"),
    )
    change.append(
        AUDIT, _build_audit_rows(bank, outcomes.filter("outcome = 'posted'"), now)
    )
    change.append(
        "rejected_cash_events",
        get_rejections(outcomes).drop("holdings_amount", "place"),
    )


def evaluate_pending_events(bank: Bank, feed: DataFrame) -> DataFrame:
    """Evaluate the new events in ``feed`` without posting them. The outcome log, if any, is scanned only once."""
    events = get_pending_events(bank, feed)
    return (
        evaluate_events(bank, materialize(events))
        if bank.stores(CASH_LOG)
        else evaluate_events(bank, events, census=feed)
    )


def post_cash(bank: Bank, change: ChangeSet, feed: DataFrame, now: datetime) -> None:
    """Post the new events in ``feed``."""
    record_events(bank, change, evaluate_pending_events(bank, feed), now)


def _post_channel(bank: Bank, channel: str, now: datetime) -> DataFrame:
    in_channel = col("channel") == channel
    with bank.change() as change:
        post_cash(
            bank,
            change,
            current_feed(bank, "cash_transactions").filter(in_channel),
            now,
        )
    return bank[CASH_LOG].filter(in_channel)


def post_atm_transactions(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Post the ATM events, never taking a vault below its floor. Returns the outcome of each event."""
    outcomes = _post_channel(open_bank(spark, source), ATM, now)
    return outcomes.select("transaction_id", "branch_id", "outcome", "holdings_amount")


def post_branch_transactions(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Post the counter events, never taking a vault below its floor.

    Returns each affected vault with its balance before the first posting and after the last.
    """
    bank = open_bank(spark, source)
    is_posted = col("outcome") == "posted"
    sort_key = when(is_posted, struct(isnull("service_date"), *EVENT_ORDER))
    balance_before = col("holdings_amount") - expr(_SIGNED_AMOUNT)
    branch_summary = (
        _post_channel(bank, COUNTER, now)
        .groupBy("branch_id")
        .agg(
            min_by(balance_before, sort_key)
            .try_cast("decimal(12,2)")
            .alias("opening_amount"),
            max_by("holdings_amount", sort_key).alias("holdings_amount"),
            count_if(is_posted).alias("posted_events"),
            count_if(~is_posted).alias("refused_events"),
        )
        .filter("posted_events > 0")
    )
    return (
        bank["vaults"].select("branch_id", "vault_id").join(branch_summary, "branch_id")
    )


def branch_transaction_audit(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Post the new events from both channels together and return their shared audit table.

    ``branch_transactions`` numbers the rows in posting order.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        post_cash(bank, change, current_feed(bank, "cash_transactions"), now)
    return bank[AUDIT].withColumnRenamed("posted_at", "date")


def vault_daily_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vault's daily opening balance, movements, rejection count and closing balance across both channels.

    Processed events use their recorded outcomes, and pending events are evaluated as if posted
    now. Nothing is written. Events with a null timestamp are grouped into a final row with a null day.
    """
    bank = open_bank(spark, source)
    events = _filter_unprocessed_events(bank, cash_movements(bank, *EVENT_DETAILS))
    outcomes = evaluate_events(
        bank, events.drop("recorded_at"), census=bank["cash_transactions"]
    )
    if bank.stores(CASH_LOG):
        outcomes = union_tables([outcomes, bank[CASH_LOG].filter(_MOVES_CASH)])

    def sum_posted_amounts(service_type: str) -> Column:
        return total(
            expr(
                f"if(outcome = 'posted' AND service_type = '{service_type}', amount, 0)"
            )
        )

    daily_totals = (
        outcomes.filter("outcome NOT IN ('unsupported_type', 'no_single_vault')")
        .groupBy("branch_id", to_date("service_date").alias("service_day"))
        .agg(
            sum_posted_amounts("Deposit").alias("deposited"),
            sum_posted_amounts("Withdrawal").alias("withdrawn"),
            expr("count_if(outcome <> 'posted')").alias("refused_events"),
        )
    )
    # The running sum processes only one row per branch and day.
    running_window = Window.partitionBy("branch_id").orderBy(
        asc_nulls_last("service_day")
    )
    closing_balance = col("holdings_amount") + F.sum(
        col("deposited") - col("withdrawn")
    ).over(running_window)
    return (
        daily_totals.join(_get_opening_vaults(bank), "branch_id")
        .withColumn("closing_amount", closing_balance.cast(TOTAL_TYPE))
        .selectExpr(
            "branch_id",
            "service_day",
            "closing_amount - deposited + withdrawn AS opening_amount",
            "deposited",
            "withdrawn",
            "refused_events",
            "closing_amount",
        )
    )


def vault_shortfalls(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extra opening cash each vault would have needed to avoid any below-floor rejection.

    ``lowest_amount`` is the vault's minimum balance had every postable event from both channels
    been applied, and ``lowest_at`` is when it would first have been reached. Nothing is written.
    """
    bank = open_bank(spark, source)
    vaults = _get_opening_vaults(bank)
    events = cash_movements(bank, "branch_id", "service_date", "amount").filter(
        F.abs("amount") <= MAX_POSTING
    )
    events = events.join(vaults, "branch_id", "left_semi")
    timeline = Timeline.of(
        events, ["branch_id"], EVENT_ORDER, census=bank["cash_transactions"]
    )
    running_totals = timeline.running(
        sums={"moved": to_cents(expr(_SIGNED_AMOUNT))}
    ).rows
    branch_minimums = running_totals.groupBy("branch_id").agg(
        expr("min(struct(moved, isnull(service_date), service_date)) AS low")
    )
    lowest_balance = col("holdings_amount") + from_cents(col("low.moved"))
    return vaults.join(branch_minimums, "branch_id").select(
        "branch_id",
        "vault_id",
        lowest_balance.alias("lowest_amount"),
        col("low.service_date").alias("lowest_at"),
        greatest(bank.limits.vault_floor - lowest_balance, lit(0)).alias("shortfall"),
    )
