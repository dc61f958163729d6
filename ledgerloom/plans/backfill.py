"""Backfill historical end-of-day branch positions from the request log."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, sequence, to_date

from ledgerloom.functions.money import TOTAL_TYPE, coalesce_zero
from ledgerloom.functions.text import is_code
from ledgerloom.operators.joins import lookup_join, union_tables
from ledgerloom.plans.replay import (
    Replay,
    RequestLog,
    account_movements,
    evaluate_request_log,
)
from ledgerloom.policy import BUSINESS_DATE
from ledgerloom.sources.bank import Bank, Source, open_bank

POSITIONS = "daily_positions"

_FIGURES = {
    "customer_count": "bigint",
    "total_accounts": "bigint",
    "total_balance": TOTAL_TYPE,
    "card_debt": TOTAL_TYPE,
    "blocked_cards": "bigint",
}


def _blocked_indicator(status: str) -> Column:
    return coalesce_zero(is_code(status, "Blocked").cast("int"))


def _sum_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in _FIGURES]


def _moves(
    rows: DataFrame, key_col: str = "customer_id", **figures: Column
) -> DataFrame:
    """Select each row's metric deltas with its ``key_col`` and ``day``. The day is null for initial snapshot rows."""
    day = (
        to_date("requested_at")
        if "requested_at" in rows.columns
        else lit(None).cast("date")
    )
    return rows.select(
        key_col,
        day.alias("day"),
        *(value.alias(name) for name, value in figures.items()),
    )


def _branch_deltas(opening: Bank, replay: Replay) -> DataFrame:
    one = lit(1)
    account_metrics = {"total_accounts": one, "total_balance": col("account_balance")}
    card_metrics = {
        "card_debt": col("outstanding_balance"),
        "blocked_cards": _blocked_indicator("status"),
    }
    customers_df = opening["customers"].selectExpr(
        "cust_id AS customer_id", "branch_id"
    )
    delta_dfs = [
        _moves(customers_df, customer_count=one),
        _moves(opening["accounts"], **account_metrics),
        _moves(replay.openings.filter("outcome = 'opened'"), **account_metrics),
        _moves(account_movements(replay.walked), total_balance=col("moved")),
        _moves(opening["credit_cards"], **card_metrics),
        _moves(replay.existence.issues.filter("outcome = 'issued'"), **card_metrics),
        _moves(
            replay.card_changes.filter("blocked IS NOT NULL"),
            card_debt=coalesce_zero("new_outstanding_balance")
            - coalesce_zero("old_outstanding_balance"),
            blocked_cards=_blocked_indicator("new_status")
            - _blocked_indicator("old_status"),
        ),
    ]
    deletions_df = _moves(
        replay.existence.deletions.filter("outcome = 'deleted'")
    ).withColumnRenamed("day", "left_on")
    branch_lookup_df = customers_df.join(deletions_df, "customer_id", "left")
    branch_deltas_df = (
        lookup_join(union_tables(delta_dfs), branch_lookup_df, "customer_id", "inner")
        .groupBy("branch_id", "day", "left_on")
        .agg(*_sum_metrics())
    )
    # Reverse all of a deleted customer's contributions on the deletion date.
    signed_df = branch_deltas_df.selectExpr(
        "branch_id", "stack(2, day, 1, left_on, -1) AS (day, sign)", *_FIGURES
    )
    signed_df = signed_df.filter("sign = 1 OR day IS NOT NULL").withColumns(
        {name: expr(f"if(sign = 1, {name}, -{name})") for name in _FIGURES}
    )
    return union_tables(
        [
            signed_df.drop("sign"),
            _moves(
                replay.added.filter("outcome = 'added'"),
                "branch_id",
                customer_count=one,
            ),
        ]
    )


def _compute_daily_positions(
    branches: DataFrame, deltas_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute running totals per branch, pre-aggregating so the window processes one row per branch and day."""
    daily_df = deltas_df.groupBy(
        "branch_id", greatest("day", lit(first_day)).alias("position_day")
    ).agg(*_sum_metrics())
    date_spine_df = branches.select(
        "branch_id",
        explode(sequence(lit(first_day), lit(last_day))).alias("position_day"),
    )
    cumulative_window = Window.partitionBy("branch_id").orderBy("position_day")
    running_totals = (
        coalesce_zero(F.sum(name).over(cumulative_window)).cast(dtype).alias(name)
        for name, dtype in _FIGURES.items()
    )
    return date_spine_df.join(daily_df, date_spine_df.columns, "left").select(
        *date_spine_df.columns, *running_totals
    )


def backfill_daily_positions(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 4, 14),
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Backfill each branch's end-of-day totals for customers, accounts, balances, card debt and blocked cards.

    The request log is evaluated once against the extracts, as in a replay on ``as_of``, and each request's
    effect is accumulated from its date onward, so a long period costs no more than a short one. The period
    is overwritten in ``daily_positions``. Other days and the bank's own tables are unchanged.
    """
    if last_day < first_day:
        raise ValueError("The period ends before it begins.")
    bank = open_bank(spark, source)
    opening = Bank(spark, bank.extracts, limits=bank.limits)
    in_period = col("position_day").between(first_day, last_day)
    with bank.change() as change:
        # The output contains no SSNs, so those in the intermediate tables are protected with a random ephemeral key.
        replay = evaluate_request_log(
            opening, RequestLog.of_feeds(opening, secrets.token_urlsafe(12)), as_of
        )
        positions_df = _compute_daily_positions(
            opening["branches"], _branch_deltas(opening, replay), first_day, last_day
        )
        unchanged_dfs = (
            [bank[POSITIONS].filter(~in_period)] if bank.stores(POSITIONS) else []
        )
        change.replace(POSITIONS, union_tables([positions_df, *unchanged_dfs]))
    return bank[POSITIONS].filter(in_period)
