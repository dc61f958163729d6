"""Streaming totals and alerts. These monitor the feeds without modifying the bank's core tables.

Late rows are counted and duplicates are dropped no matter how late they arrive, so there is no
watermark or state store. Instead, event keys are stored in tables by day, and each micro-batch reads
only the days it covers. Totals and alerts are also stored by day, and only the affected days are
overwritten. Per-batch I/O therefore does not grow with the history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    timestamp_micros,
    to_date,
)

from ledgerloom.functions.clock import to_epoch_micros
from ledgerloom.functions.money import total
from ledgerloom.functions.text import code, is_code
from ledgerloom.operators.intervals import count_preceding, extend_sessions
from ledgerloom.operators.joins import lookup_join, union_tables
from ledgerloom.operators.maintenance import upsert_by_day
from ledgerloom.policy import CASH_MOVEMENTS
from ledgerloom.reports.holdings import filter_known_branches
from ledgerloom.schema import ATM
from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Bank, Source, build_range_filter, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.events import (
    EVENT_KEY,
    append_to_daily_log,
    filter_unlogged_events,
)
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.feeds import AVAILABLE_NOW, Pace, run_stream, read_feed

ATM_TOTALS = "atm_daily_totals"
ATM_EVENTS = "atm_daily_totals_events"
BURST_ADDRESSES = "burst_addresses"
BURST_FAILURES = "burst_failures"
BURSTS = "bursts"
BURST_ALERTS = "burst_alerts"
WATCHED_EVENTS = "watched_events"
FLAGGED_PAYMENTS = "flagged_payments"

_MICROSECOND = timedelta(microseconds=1)


def _read_failed_login_stream(
    bank: Bank, pace: Pace, *extra_columns: Column
) -> DataFrame:
    """Stream the failed logins that have a non-null customer and ``time`` (epoch microseconds)."""
    return (
        read_feed(bank, "online_banking_logins", pace)
        .filter(is_code("login_status", "Failed"))
        .select(
            "login_id",
            "customer_id",
            to_epoch_micros("login_timestamp").alias("time"),
            *extra_columns,
        )
        .dropna(subset=["customer_id", "time"])
    )


def _micros_to_timestamp_ntz(micros: str) -> Column:
    return timestamp_micros(micros).cast("timestamp_ntz")


def _micros_to_date(micros: Column | str) -> Column:
    return to_date(timestamp_micros(micros))


def stream_atm_branch_totals(
    spark: SparkSession, source: Source, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return the count and total amount of ATM deposits and withdrawals per branch and day."""
    bank = open_bank(spark, source)
    group_keys = ["branch_id", "service_day", "service_type"]
    events = (
        read_feed(bank, "cash_transactions", pace)
        .filter(col("channel") == ATM)
        .withColumns(
            {
                "service_day": to_date("service_date"),
                "service_type": code("service_type", CASH_MOVEMENTS),
            }
        )
        .select(*EVENT_KEY, "recorded_at", *group_keys, "amount")
        .dropna(subset=group_keys)
    )

    def upsert_totals(change: ChangeSet, batch: DataFrame) -> None:
        new_events = append_to_daily_log(
            change,
            ATM_EVENTS,
            filter_unlogged_events(bank, batch, ATM_EVENTS).distinct(),
        )
        aggregates = count("*").alias("transaction_count"), total("amount").alias(
            "total_amount"
        )
        totals = filter_known_branches(
            bank, new_events.groupBy(*group_keys).agg(*aggregates)
        )
        if bank.stores(ATM_TOTALS):
            totals = materialize(totals)
            aggregates = F.sum("transaction_count").alias("transaction_count"), total(
                "total_amount"
            ).alias("total_amount")
            existing_totals = (
                bank[ATM_TOTALS]
                .filter(build_range_filter(totals, "service_day"))
                .join(totals, group_keys, "left_semi")
            )
            totals = (
                totals.unionByName(existing_totals)
                .groupBy(*group_keys)
                .agg(*aggregates)
            )
        upsert_by_day(bank, change, ATM_TOTALS, totals, group_keys, "service_day")

    run_stream(bank, "atm_branch_totals", events, upsert_totals, pace)
    return bank[ATM_TOTALS]


def _find_adjacent_bursts(
    bank: Bank, failures: DataFrame, gap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stored bursts that new failures may extend or merge, and their IP address records."""

    def filter_overlapping(
        rows: DataFrame,
        intervals: DataFrame,
        start_col: str,
        end_col: str,
        tolerance: int,
    ) -> DataFrame:
        bounds = (F.min("start") - tolerance).alias("low"), (
            F.max("end") + tolerance
        ).alias("high")
        low, high = intervals.agg(*bounds).first()
        candidates = rows.filter((col(end_col) >= low) & (col(start_col) <= high))
        if "day" in rows.columns:
            candidates = candidates.filter(
                col("day") >= _micros_to_date(lit(low).cast("bigint"))
            )
        with_bounds = lookup_join(
            candidates,
            intervals.groupBy("customer_id").agg(*bounds),
            "customer_id",
            "inner",
        )
        return with_bounds.filter(f"{end_col} >= low AND {start_col} <= high").select(
            *rows.columns
        )

    bursts = materialize(
        filter_overlapping(
            bank[BURSTS],
            failures.selectExpr("*", "time AS start", "time AS end"),
            "start",
            "end",
            gap,
        )
    )
    return bursts, filter_overlapping(bank[BURST_ADDRESSES], bursts, "time", "time", 0)


def _merge_bursts(
    bank: Bank, change: ChangeSet, batch: DataFrame, gap: int, least_failures: int
) -> None:
    """Merge new failures into the summaries of adjacent bursts without reprocessing earlier failures."""
    batch = batch.withColumn("day", _micros_to_date("time"))
    failures = change.record(
        BURST_FAILURES,
        bank.unseen(batch, BURST_FAILURES, ["login_id"], "day").distinct(),
        ["day"],
    )
    prior_state = (
        _find_adjacent_bursts(bank, failures, gap) if bank.stores(BURSTS) else None
    )
    bursts, address_records = extend_sessions(
        failures, "customer_id", gap, "address", prior_state
    )
    bursts, superseded_bursts = (
        materialize(bursts.withColumn("day", _micros_to_date("end"))),
        prior_state and prior_state[0],
    )

    def build_alerts(rows: DataFrame) -> DataFrame:
        return rows.select(
            "customer_id",
            _micros_to_timestamp_ntz("start").alias("first_failure"),
            _micros_to_timestamp_ntz("end").alias("last_failure"),
            col("events").alias("failures"),
            col("distinct_values").alias("addresses"),
            "day",
        )

    new_alerts = build_alerts(bursts.filter(col("events") >= least_failures))
    superseded_alerts = prior_state and build_alerts(superseded_bursts)
    change.append(BURST_ADDRESSES, address_records)
    side_by_side(
        bank.spark,
        [
            lambda: upsert_by_day(
                bank,
                change,
                BURSTS,
                bursts,
                ["customer_id", "start"],
                "day",
                superseded_bursts,
            ),
            lambda: upsert_by_day(
                bank,
                change,
                BURST_ALERTS,
                new_alerts,
                ["customer_id", "first_failure"],
                "day",
                superseded_alerts,
            ),
        ],
    )


def stream_failed_login_bursts(
    spark: SparkSession,
    source: Source,
    gap: timedelta = timedelta(minutes=10),
    least_failures: int = 5,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return one alert for each burst of failed logins against a customer.

    A burst ends after inactivity longer than ``gap``. Its alert is raised once it reaches
    ``least_failures``, and is updated when the burst grows or a late login merges it with another.
    """
    bank = open_bank(spark, source)

    def process_batch(change: ChangeSet, batch: DataFrame) -> None:
        _merge_bursts(bank, change, batch, gap // _MICROSECOND, least_failures)

    failures = _read_failed_login_stream(
        bank, pace, lower("ip_address").alias("address")
    )
    run_stream(bank, "failed_login_bursts", failures, process_batch, pace)
    return bank[BURST_ALERTS].drop("day")


def _filter_to_nearby_slots(
    rows: DataFrame, reference_events: DataFrame, step: int
) -> DataFrame:
    """Keep rows whose slot matches, or is offset by ``step`` from, one of the same customer's ``reference_events``."""
    slots = reference_events.selectExpr(
        "customer_id", f"explode(array(slot, slot + {step})) AS slot"
    ).distinct()
    return lookup_join(rows, slots, slots.columns, "left_semi")


def _flag_payments(
    bank: Bank, change: ChangeSet, batch: DataFrame, lookback: int
) -> None:
    """Count the failed logins before each new request, and recount for stored requests affected by new failures.

    Events are bucketed into time slots of length ``lookback``. A failure can affect requests in its own slot
    and the next, so a request needs the failures from its own slot and the previous one.
    """
    bucketed_events = batch.withColumn(
        "slot", expr(f"(time - pmod(time, {lookback})) div {lookback}")
    )
    new_events = change.record(
        WATCHED_EVENTS,
        bank.unseen(
            bucketed_events, WATCHED_EVENTS, ["is_request", "id"], "slot"
        ).distinct(),
    )
    requests = new_events.filter("is_request")
    failures = new_events.filter("NOT is_request")
    if bank.stores(WATCHED_EVENTS):
        min_slot, max_slot = new_events.agg(
            F.min("slot") - 1, F.max("slot") + 1
        ).first()
        existing_events = bank[WATCHED_EVENTS].filter(
            col("slot").between(min_slot, max_slot)
        )
        requests = requests.unionByName(
            _filter_to_nearby_slots(
                existing_events.filter("is_request"), failures, step=1
            )
        )
        failures = failures.unionByName(
            _filter_to_nearby_slots(
                existing_events.filter("NOT is_request"), requests, step=-1
            )
        )
    flagged_requests = count_preceding(
        requests, failures, "customer_id", "id", lookback
    ).select(
        col("id").alias("request_id"),
        "customer_id",
        "amount",
        col("events").alias("failures"),
        _micros_to_timestamp_ntz("latest").alias("last_failure"),
        _micros_to_date("time").alias("day"),
    )
    upsert_by_day(
        bank, change, FLAGGED_PAYMENTS, flagged_requests, ["request_id"], "day"
    )


def stream_payments_after_failed_logins(
    spark: SparkSession,
    source: Source,
    lookback: timedelta = timedelta(hours=1),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag payment requests made within ``lookback`` after a failed login for the same customer.

    Either feed may run ahead of the other. Returns the flagged requests.
    """
    bank = open_bank(spark, source)
    requests = (
        read_feed(bank, "payment_requests", pace)
        .filter("customer_id IS NOT NULL")
        .selectExpr(
            "true AS is_request",
            "request_id AS id",
            "customer_id",
            "amount",
            "unix_micros(requested_at) time",
        )
    )
    failures = _read_failed_login_stream(
        bank, pace, lit(False).alias("is_request")
    ).withColumnRenamed("login_id", "id")

    def process_batch(change: ChangeSet, batch: DataFrame) -> None:
        _flag_payments(bank, change, batch, lookback // _MICROSECOND)

    run_stream(
        bank,
        "payments_after_failed_logins",
        union_tables([requests, failures]),
        process_batch,
        pace,
    )
    return bank[FLAGGED_PAYMENTS].drop("day")
