"""Approximate aggregations over the large event feeds, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    date_add,
    lower,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
)

from ledgerloom.functions.money import from_cents, to_cents
from ledgerloom.functions.text import is_code
from ledgerloom.sources.bank import Source, open_bank
from ledgerloom.sources.events import cash_movements, failed_logins

# Theta sketches with 2^14 entries are exact up to that cardinality, with a 0.8% relative standard error above it.
SKETCH_BITS = 14
# Maximum quantile rank error, as a fraction of a group's row count.
QUANTILE_ERROR = 0.001
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
SMALLEST_SHARE = 0.00001


def approx_active_customers(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Estimate the distinct customers who logged in on each day and over a trailing window of ``days`` days.

    Logins are scanned once to build daily sketches, which are merged for the trailing count. A merged
    sketch retains exactly the lowest hashes, so duplicates and row order do not affect the estimates.
    """
    logins = open_bank(spark, source)["online_banking_logins"]
    daily_sketches = (
        logins.filter(is_code("login_status", "Success"))
        .dropna(subset=["customer_id", "login_timestamp"])
        .groupBy(to_date("login_timestamp").alias("day"))
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.selectExpr(
            "day", "sketch", f"explode(sequence(0, {days - 1})) AS age"
        )
        .groupBy(date_add("day", col("age")).alias("login_day"))
        .agg(
            theta_union_agg(when(is_same_day, col("sketch")), SKETCH_BITS).alias(
                "daily"
            ),
            theta_union_agg("sketch", SKETCH_BITS).alias("monthly"),
            bool_or(is_same_day).alias("has_logins"),
        )
        .filter("has_logins")
        .select(
            "login_day",
            theta_sketch_estimate("daily").alias("daily_customers"),
            theta_sketch_estimate("monthly").alias("monthly_customers"),
        )
    )


def approx_cash_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate deposit and withdrawal amount quantiles by branch and channel, for vault cash planning."""
    bank = open_bank(spark, source)
    events = cash_movements(bank, "branch_id", "amount").filter("amount IS NOT NULL")
    quantiles = percentile_approx(
        to_cents(col("amount")), list(QUANTILES.values()), round(1 / QUANTILE_ERROR)
    )
    group_stats = events.groupBy("branch_id", "channel", "service_type").agg(
        count("*").alias("transaction_count"), quantiles.alias("cents")
    )
    amounts = {
        name: from_cents(col("cents")[index], "decimal(12,2)")
        for index, name in enumerate(QUANTILES)
    }
    return (
        group_stats.join(bank["branches"].select("branch_id"), "branch_id")
        .withColumns(amounts)
        .drop("cents")
    )


def approx_failed_login_sources(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find IP addresses with at least ``share`` of all failed logins and estimate the distinct customers each targeted.

    Failure counts are cheap, so they are computed exactly. At most ``1 / share`` addresses qualify, few enough
    to broadcast, and sketches are built only for those.
    """
    if share < SMALLEST_SHARE:
        raise ValueError(f"The share must be at least {SMALLEST_SHARE}.")
    bank = open_bank(spark, source)
    ip_address = lower("ip_address").alias("ip_address")
    failure_counts = (
        failed_logins(bank, ip_address)
        .dropna()
        .groupBy("ip_address")
        .agg(count("*").alias("failures"))
    )
    # Duplicates do not affect the sketch, so there is no need to deduplicate here.
    logins = (
        bank["online_banking_logins"]
        .filter(is_code("login_status", "Failed"))
        .select(ip_address, "customer_id")
    )
    heavy_hitters = failure_counts.filter(
        col("failures") / failure_counts.agg(F.sum("failures")).scalar() >= share
    )
    return (
        logins.join(broadcast(heavy_hitters), "ip_address")
        .groupBy("ip_address", "failures")
        .agg(
            theta_sketch_estimate(theta_sketch_agg("customer_id", SKETCH_BITS)).alias(
                "customers_tried"
            )
        )
    )
