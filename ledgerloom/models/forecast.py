"""Forecast daily cash withdrawals for each branch."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    day,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    to_date,
    trunc,
    try_divide,
    weekday,
    when,
)

from ledgerloom.functions.money import total, zero_fill_columns
from ledgerloom.models.training import root_mean_square
from ledgerloom.operators.joins import flag_matches
from ledgerloom.policy import MAX_POSTING
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.events import cash_events
from ledgerloom.sources.scratch import materialize

FORECASTS = "branch_cash_forecasts"
FORECAST_FROM = date(2025, 4, 1)

# Weeks of history at which a branch's weekday seasonality has the same weight as the bank-wide one.
WEEKS_TO_TRUST = 26
# Day-of-month effects, such as paydays, are shrunk by a prior worth this many months with no effect.
PLAIN_MONTHS = 0.5
# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 120


def _daily_demand(bank: Bank, start: date, days: int) -> DataFrame:
    """Return zero-filled daily withdrawals per branch, from its first withdrawal to the end of the forecast horizon.

    Past months with no withdrawals anywhere in the bank are treated as gaps in the feed and excluded.
    Otherwise a single event with a bad timestamp would add years of zero-demand days.
    """
    events_df = cash_events(
        bank, "branch_id", "amount", to_date("service_date").alias("service_day")
    )
    events_df = events_df.filter(
        f"service_type = 'Withdrawal' AND amount BETWEEN 0 AND {MAX_POSTING}"
    )
    demand_df = materialize(
        events_df.groupBy("branch_id", "service_day").agg(
            total("amount").alias("actual_amount")
        )
    )
    first_days_df = demand_df.groupBy("branch_id").agg(
        F.min("service_day").alias("first_day")
    )
    calendar = explode(
        sequence(least("first_day", lit(start)), lit(start + timedelta(days - 1)))
    )
    date_spine_df = (
        bank["branches"]
        .join(first_days_df, "branch_id", "left")
        .select("branch_id", calendar.alias("service_day"))
    )
    month = trunc("service_day", "month").alias("month")
    is_past = col("service_day") < start
    coverage_df = flag_matches(
        date_spine_df.select("*", month),
        demand_df.filter(is_past).select(month).distinct(),
        "is_covered",
    )
    date_spine_df = coverage_df.filter(col("is_covered") | ~is_past).select(
        *date_spine_df.columns
    )
    return date_spine_df.join(demand_df, date_spine_df.columns, "left").select(
        *date_spine_df.columns, *zero_fill_columns("actual_amount")
    )


def _rescale_fitted(days: DataFrame, by: list[str], prior_days: float = 0) -> DataFrame:
    """Rescale ``fitted`` to each group's observed demand, shrinking the factor towards 1 based on ``prior_days``.

    The window partitions hold one row per branch and day.
    """
    group_window = Window.partitionBy(*by)
    observed, expected = (
        F.sum(col("weight") * col(name)).over(group_window)
        for name in ("actual_amount", "fitted")
    )
    ratio = try_divide(observed, expected)
    observed_days = size(
        collect_set(expr("if(weight > 0, service_day, NULL)")).over(group_window)
    )
    factor = 1 + coalesce(
        (ratio - 1) * try_divide(observed_days, observed_days + prior_days), lit(0)
    )
    return days.withColumn("fitted", col("fitted") * factor)


def branch_cash_forecast(
    spark: SparkSession, source: Source, start: date = FORECAST_FROM, days: int = 14
) -> DataFrame:
    """Return actual and forecast withdrawals per branch for ``days`` days from ``start``, fitted on earlier days only.

    The forecast is the branch's level times the bank-wide weekday and day-of-month seasonality, adjusted
    for the branch's own weekday pattern. It is written to ``branch_cash_forecasts``, and the note of the
    same name records its RMSE and that of a seasonal naive baseline that repeats the last week.
    """
    bank = open_bank(spark, source)
    days_ago = datediff(lit(start), "service_day")
    branch_window = Window.partitionBy("branch_id")
    level = try_divide(
        F.sum(expr("weight * actual_amount")).over(branch_window),
        F.sum("weight").over(branch_window),
    )
    fitted_df = _daily_demand(bank, start, days).withColumns(
        {
            "weight": when(days_ago > 0, F.pow(0.5, days_ago / HALF_LIFE_DAYS)),
            "weekday": weekday("service_day"),
            "day_of_month": day("service_day"),
        }
    )
    fitted_df = fitted_df.withColumn("fitted", coalesce(level, lit(0.0)))
    fitted_df = _rescale_fitted(
        _rescale_fitted(fitted_df, ["weekday"]), ["day_of_month"], PLAIN_MONTHS
    )
    fitted_df = _rescale_fitted(
        _rescale_fitted(fitted_df, ["weekday"]),
        ["branch_id", "weekday"],
        WEEKS_TO_TRUST,
    )
    last_week_amount = F.sum(
        when(days_ago.between(1, 7), col("actual_amount")).otherwise(0)
    )
    forecasts_df = materialize(
        fitted_df.withColumn(
            "baseline_amount",
            last_week_amount.over(Window.partitionBy("branch_id", "weekday")).cast(
                "double"
            ),
        )
        .filter(days_ago <= 0)
        .selectExpr(
            "branch_id",
            "service_day",
            "actual_amount",
            "fitted AS forecast_amount",
            "baseline_amount",
        )
    )
    metrics_df = forecasts_df.agg(
        root_mean_square(col("forecast_amount") - col("actual_amount")).alias("rmse"),
        root_mean_square(col("baseline_amount") - col("actual_amount")).alias(
            "baseline_rmse"
        ),
    )
    with bank.change() as change:
        change.replace(FORECASTS, forecasts_df)
        change.note(**{FORECASTS: metrics_df.first().asDict()})
    return bank[FORECASTS].drop("baseline_amount")
