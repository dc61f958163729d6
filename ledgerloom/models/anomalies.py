"""Detect cash events that are anomalous for their branch.

Amount and hour are each scored against a per-branch histogram (histogram-based outlier score,
Goldstein and Dengel, 2012). Histograms are non-parametric, so they handle round amounts, zero-amount
inquiries and lunchtime peaks, and their counts can be partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.numbering import add_row_numbers
from ledgerloom.reports.holdings import filter_known_branches
from ledgerloom.sources.bank import Source, open_bank
from ledgerloom.sources.events import cash_events
from ledgerloom.sources.scratch import materialize

# Weight, in events, of the bank-wide histogram used as a prior for each branch. Stabilizes small branches.
BANK_WEIGHT = 50

# Two bins per doubling, mirrored for negative amounts.
_AMOUNT_BIN = "int(signum(amount) * ceil(2 * log2(1 + abs(amount))))"


def _compute_bin_rarity(
    counts_df: DataFrame, peer_cols: list[str], feature: str
) -> DataFrame:
    """Return, per branch, peer group and bin, the smoothed share of events in bins that are at least as rare."""
    histogram_df = (
        counts_df.dropna(subset=[feature])
        .groupBy("branch_id", *peer_cols, feature)
        .agg(F.sum("count").alias("count"))
    )
    branch_window = Window.partitionBy("branch_id", *peer_cols)
    bank_share = F.sum("count").over(Window.partitionBy(*peer_cols, feature)) / F.sum(
        "count"
    ).over(Window.partitionBy(*peer_cols))
    smoothed_df = histogram_df.withColumn(
        "weight", col("count") + BANK_WEIGHT * bank_share
    )
    cumulative_share = F.sum("weight").over(branch_window.orderBy("weight")) / F.sum(
        "weight"
    ).over(branch_window)
    return smoothed_df.select(
        "branch_id", *peer_cols, feature, cumulative_share.alias(f"{feature}_share")
    )


def unusual_cash_activity(
    spark: SparkSession, source: Source, threshold: float = 3.0
) -> DataFrame:
    """Return the events at known branches with a ``score`` of at least ``threshold``, ranked for review.

    ``amount_surprise`` is 2 if one in a hundred of the branch's events of that channel and type has an
    amount at least as rare, 3 for one in a thousand, and so on. ``hour_surprise`` is the equivalent for the
    hour of day within that channel. The score is their sum; a null amount or timestamp contributes 0.
    """
    bank = open_bank(spark, source)
    events_df = cash_events(bank, "branch_id", "service_date", "amount")
    events_df = filter_known_branches(bank, events_df).selectExpr(
        "*",
        "coalesce(service_type, 'Other') AS kind",
        f"{_AMOUNT_BIN} AS size",
        "hour(service_date) AS hour",
    )
    counts_df = materialize(
        events_df.groupBy("branch_id", "channel", "kind", "size", "hour").count()
    )
    for peer_cols, feature in ((["channel", "kind"], "size"), (["channel"], "hour")):
        events_df = lookup_join(
            events_df,
            _compute_bin_rarity(counts_df, peer_cols, feature),
            ["branch_id", *peer_cols, feature],
        )
    event_cols = [
        "channel",
        "transaction_id",
        "branch_id",
        "service_type",
        "service_date",
        "amount",
    ]
    anomalies_df = events_df.selectExpr(
        *event_cols,
        "round(abs(log10(coalesce(size_share, 1))), 4) AS amount_surprise",
        "round(abs(log10(coalesce(hour_share, 1))), 4) AS hour_surprise",
        "round(amount_surprise + hour_surprise, 4) AS score",
        "if(amount_surprise >= hour_surprise, 'amount', 'hour') AS main_reason",
    ).filter(col("score") >= threshold)
    sort_keys = [-col("score"), -F.abs("amount"), "channel", "transaction_id"]
    return add_row_numbers(materialize(anomalies_df), sort_keys, "review_rank").select(
        "review_rank", *anomalies_df.columns
    )
