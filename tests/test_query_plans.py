"""Physical plan checks: column pruning, predicate pushdown, shuffles, broadcast joins and skew handling."""

import re
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerloom import Bank
from ledgerloom.cli import COMMANDS
from ledgerloom.jobs import cash
from ledgerloom.operators.joins import lookup_join, prefilter_by_batch_keys
from ledgerloom.plans.catalog import register_sql
from ledgerloom.reports import metrics, portfolio, previews, standard, views


@pytest.fixture
def plan(capsys):
    def explain_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def test_unused_columns_are_pruned(spark, sample, plan):
    assert set(
        re.findall("ReadSchema: (.*)", plan(views.branch_performance(spark, sample)))
    ) == {
        "struct<branch_id:string,branch_name:string>",
        "struct<cust_id:bigint,branch_id:string>",
        "struct<customer_id:bigint,account_balance:decimal(12,2)>",
    }
    assert "feedback:struct<rating:int>" in plan(
        portfolio.ticket_feedback_summary(spark, sample)
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (standard.atm_branch_totals, "EqualTo(channel,ATM)"),
        (standard.high_card_debt, "GreaterThan(outstanding_balance,5000.00)"),
        (previews.low_balance_accounts, "LessThan(account_balance,1000.00)"),
        (portfolio.deposit_maturity_ladder, "GreaterThan(maturity_date,2025-04-15)"),
        (partial(previews.card_payment_options, card_id=7), "EqualTo(card_id,7)"),
        (
            partial(previews.cash_activity_with_holdings, branch_id="B1"),
            "EqualTo(branch_id,B1)",
        ),
        (partial(previews.deposit_lookup, customer_id=7), "EqualTo(customer_id,7)"),
    ],
)
def test_filters_are_pushed_down(spark, sample, plan, query, pushed):
    assert pushed in plan(query(spark, sample))


def test_top_n_applies_partial_limit_before_shuffle(spark, sample, plan):
    assert "row_number(), 10, Partial" in plan(
        portfolio.top_debtors_by_branch(spark, sample)
    )


@pytest.mark.parametrize(
    ("metric", "key", "figure"),
    [
        (metrics.debt_to_liquidity, "cust_id", "debt_to_liquidity"),
        (metrics.deposit_annual_return, "fixeddeposits_id", "apr_return"),
        (metrics.card_utilization, "card_id", "utilization_percentage"),
    ],
)
def test_metric_limit_avoids_global_sort(spark, sample, plan, metric, key, figure):
    def sort_key(row):
        return row[figure] is None, -float(str(row[figure] or 0).rstrip("%")), row[key]

    all_rows = metric(spark, sample).collect()
    first_df = metric(spark, sample, limit=5)
    highest_df = metric(spark, sample, limit=5, highest=True)
    assert (
        first_df.collect() == sorted(all_rows, key=lambda row: row[key])[:5]
        and len(all_rows) > 5
    )
    assert highest_df.collect() == sorted(all_rows, key=sort_key)[:5]
    assert all(
        "TakeOrderedAndProject" in text and "rangepartitioning" not in text
        for text in (plan(first_df), plan(highest_df))
    )


def test_nested_schedules_avoid_shuffle(spark, sample, plan):
    assert "Exchange" not in plan(portfolio.deposit_interest_due(spark, sample))


def test_vault_lookup_avoids_sort_merge_join(spark, sample, plan):
    bank = Bank(spark, sample)
    assert "SortMergeJoin" not in plan(
        cash.evaluate_events(
            bank, cash.get_pending_events(bank, bank["cash_transactions"])
        )
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(spark, plan):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
            F.max("id"), F.max("count")
        )
        assert joined_df.collect()[0][1] == 100_000
    assert "SortMergeJoin(skew=true)" in plan(joined_df)


def test_prefilter_broadcasts_only_batches_known_to_be_small(spark, plan):
    large_df = spark.range(10**7)
    assert prefilter_by_batch_keys(large_df, large_df, "id") is large_df
    filtered_df = prefilter_by_batch_keys(spark.range(5, 8), large_df, "id")
    assert (
        "BroadcastHashJoin LeftSemi" in plan(filtered_df) and filtered_df.count() == 3
    )
