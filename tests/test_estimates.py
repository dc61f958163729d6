from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from ledgerloom.reports import estimates
from tests.one_by_one import normalize_code
from tests.rows import read_extracts, values


@pytest.fixture(params=["sample", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_distinct_logins(folder, status):
    rows = read_extracts(folder)["online_banking_logins"]
    return {
        row["login_id"]: row
        for row in rows
        if normalize_code(row["login_status"], (status,)) == status
    }.values()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_active_customers(spark, folder):
    daily_customers = defaultdict(set)
    for row in read_distinct_logins(folder, "Success"):
        if None not in (row["customer_id"], row["login_timestamp"]):
            daily_customers[row["login_timestamp"].date()].add(row["customer_id"])
    monthly_customers = {
        day: set().union(
            *(
                ids
                for login_day, ids in daily_customers.items()
                if 0 <= (day - login_day).days < 30
            )
        )
        for day in daily_customers
    }
    result_df = estimates.approx_active_customers(spark, folder)
    assert values(result_df, *result_df.columns) == [
        (
            day,
            approx_count(len(daily_customers[day])),
            approx_count(len(monthly_customers[day])),
        )
        for day in sorted(daily_customers)
    ]


def test_high_cardinality_sketches_are_accurate_and_ignore_order_and_duplicates(spark):
    logins_df = spark.range(150_000).selectExpr(
        "id AS login_id",
        "id AS customer_id",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(array(0, 29, 30)[int(id % 3)]) AS login_timestamp",
        "'Success' AS login_status",
        "'' AS ip_address",
    )
    baseline_counts, shuffled_counts = (
        values(
            estimates.approx_active_customers(
                spark, {"online_banking_logins": feed_df}
            ),
            "daily_customers",
            "monthly_customers",
        )
        for feed_df in (
            logins_df.coalesce(1),
            logins_df.union(logins_df).orderBy(xxhash64("login_id")).repartition(7),
        )
    )
    assert (
        baseline_counts
        == shuffled_counts
        == [
            (approx_count(50_000), approx_count(count))
            for count in (50_000, 100_000, 100_000)
        ]
    )


def test_cash_amount_quantiles(spark, folder):
    tables = read_extracts(folder)
    branch_ids = {row["branch_id"] for row in tables["branches"]}
    amounts_by_group = defaultdict(list)
    for row in {
        (row["channel"], row["transaction_id"]): row
        for row in tables["cash_transactions"]
    }.values():
        service_type = normalize_code(row["service_type"], ("Deposit", "Withdrawal"))
        if (
            service_type in ("Deposit", "Withdrawal")
            and row["amount"] is not None
            and row["branch_id"] in branch_ids
        ):
            amounts_by_group[row["branch_id"], row["channel"], service_type].append(
                row["amount"]
            )
    actual = estimates.approx_cash_amount_quantiles(spark, folder).collect()
    assert {row[:3]: row.transaction_count for row in actual} == {
        group: len(amounts) for group, amounts in amounts_by_group.items()
    }
    for row in actual:
        amounts = sorted(amounts_by_group[row[:3]])
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.005 * len(amounts) + 1
                for rank in ranks
            )


def test_failed_login_sources(spark, folder):
    customer_ids_by_ip = defaultdict(list)
    for row in read_distinct_logins(folder, "Failed"):
        if row["ip_address"] is not None:
            customer_ids_by_ip[row["ip_address"].lower()].append(row["customer_id"])
    total_failures = sum(map(len, customer_ids_by_ip.values()))
    heavy_hitters = [
        (ip, len(ids), approx_count(len(set(ids) - {None})))
        for ip, ids in sorted(customer_ids_by_ip.items())
        if 200 * len(ids) >= total_failures
    ]
    result_df = estimates.approx_failed_login_sources(spark, folder)
    assert heavy_hitters and values(result_df, *result_df.columns) == heavy_hitters
