"""Micro-batch cost must scale with the batch size, not with the accumulated history."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_from_unix_date, lit

from ledgerloom.jobs import logins
from ledgerloom.jobs.accounts import freeze_risky_accounts
from ledgerloom.operators.maintenance import (
    id_high_water_mark,
    retire_keys,
    upsert_by_day,
)
from ledgerloom.plans.load import compact_table
from ledgerloom.sources.counts import RowCounter, max_from_footers
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import monitors, monitors_sql, postings
from ledgerloom.streaming.feeds import Pace
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    account,
    timestamp_at,
    branch,
    append_extract_file,
    event,
    login,
    payment,
    values,
)

MINUTES_PER_DAY = 24 * 60


def list_warehouse_files(bank, pattern="**/*.parquet"):
    return set(Path(bank.warehouse.folder.path).glob(pattern))


def corrupt_data_pages(files):
    """Corrupt the Parquet data pages but leave the footers intact, so that reading any row fails."""
    assert files
    for file in files:
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()


def generate_daily_feeds(day):
    """Generate one day of rows per feed, starting with late arrivals from the last minutes of the previous day."""
    minutes = [
        day * MINUTES_PER_DAY + minute
        for minute in (-2, -1, 600, 601, MINUTES_PER_DAY - 4, MINUTES_PER_DAY - 3)
    ]
    indexed_minutes = list(enumerate(minutes, 100 * day))
    return {
        "cash_transactions": [
            event(
                n,
                "Deposit",
                5,
                service_date=timestamp_at(minute),
                recorded_at=timestamp_at(minutes[-1]),
            )
            for n, minute in indexed_minutes
        ],
        "online_banking_logins": [
            login(10 * n + attempt, 1, minute)
            for n, minute in indexed_minutes
            for attempt in range(3)
        ],
        "payment_requests": [
            payment(n, 1, 1, 1, 5, requested_at=timestamp_at(minute))
            for n, minute in indexed_minutes
        ],
    }


@pytest.mark.parametrize(
    ("monitor", "sql"),
    [
        (monitors.stream_atm_branch_totals, monitors_sql.ATM_DAILY_TOTALS_SQL),
        (monitors.stream_failed_login_bursts, monitors_sql.FAILED_LOGIN_BURSTS_SQL),
        (
            monitors.stream_payments_after_failed_logins,
            monitors_sql.FLAGGED_PAYMENTS_SQL,
        ),
    ],
    ids=["totals", "bursts", "payments"],
)
def test_monitor_rows_written_per_batch_stay_constant(
    spark, bank_of, monkeypatch, monitor, sql
):
    bank = bank_of(branches=[branch()], **generate_daily_feeds(0))
    for day in range(1, 10):
        for feed, rows in generate_daily_feeds(day).items():
            append_extract_file(bank.extracts, feed, rows)
    rows_written = []
    seen_files = set()
    original_commit = Warehouse.commit

    def count_and_commit(*args):
        rows_written.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in list_warehouse_files(bank) - seen_files
            )
        )
        seen_files.update(list_warehouse_files(bank))
        original_commit(*args)

    monkeypatch.setattr(Warehouse, "commit", count_and_commit)
    assert_same_rows(
        monitor(spark, bank, pace=Pace(files_per_batch=1)), run_sql(sql, bank.extracts)
    )
    assert len(rows_written) == 10 and set(rows_written[1:]) == {rows_written[1]}


def test_upsert_touches_only_affected_partitions_and_can_empty_one(spark, bank_of):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id int, day int, value string").withColumn(
            "day", date_from_unix_date("day")
        )

    def upsert(updates_df, gone=None):
        with bank.change() as change:
            upsert_by_day(bank, change, "notes", updates_df, ["id"], "day", gone)

    bank = bank_of()
    upsert(make_df((1, 0, "old"), (2, 1, "old"), (3, 1, "old"), (4, 2, "old")))
    compact_table(spark, bank, "notes")
    corrupt_data_pages(list_warehouse_files(bank, "notes/*/day=1970-01-01/*.parquet"))
    upsert(make_df((2, 1, "new"), (5, 3, "new")), gone=make_df((4, 2, None)))
    upsert(make_df())
    assert values(bank["notes"].filter("day > '1970-01-01'"), "id", "value") == [
        (2, "new"),
        (3, "old"),
        (5, "new"),
    ]
    assert sorted(folder[-2:] for folder in bank.warehouse.folders("notes")) == [
        "01",
        "02",
        "04",
    ]


def test_batch_assigns_audit_ids_without_reading_existing_rows(spark, bank_of):
    bank = bank_of(online_banking_logins=[login(n, 1, n) for n in range(5)])
    postings.stream_failed_login_audit(spark, bank)
    corrupt_data_pages(list_warehouse_files(bank, f"{logins.AUDIT}/*/*.parquet"))
    append_extract_file(bank.extracts, "online_banking_logins", [login(9, 1, 9)])
    postings.stream_failed_login_audit(spark, bank)
    assert values(bank[logins.AUDIT].filter("login_id = 9"), "audit_id") == [6]


def test_max_is_pushed_down_to_parquet_footers(spark, tmp_path, capsys):
    spark.range(50, numPartitions=3).write.parquet(str(tmp_path / "ids"))
    spark.range(0).write.parquet(str(tmp_path / "none"))
    max_id_df = max_from_footers(
        spark, [str(tmp_path / "ids"), str(tmp_path / "none")], "id"
    )
    max_id_df.explain("formatted")
    assert (
        "PushedAggregation: [MAX(id)]" in capsys.readouterr().out
        and max_id_df.first()[0] == 49
    )
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_id_high_water_mark_includes_updates_and_deleted_rows_but_ignores_out_of_range_ids(
    spark, bank_of
):
    def append_account(account_id):
        with bank.change() as change:
            change.append(
                "accounts",
                bank["accounts"].limit(1).withColumn("account_id", lit(account_id)),
            )

    bank = bank_of(accounts=[account(1, 1), account(7, 1)])
    with bank.change() as change:
        retire_keys(change, "accounts", spark.sql("SELECT 7L AS account_id"))
    assert id_high_water_mark(bank, "accounts") == 7
    with bank.change() as change:
        change.upsert("accounts", bank["accounts"], "account_id")
    append_account(8)
    assert (
        id_high_water_mark(bank, "accounts"),
        id_high_water_mark(bank, "accounts", spark.range(20)),
    ) == (8, 19)
    append_account(2**63 - 1)
    assert id_high_water_mark(bank, "accounts") == 8


@pytest.mark.parametrize(
    ("condition", "count"), [("id % 2 = 0", 5), ("id < 0", 0), ("false", 0)]
)
def test_row_counter_counts_written_rows_including_empty_results(
    spark, tmp_path, condition, count
):
    row_counter = RowCounter(spark.range(10).filter(condition).distinct())
    row_counter.rows.hint("rebalance", "id").write.parquet(str(tmp_path / "rows"))
    assert row_counter.count() == count


def test_account_freeze_writes_and_counts_in_one_spark_job(spark, bank_of):
    bank = bank_of(
        accounts=[account(n, 1, 600 * n, account_type="Business") for n in range(4)]
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "freeze")
    try:
        freeze_risky_accounts(spark, bank)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        Counter(values(bank["accounts"], "status"))["Account Frozen"]
        == bank.warehouse.notes["accounts_frozen"]
        == 2
    )
    assert len(sc.statusTracker().getJobIdsForGroup("freeze")) == 1
