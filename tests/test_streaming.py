"""Streaming tests covering multiple micro-batches, late-arriving duplicates, crashes and restarts."""

import shutil
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import Bank
from ledgerloom.jobs import cash, payments
from ledgerloom.jobs.accounts import update_accounts
from ledgerloom.quality import conversion, conversion_sql
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import judging, monitors, monitors_sql, postings, postings_sql
from ledgerloom.streaming.feeds import AVAILABLE_NOW, Pace, checkpoint_path
from tests.comparison import assert_same_rows, run_sql
from tests.crowded_bank import generate_dense_tables
from tests.rows import (
    SSN_KEY,
    account,
    timestamp_at,
    branch,
    card,
    customer,
    append_extract_file,
    event,
    login,
    payment,
    request,
    values,
    naive_timestamp_at,
    write_extracts,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
CHANGES = "change_requests"
PAYMENTS = "payment_requests"
LOGINS = "online_banking_logins"
CASH = "cash_transactions"


def any_order(row):
    return Random(str(row)).random()


def arrival_order(row):
    return row["requested_at"] + any_order(row) * timedelta(hours=4)


def with_future_and_late_requests(files):
    """Add requests dated a year ahead to the first file, and requests that are 30 days late to the last."""

    def shift_requests(rows, days):
        return [
            row
            | {
                "request_id": -row["request_id"],
                "requested_at": row["requested_at"] + timedelta(days),
            }
            for row in rows
        ]

    first, second, third = files
    return [
        first + shift_requests(first[:25], 365),
        second,
        third + shift_requests(third[:25], -30),
    ]


def split_into_deliveries(rows, sort_key):
    """Sort rows and split them into three files, duplicating rows from the first file in the other two."""
    rows = sorted(rows, key=sort_key)
    chunk_size = len(rows) // 3
    return [
        rows[:chunk_size],
        rows[chunk_size : 2 * chunk_size] + rows[:9],
        rows[2 * chunk_size :] + rows[5:30],
    ]


def run_with_commit_failure(monkeypatch, run, after_commit):
    original_commit = Warehouse.commit

    def failing_commit(*args):
        if after_commit:
            original_commit(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "commit", failing_commit)
        run()


STREAMS = {
    postings.stream_failed_login_audit: (
        postings_sql.AUDITED_LOGINS_SQL,
        {LOGINS: any_order},
    ),
    postings.stream_customer_onboarding: (
        postings_sql.ADDED_CUSTOMERS_SQL,
        {CHANGES: arrival_order},
    ),
    postings.stream_card_blocks: (
        postings_sql.CARD_BLOCKS_SQL,
        {CHANGES: arrival_order},
    ),
    postings.stream_change_guards: (
        postings_sql.GUARDED_CHANGES_SQL,
        {CHANGES: arrival_order},
    ),
    postings.stream_card_payments: (
        postings_sql.PAYMENT_OUTCOMES_SQL,
        {PAYMENTS: arrival_order},
    ),
    postings.stream_loan_reviews: (
        postings_sql.REQUESTED_REVIEWS_SQL,
        {CHANGES: any_order},
    ),
    postings.stream_vault_holdings: (
        postings_sql.VAULT_OUTCOMES_SQL,
        {CASH: lambda row: row["recorded_at"]},
    ),
    conversion.stream_unfit_values: (
        conversion_sql.UNFIT_VALUE_COUNTS_SQL,
        {CHANGES: any_order},
    ),
    monitors.stream_atm_branch_totals: (
        monitors_sql.ATM_DAILY_TOTALS_SQL,
        {CASH: any_order},
    ),
    monitors.stream_failed_login_bursts: (
        monitors_sql.FAILED_LOGIN_BURSTS_SQL,
        {LOGINS: any_order},
    ),
    monitors.stream_payments_after_failed_logins: (
        monitors_sql.FLAGGED_PAYMENTS_SQL,
        {LOGINS: any_order, PAYMENTS: any_order},
    ),
}

OPTIONS = {
    postings.stream_customer_onboarding: {"ssn_key": SSN_KEY},
    conversion.stream_unfit_values: {"ssn_key": SSN_KEY},
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_batches_and_crashes_do_not_change_the_result(
    spark, tmp_path, monkeypatch, stream
):
    sql, sort_keys = STREAMS[stream]
    tables = generate_dense_tables(seed=2)
    files = {
        name: split_into_deliveries(tables[name], sort_key)
        for name, sort_key in sort_keys.items()
    }
    files |= {
        name: with_future_and_late_requests(files[name])
        for name, sort_key in sort_keys.items()
        if sort_key is arrival_order
    }
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        tables | {name: parts[0] for name, parts in files.items()},
    )

    def run(trigger=ONE_FILE_PER_BATCH):
        return stream(
            spark,
            Bank(spark, extracts_dir, tmp_path / "warehouse"),
            pace=trigger,
            **OPTIONS.get(stream, {}),
        )

    run_with_commit_failure(monkeypatch, run, after_commit=True)
    for name, parts in files.items():
        for part in parts[1:]:
            append_extract_file(extracts_dir, name, part)
    run_with_commit_failure(monkeypatch, run, after_commit=False)
    expected = run_sql(sql, extracts_dir)
    assert expected.num_rows
    actual = run().toArrow()
    if stream is postings.stream_customer_onboarding:
        # Customer IDs are assigned on insert, so they depend on batch boundaries.
        ids = actual["customer_id"].to_pylist()
        assert len(set(ids)) == len(ids) and min(ids) > max(
            row["cust_id"] for row in tables["customers"]
        )
        assert_same_rows(actual.drop("customer_id"), expected.drop("customer_id"))
    else:
        assert_same_rows(actual, expected)
    shutil.rmtree(tmp_path / "warehouse" / "_streams")
    assert_same_rows(run(AVAILABLE_NOW), actual)


def test_cash_events_are_buffered_for_ordering_and_late_events_are_reported(
    spark, bank_of
):
    def run(feed_ends):
        result = postings.stream_vault_holdings(
            spark, bank, timedelta(minutes=60), feed_ends
        )
        return values(result, "transaction_id", "outcome", "holdings_amount")

    withdrawal = event(
        1, "Withdrawal", 30, service_date=timestamp_at(50), recorded_at=timestamp_at(50)
    )
    bank = bank_of(branches=[branch("B1", 10000)], cash_transactions=[withdrawal])
    assert run(feed_ends=False) == [(1, "below_floor", None)]
    assert bank[cash.CASH_LOG].isEmpty()
    on_time_deposit = event(
        2, "Deposit", 100, service_date=timestamp_at(40), recorded_at=timestamp_at(100)
    )
    late_deposit = event(
        3, "Deposit", 100, service_date=timestamp_at(40), recorded_at=timestamp_at(101)
    )
    append_extract_file(
        bank.extracts, CASH, [on_time_deposit, late_deposit, withdrawal]
    )
    assert run(feed_ends=False) == [
        (1, "posted", 10070),
        (2, "posted", 10100),
        (3, "late", None),
    ]
    assert values(bank[cash.CASH_LOG], "transaction_id") == [3]
    append_extract_file(bank.extracts, CASH, [event(121, "Deposit", 1)])
    expected = [
        (1, "posted", 10070),
        (2, "posted", 10100),
        (3, "late", None),
        (121, "posted", 10071),
    ]
    assert run(feed_ends=False) == expected
    assert values(bank[cash.CASH_LOG], "transaction_id") == [1, 2, 3]
    assert run(feed_ends=True) == expected
    assert values(bank["vaults"], "holdings_amount") == [10071]
    assert values(bank["rejected_cash_events"], "transaction_id", "reason") == [
        (3, "late")
    ]


def test_future_dated_cash_events_do_not_advance_watermark_or_get_dropped(
    spark, bank_of, group_rows
):
    def run():
        with group_rows(4):
            return values(
                postings.stream_vault_holdings(spark, bank, timedelta(minutes=60)),
                "outcome",
            )

    next_year = timestamp_at(365 * 24 * 60)
    future_events = [
        event(20, "Deposit", 1, recorded_at=next_year),
        event(21, "Deposit", 1, service_date=next_year),
    ]
    bank = bank_of(
        branches=[branch("B1", 10000)],
        cash_transactions=[event(n, "Withdrawal", 1) for n in range(1, 11)]
        + future_events,
    )
    assert run() == ["below_floor"] * 10 + ["late", "posted"]
    state_df = spark.read.format("statestore").load(
        checkpoint_path(bank, "vault_holdings")
    )
    assert max(len(group.value.groupState.rows) for group in state_df.collect()) == 4
    append_extract_file(
        bank.extracts,
        CASH,
        [
            event(30, "Deposit", 10, service_date=timestamp_at(0)),
            event(500, "Deposit", 1),
        ],
    )
    assert run() == ["late"] + ["posted"] * 13
    append_extract_file(bank.extracts, CASH, [event(31, "Deposit", 5)])
    assert run() == ["late"] + ["posted"] * 14
    assert values(bank["vaults"], "holdings_amount") == [10005]


def test_backlog_is_posted_in_order_with_buffered_events_and_bypasses_state_store(
    spark, bank_of, monkeypatch
):
    def run():
        result = postings.stream_vault_holdings(spark, bank, timedelta(minutes=60))
        return values(result, "transaction_id", "holdings_amount")

    bank = bank_of(
        branches=[branch("B1", 10000)],
        cash_transactions=[event(1, "Deposit", 5), event(300, "Deposit", 50)],
    )
    run_with_commit_failure(monkeypatch, run, after_commit=False)
    append_extract_file(
        bank.extracts,
        CASH,
        [
            event(301, "Deposit", 1, service_date=timestamp_at(290)),
            event(600, "Deposit", 100),
        ],
    )
    expected_holdings = [(1, 10005), (300, 10056), (301, 10006), (600, 10156)]
    assert run() == expected_holdings
    first_batch_state_df = (
        spark.read.format("statestore")
        .option("batchId", 0)
        .load(checkpoint_path(bank, "vault_holdings"))
    )
    assert [
        len(group.value.groupState.rows) for group in first_batch_state_df.collect()
    ] == [1]
    append_extract_file(
        bank.extracts, CASH, [event(610, "Withdrawal", 150), event(900, "Deposit", 2)]
    )
    assert run() == [*expected_holdings, (610, 10006), (900, 10008)]
    assert values(bank["vaults"], "holdings_amount") == [10006]


def test_late_login_merges_two_bursts_into_one_alert(spark, bank_of):
    def collect_alerts():
        result = monitors.stream_failed_login_bursts(spark, bank, least_failures=2)
        return values(result, "first_failure", "last_failure", "failures")

    bank = bank_of(
        online_banking_logins=[
            login(minute, 1, minute) for minute in (0, 1, 100, 110, 130, 140)
        ]
    )
    assert len(collect_alerts()) == 3
    append_extract_file(bank.extracts, LOGINS, [login(120, 1, 120)])
    assert collect_alerts() == [
        (naive_timestamp_at(0), naive_timestamp_at(1), 2),
        (naive_timestamp_at(100), naive_timestamp_at(140), 5),
    ]


def test_stream_resumes_after_batch_run(spark, bank_of):
    bank = bank_of(
        customers=[customer(1)],
        accounts=[account(1, 1, 100)],
        credit_cards=[card(1, 1, 500)],
        payment_requests=[payment(1, 1, 1, 1, 40)],
    )
    payments.post_card_payments(spark, bank)
    append_extract_file(bank.extracts, PAYMENTS, [payment(2, 1, 1, 1, 40)])
    outcomes_df = postings.stream_card_payments(spark, bank)
    assert values(outcomes_df, "outcome", "account_balance") == [
        ("posted", 60),
        ("posted", 20),
    ]
    assert values(bank["card_payment_audit"], "request_id") == [1, 2]


def test_batch_is_reprocessed_after_concurrent_commit(spark, bank_of, monkeypatch):
    bank = bank_of(
        customers=[customer(1)],
        accounts=[account(1, 1, 100)],
        credit_cards=[card(1, 1, 500)],
        payment_requests=[payment(1, 1, 1, 1, 40), payment(9, 1, 1, 1, 5)],
        change_requests=[
            request(1, "update_account", {"account_balance": "10"}, account_id=1)
        ],
    )
    original_record_replay = judging.record_replay

    def record_with_concurrent_commit(*args):
        original_record_replay(*args)
        monkeypatch.undo()
        update_accounts(spark, Bank(spark, bank.extracts, bank.warehouse.folder.path))

    monkeypatch.setattr(judging, "record_replay", record_with_concurrent_commit)
    outcomes_df = postings.stream_card_payments(spark, bank)
    assert values(outcomes_df, "outcome") == ["insufficient_funds", "posted"]


def test_out_of_order_account_opening_reverts_customer_deletion(spark, bank_of):
    bank = bank_of(
        customers=[customer(1)],
        change_requests=[request(5, "delete_customer", customer_id=1)],
    )
    assert values(postings.stream_change_guards(spark, bank), "outcome") == ["deleted"]
    assert bank["customers"].isEmpty()
    open_request = request(
        6,
        "open_account",
        {"account_type": "Business"},
        customer_id=1,
        requested_at=timestamp_at(0),
    )
    append_extract_file(bank.extracts, CHANGES, [open_request])
    assert values(postings.stream_change_guards(spark, bank), "outcome") == [
        "still_referenced",
        "opened",
    ]
    assert values(bank["customers"], "cust_id") == [1]


def test_checkpoint_loss_does_not_skip_or_duplicate_rows(spark, bank_of, tmp_path):
    bank = bank_of(online_banking_logins=[login(1, 1, 0)])
    postings.stream_failed_login_audit(spark, bank)
    shutil.rmtree(tmp_path / "warehouse" / "_streams")
    append_extract_file(bank.extracts, LOGINS, [login(2, 1, 5)])
    assert values(postings.stream_failed_login_audit(spark, bank), "login_id") == [1, 2]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / f"{LOGINS}.parquet").mkdir()
    bank = Bank(spark, tmp_path, tmp_path / "warehouse")
    assert monitors.stream_failed_login_bursts(spark, bank, least_failures=1).isEmpty()
    append_extract_file(tmp_path, LOGINS, [login(1, 1, 0)])
    assert values(
        monitors.stream_failed_login_bursts(spark, bank, least_failures=1), "failures"
    ) == [1]
