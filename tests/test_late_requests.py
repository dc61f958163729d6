"""Test which records are reprocessed, corrected or left unchanged when requests arrive late."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerloom import Bank
from ledgerloom.jobs.accounts import update_accounts
from ledgerloom.jobs.requests import ARGUMENTS, read_outcome_log
from ledgerloom.plans.load import compact_table
from ledgerloom.policy import FIRST_LIVE_ID, REJECTION_MESSAGES
from ledgerloom.streaming import journal, live, postings
from ledgerloom.streaming.journal import JOURNAL
from tests.crowded_bank import generate_dense_tables
from tests.one_by_one import SequentialBank
from tests.rows import (
    FIRST_DELIVERY,
    SSN_KEY,
    account,
    timestamp_at,
    branch,
    card,
    customer,
    append_extract_file,
    new_card,
    new_customer,
    payment,
    read_extracts,
    request,
    values,
    write_extracts,
)

CHANGES, PAYMENTS = FEEDS = "change_requests", "payment_requests"
AUDITS = (
    "new_customer_audit",
    "minimum_balance_audit",
    "blocked_card_audit",
    "card_payment_audit",
    "loan_score_audit",
)
MINUTES_PER_DAY = 24 * 60


def get_recorded_outcomes(bank):
    outcomes = [
        ((request_type, request_id), outcome)
        for request_type in ARGUMENTS
        for request_id, outcome in values(
            read_outcome_log(bank, request_type), "request_id", "outcome"
        )
    ]
    assert len(outcomes) == len(dict(outcomes))
    return dict(outcomes)


def assert_matches_sequential(bank):
    """Run the live stream and assert that its state matches a reference model that processes requests in order."""
    standings = live.stream_live_bank(bank.spark, bank, ssn_key=SSN_KEY)
    expected = SequentialBank(read_extracts(bank.extracts), first_id=FIRST_LIVE_ID)

    def filter_by_outcome(*outcomes):
        return sorted(
            (*key, outcome)
            for key, outcome in expected.outcomes.items()
            if outcome in outcomes
        )

    def normalize_generated_ids(rows):
        return Counter((min(key, FIRST_LIVE_ID), *rest) for key, *rest in rows)

    assert get_recorded_outcomes(bank) == expected.outcomes
    for name, rows in (
        ("customers", expected.customers),
        ("accounts", expected.accounts),
        ("credit_cards", expected.cards),
    ):
        columns = [column for column in bank[name].columns if column != "cust_ssn"]
        actual = values(bank[name], *columns)
        assert normalize_generated_ids(actual) == normalize_generated_ids(
            map(row.get, columns) for row in rows.values()
        )
        assert len({row[0] for row in actual}) == len(actual)
    assert values(
        bank["rejected_requests"], "request_type", "request_id", "reason"
    ) == filter_by_outcome(*REJECTION_MESSAGES)
    assert values(
        bank["blocked_card_audit"],
        "request_type",
        "request_id",
        "card_id",
        "old_status",
    ) == sorted(expected.blocks)
    assert sorted(values(bank["loan_score_audit"], "request_id", "la_score")) == sorted(
        expected.scores.items()
    )
    for audit_table, outcome in (
        ("card_payment_audit", "posted"),
        ("new_customer_audit", "added"),
        ("minimum_balance_audit", "below_minimum"),
    ):
        assert sorted(values(bank[audit_table], "request_id")) == [
            request_id for _, request_id, _ in filter_by_outcome(outcome)
        ]
    assert Counter(map(tuple, standings.collect())) == expected.standings()
    return expected.outcomes


def audit_rows(bank):
    return Counter(
        (name, row)
        for name in AUDITS
        for (row,) in bank[name].selectExpr("to_json(struct(*))").collect()
    )


def test_out_of_order_requests_match_sequential_processing(spark, tmp_path, group_rows):
    tables = generate_dense_tables(seed=3)
    shuffled = {
        feed: Random(3).sample(tables[feed], len(tables[feed])) for feed in FEEDS
    }
    folder = write_extracts(
        tmp_path / "extracts",
        tables | {feed: rows[::3] for feed, rows in shuffled.items()},
    )
    bank = Bank(spark, folder, tmp_path / "warehouse")
    live.stream_live_bank(spark, bank, ssn_key=SSN_KEY)
    for batch, row_limit in ((1, 10_000), (2, 60)):
        before = audit_rows(bank)
        for feed, rows in shuffled.items():
            append_extract_file(folder, feed, rows[batch::3])
        with group_rows(row_limit):
            assert_matches_sequential(bank)
        corrections = values(
            bank["audit_corrections"].filter(f"run = {batch + 1}"),
            "audit_table",
            "overturned_row",
        )
        assert corrections and Counter(corrections) == before - audit_rows(bank)


def test_late_card_block_restores_deleted_customer_and_reverts_dependent_requests(
    bank_of,
):
    bank = bank_of(
        branches=[branch()],
        customers=[customer(1), customer(2), customer(3)],
        accounts=[account(1, 2, 100)],
        credit_cards=[card(1, 1, 50), card(3, 3, 50, status=" active")],
        change_requests=[
            request(2, "delete_customer", customer_id=1),
            request(3, "add_customer", new_customer("c1@bank.test", "shared")),
            request(4, "add_customer", new_customer("other@bank.test", "shared")),
            request(
                5,
                "issue_card",
                new_card("card-1", outstanding_balance="70"),
                customer_id=2,
                card_id=7,
            ),
            request(7, "update_card", {"credit_limit": "10"}, card_id=3),
        ],
        payment_requests=[payment(6, 2, 1, 7, 30)],
    )
    live.stream_live_bank(bank.spark, bank, ssn_key=SSN_KEY)
    late_requests = [
        request(
            8,
            "update_card",
            {"credit_limit": "10"},
            card_id=1,
            requested_at=timestamp_at(1),
        ),
        request(9, "delete_customer", customer_id=3, requested_at=timestamp_at(1)),
    ]
    append_extract_file(bank.extracts, CHANGES, late_requests)
    assert_matches_sequential(bank)
    assert sorted(
        values(
            live.overturned_decisions(bank.spark, bank),
            "request_id",
            "old_outcome",
            "new_outcome",
        )
    ) == [
        (2, "deleted", "still_referenced"),
        (3, "added", "duplicate"),
        (4, "duplicate", "added"),
        (5, "issued", "duplicate"),
        (6, "posted", "not_owner"),
        (7, "blocked", "unknown_card"),
    ]
    assert values(bank["customers"], "cust_id") == [1, 2, FIRST_LIVE_ID + 1]
    # Search for the dummy SSN shared by all new customers in the tests.
    files = Path(bank.warehouse.folder.path).rglob("*.parquet")
    assert not any(
        "000-00-0001" in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )


@pytest.fixture
def two_payers(bank_of):
    return bank_of(
        customers=[customer(1), customer(2)],
        accounts=[account(1, 1, 100), account(2, 2, 100)],
        credit_cards=[card(1, 1, 500), card(2, 2, 500)],
        payment_requests=[
            payment(1, 1, 1, 1, 10, requested_at=timestamp_at(-40 * MINUTES_PER_DAY)),
            payment(2, 1, 1, 1, 20, requested_at=timestamp_at(-2)),
            payment(3, 1, 1, 1, 60, requested_at=timestamp_at(-1)),
            payment(4, 2, 2, 2, 60, requested_at=timestamp_at(365 * MINUTES_PER_DAY)),
        ],
    )


def test_payment_30_days_late_reprocesses_only_later_payments_of_same_customer(
    spark, two_payers
):
    bank = two_payers
    postings.stream_card_payments(spark, bank)
    compact_table(spark, bank, "accounts")
    append_extract_file(
        bank.extracts,
        PAYMENTS,
        [payment(5, 1, 1, 1, 50, requested_at=timestamp_at(-30 * MINUTES_PER_DAY))],
    )
    outcomes = values(
        postings.stream_card_payments(spark, bank), "outcome", "account_balance"
    )
    assert outcomes == [
        ("posted", 90),
        ("posted", 20),
        ("insufficient_funds", None),
        ("posted", 40),
        ("posted", 40),
    ]
    assert values(bank["accounts"], "account_balance") == [20, 40]
    assert values(bank[JOURNAL].filter("run = 2"), "request_id") == [2, 3, 5]

    # Audit rows that remain valid keep their ID and timestamp (the arrival time of their source file).
    first_arrival, second_arrival = (
        FIRST_DELIVERY.replace(tzinfo=None) + timedelta(seconds=offset)
        for offset in (0, 1)
    )
    audit = values(
        bank["card_payment_audit"], "transaction_id", "request_id", "posted_at"
    )
    assert audit == [
        (1, 1, first_arrival),
        (2, 2, first_arrival),
        (4, 4, first_arrival),
        (5, 5, second_arrival),
    ]
    ((overturned_row, corrected_at),) = values(
        bank["audit_corrections"], "overturned_row", "corrected_at"
    )
    assert (json.loads(overturned_row)["transaction_id"], corrected_at) == (
        3,
        second_arrival,
    )
    metric_columns = (
        "run",
        "new_requests",
        "dated_ahead",
        "longest_delay_seconds",
        "judged_again",
        "overturned",
    )
    assert values(live.request_timeliness(spark, bank), *metric_columns) == [
        (1, 4, 1, 70 * 86400, 0, 0),
        (2, 1, 0, 60 * 86400 + 1, 2, 1),
    ]


def test_on_time_requests_are_excluded_from_replay_dependency_search(
    spark, two_payers, monkeypatch
):
    bank = two_payers
    member_counts = []
    original_components = journal.components

    def spy_components(links):
        member_counts.append(links.select("member").distinct().count())
        return original_components(links)

    postings.stream_card_payments(spark, bank)
    # A lower ID at the last processed payment's timestamp counts as late. The redelivered payment is deduplicated.
    tied = [
        payment(0, 2, 2, 2, 50, requested_at=timestamp_at(365 * MINUTES_PER_DAY)),
        payment(4, 2, 2, 2, 60, requested_at=timestamp_at(365 * MINUTES_PER_DAY)),
    ]
    on_time = [
        payment(n, 2, 2, 2, 1, requested_at=timestamp_at(366 * MINUTES_PER_DAY + n))
        for n in range(10, 70)
    ]
    append_extract_file(bank.extracts, PAYMENTS, tied + on_time)
    monkeypatch.setattr(journal, "components", spy_components)
    balances = values(postings.stream_card_payments(spark, bank), "account_balance")
    assert balances == [50, 90, 70, 10, None, *range(49, -1, -1), *[None] * 10]
    assert member_counts == [2]


def test_write_by_another_job_is_preserved_and_limits_replay_only_for_that_customer(
    spark, two_payers
):
    bank = two_payers
    postings.stream_card_payments(spark, bank)
    append_extract_file(
        bank.extracts,
        CHANGES,
        [request(1, "update_account", {"account_balance": "1000"}, account_id=1)],
    )
    update_accounts(spark, bank)
    append_extract_file(
        bank.extracts,
        PAYMENTS,
        [
            payment(
                4 + n, n, n, n, 50, requested_at=timestamp_at(-30 * MINUTES_PER_DAY)
            )
            for n in (1, 2)
        ],
    )
    assert values(postings.stream_card_payments(spark, bank), "account_balance") == [
        90,
        70,
        10,
        None,
        950,
        50,
    ]
    append_extract_file(
        bank.extracts,
        PAYMENTS,
        [payment(7, 1, 1, 1, 1, requested_at=timestamp_at(-35 * MINUTES_PER_DAY))],
    )
    assert values(postings.stream_card_payments(spark, bank), "account_balance") == [
        90,
        70,
        10,
        None,
        949,
        50,
        999,
    ]
    assert values(bank["accounts"], "account_balance") == [949, 50]
    assert values(bank["audit_corrections"], "request_id") == [4]


def test_corrections_apply_across_streams_and_preserve_new_account_ids(spark, bank_of):
    payload = {"account_type": "Business", "account_balance": "100"}
    bank = bank_of(
        customers=[customer(1)],
        credit_cards=[card(1, 1, 50)],
        change_requests=[
            request(n, "open_account", payload, customer_id=1) for n in (1, 2)
        ],
        payment_requests=[payment(3, 1, 1, 1, 80)],
    )
    postings.stream_change_guards(spark, bank)
    assert values(postings.stream_card_payments(spark, bank), "outcome") == [
        "overpayment"
    ]
    append_extract_file(
        bank.extracts,
        CHANGES,
        [
            request(
                4,
                "update_card",
                {"outstanding_balance": "90"},
                card_id=1,
                requested_at=timestamp_at(0),
            )
        ],
    )
    postings.stream_card_blocks(spark, bank)
    assert values(read_outcome_log(bank, "pay_card"), "outcome") == ["posted"]
    assert values(bank["accounts"], "account_id", "account_balance") == [
        (1, 20),
        (2, 100),
    ]
    assert sorted(values(bank[JOURNAL].filter("run = 3"), "request_id")) == [2, 3, 4]
