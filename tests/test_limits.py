"""Test overriding the default thresholds with per-bank limits."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom import Bank, Limits, cli
from ledgerloom.jobs.guards import open_accounts
from ledgerloom.plans.close import end_of_day_close
from tests.rows import (
    account,
    application,
    branch,
    customer,
    event,
    request,
    values,
    write_extracts,
)


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    open_account_requests = [
        request(
            n,
            "open_account",
            {"account_type": "Savings", "account_balance": balance},
            customer_id=1,
        )
        for n, balance in enumerate(["1199.99", "1200"])
    ]
    tables = {
        "branches": [branch("B1", 10000)],
        "customers": [customer(1, credit_score=680)],
        "accounts": [account(1, 1, 200)],
        "loan_applications": [application(1, 1, 1000), application(2, 1, 1001)],
        "cash_transactions": [
            event(1, "Withdrawal", 2000),
            event(2, "Withdrawal", "0.01"),
        ],
        "change_requests": open_account_requests,
    }
    return write_extracts(tmp_path_factory.mktemp("limits"), tables)


def test_end_of_day_close_applies_custom_limits_in_every_stage(spark, extracts):
    bank = Bank(
        spark,
        extracts,
        limits=Limits(vault_floor=Decimal(8000), loan_pass_score=Decimal("0.5")),
    )
    assert values(
        end_of_day_close(spark, bank), "holdings_amount", "loans_accepted"
    ) == [(8000, 1)]


def test_rejected_account_opening_can_report_configured_minimum(spark, extracts):
    bank = Bank(
        spark,
        extracts,
        limits=Limits(minimum_opening_balance=Decimal(1200), state_true_minimum=True),
    )
    message = "Initial deposit must be at least $1,200.00 per account."
    assert values(open_accounts(spark, bank), "outcome", "message") == [
        ("below_minimum", message),
        ("opened", None),
    ]
    assert values(bank["rejected_requests"], "message") == [message]
    assert values(bank["minimum_balance_audit"], "action_description") == [message]


def test_cli_options_override_limits(spark, extracts, tmp_path):
    cli.main(
        [
            "review-loans",
            "--extracts",
            extracts,
            "--loan-pass-score",
            "0.5",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").sort_by("application_id")[
        "decision"
    ].to_pylist() == ["Accepted", "Declined"]
