"""Check results for one customer and one vault against hand-calculated values. The customer data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.jobs import cash, loans, payments
from ledgerloom.reports import metrics, standard, views
from tests.rows import (
    account,
    application,
    branch,
    card,
    customer,
    deposit,
    event,
    money,
    payee,
    payment,
    values,
    write_extracts,
)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    tables = {
        "branches": [branch("B1", "15000.00")],
        "customers": [customer(4, credit_score=682, cust_birth_date=date(2004, 9, 1))],
        "accounts": [
            account(4, 4, "450.75"),
            account(5, 4, "14185.50", account_type="Business", status="Closed"),
            account(6, 4, "20000.00"),
            account(7, 4, "7096.02"),
        ],
        "account_beneficiaries": [
            payee(n, 5 + n // 2, name=f"Payee {n}") for n in range(6)
        ],
        "credit_cards": [card(7, 4, "286.02"), card(31, 4, "16011.88", limit=20000)],
        "fixed_deposits": [
            deposit(4, 4, "9687.91", "5.99"),
            deposit(5, 4, "13228.63"),
            deposit(6, 4, "21666.47"),
        ],
        "loan_applications": [
            application(5, 4, "151120.21"),
            application(12, 4, "32330.28"),
        ],
        "payment_requests": [payment(1, 4, 5, 7, 500), payment(2, 4, 5, 31, 500)],
        "cash_transactions": [
            event(1, "Withdrawal", "3501.11"),
            event(2, "Withdrawal", "2980.88"),
            event(3, "Deposit", "2840.45"),
            event(4, "Withdrawal", "2554.51"),
            event(5, "Withdrawal", "4255.40"),
        ],
    }
    return write_extracts(tmp_path_factory.mktemp("example"), tables)


@pytest.mark.parametrize(
    ("report", "figures"),
    [
        (
            standard.customer_balance_summary,
            {"total_accounts": 4, "total_account_balance": "$ 41732.27"},
        ),
        (
            standard.high_card_debt,
            {"total_debt": money("16011.88"), "number_of_accounts": 1},
        ),
        (standard.customer_total_balance, {"total_balance": money("303528.85")}),
        (standard.customer_total_balance, {"corrected_balance": money("86315.28")}),
        (
            views.customer_account_overview,
            {"total_balance": money("83013.79"), "number_of_beneficiaries": 6},
        ),
        (
            metrics.debt_to_liquidity,
            {"debt_to_liquidity": 0.781069, "corrected_ratio": 0.390535},
        ),
        (metrics.active_deposit_total, {"total_fd_balance": money("44583.01")}),
    ],
)
def test_customer_report_values(spark, example, report, figures):
    assert report(spark, example).select(*figures).toArrow().to_pylist() == [figures]


def test_deposit_apr_return(spark, example):
    assert values(
        metrics.deposit_annual_return(spark, example), "fixeddeposits_id", "apr_return"
    )[0] == (4, 581.2746)


def test_loan_scores_and_decisions(spark, example):
    actual = values(loans.review_loans(spark, example), "la_score", "decision")
    assert actual == [(Decimal("0.5393"), "Declined"), (Decimal("1.0466"), "Accepted")]


def test_rejects_overpayment_then_posts_payment_from_closed_account(spark, example):
    actual = values(
        payments.post_card_payments(spark, example),
        "outcome",
        "account_balance",
        "card_balance",
    )
    assert actual == [
        ("overpayment", None, None),
        ("posted", money("13685.50"), money("15511.88")),
    ]


def test_vault_running_balance_excludes_rejected_withdrawals(spark, example):
    actual = values(cash.post_atm_transactions(spark, example), "holdings_amount")
    assert actual == [
        money("11498.89"),
        None,
        money("14339.34"),
        money("11784.83"),
        None,
    ]
