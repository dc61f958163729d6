"""Test reports and streams against hand-computed rows, covering nulls, ties and boundary values."""

from datetime import date

import pytest

from ledgerloom.jobs import cash, loans, payments
from ledgerloom.plans import audit_trail
from ledgerloom.reports import portfolio, previews, standard
from ledgerloom.streaming import monitors, postings
from tests.rows import (
    SSN_KEY,
    account,
    application,
    timestamp_at,
    branch,
    card,
    customer,
    deposit,
    event,
    login,
    money,
    new_customer,
    payment,
    request,
    ticket,
    values,
    naive_timestamp_at,
)

MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)
MIDNIGHT = timestamp_at(24 * 60)


def rows(df):
    return values(df, *df.columns)


@pytest.fixture
def holders(bank_of):
    """Build a bank where customer 1 has every product type, 2 has nulls, 3 has no account, and 9 does not exist."""
    return bank_of(
        branches=[branch()],
        customers=[customer(1), customer(2, cust_first_name=None), customer(3)],
        accounts=[
            account(1, 1, "999.99"),
            account(2, 1, 1000),
            account(3, 2, None),
            account(4, 9, -1),
        ],
        credit_cards=[
            card(1, 1, 50, 50),
            card(2, 2, None),
            card(3, 3, 100, 50, card_type=None),
            card(4, 9),
        ],
        fixed_deposits=[
            deposit(
                1, 1, "12.50", "1", maturity_date=date(2025, 4, 16), status=" active"
            ),
            deposit(2, 1, 100, maturity_date=date(2025, 4, 15)),
            deposit(3, 9, 200, None, maturity_date=date(2025, 5, 1)),
            deposit(4, 3, None, maturity_date=None),
        ],
        loan_applications=[
            application(1, 1, "1999.99"),
            application(2, 1, 0),
            application(3, 2),
            application(4, 3),
        ],
        service_tickets=[
            *(
                ticket(n, 1, status=status)
                for n, status in enumerate(["Open", " in progress", "Closed", None])
            ),
            ticket(4, 3, status="Open"),
            ticket(5, 4, status="Open"),
        ],
        online_banking_logins=[
            login(1, 1, 9),
            login(1, 1, 9),
            login(2, 1, 5, "Success"),
            login(3, 1, None, "Success"),
        ],
        change_requests=[
            request(n, "review_loan", application_id=app_id)
            for n, app_id in enumerate([1, 2, 3, None])
        ],
    )


@pytest.fixture
def movements(bank_of):
    return bank_of(
        branches=[branch("B1", 10010)],
        customers=[customer(1)],
        accounts=[account(1, 1, 100)],
        credit_cards=[card(1, 1, 500)],
        cash_transactions=[
            *[event(1, "Withdrawal", 10)] * 2,
            event(2, "Withdrawal", 4),
            event(2, "Deposit", 7, channel="In-Store"),
            event(3, "Deposit", None, service_date=MIDNIGHT, recorded_at=MIDNIGHT),
            event(4, "Deposit", 1, service_date=None),
        ],
        payment_requests=[
            payment(1, 1, 1, 1, 60, requested_at=timestamp_at(60)),
            payment(2, 1, 1, 1, 41, requested_at=timestamp_at(60)),
            payment(3, 1, 1, 1, 40, requested_at=MIDNIGHT),
        ],
        online_banking_logins=[
            login(n, 1, minute) for n, minute in enumerate([-1, 0, 60, 61, None])
        ],
    )


def test_open_tickets_by_customer(spark, holders):
    assert rows(standard.open_tickets_by_customer(spark, holders)) == [
        (1, "Ana No1", 1, 2),
        (2, None, 1, 1),
    ]


def test_loan_applicant_profile(spark, holders):
    balance = money("1999.99")
    profiles = [
        (1, "Ana No1", 680, 1, balance, balance),
        (1, "Ana No1", 680, 2, 0, balance),
        (2, None, 680, 3, 1000, None),
    ]
    assert rows(previews.loan_applicant_profile(spark, holders)) == profiles
    assert (
        rows(previews.loan_applicant_profile(spark, holders, application_id=2))
        == profiles[1:2]
    )


def test_card_payment_options(spark, holders):
    options = [
        (1, 1, 50, 1, money("999.99")),
        (1, 1, 50, 2, 1000),
        (2, 2, None, 3, None),
    ]
    assert rows(previews.card_payment_options(spark, holders)) == options


def test_undeletable_customers(spark, holders):
    assert rows(previews.undeletable_customers(spark, holders)) == [
        (1, n, 1, "Active", date(2025, 4, 16)) for n in (1, 2)
    ]


def test_low_balance_accounts(spark, holders):
    assert values(previews.low_balance_accounts(spark, holders), "account_id") == [1, 4]


def test_customer_financial_profile(spark, holders):
    assert rows(portfolio.customer_financial_profile(spark, holders)) == [
        (
            1,
            money("1999.99"),
            money("112.50"),
            50,
            money("2062.49"),
            money("1999.99"),
            2,
            1,
            naive_timestamp_at(5),
        ),
        (2, 0, 0, 0, 0, 1000, 1, 0, None),
        (3, 0, 0, 100, -100, 1000, 0, 0, None),
    ]


def test_loan_approval_summary(spark, holders):
    assert rows(loans.loan_approval_summary(spark, holders)) == [
        (date(2025, 2, 1), "Home", 4, 1, 2, money("1999.99"), 0)
    ]


def test_card_exposure_by_branch(spark, holders):
    assert rows(portfolio.card_exposure_by_branch(spark, holders)) == [
        ("bank", None, None, 2, 1, 150, 100, 150.0),
        ("branch", "B1", None, 2, 1, 150, 100, 150.0),
        ("type", "B1", "Other", 1, 1, 100, 50, 200.0),
        ("type", "B1", "Visa", 1, 0, 50, 50, 100.0),
    ]


def test_deposit_maturity_ladder(spark, holders):
    assert rows(portfolio.deposit_maturity_ladder(spark, holders)) == [
        (date(2025, 4, 1), 1, money("12.50"), money("0.13"), money("12.50")),
        (date(2025, 5, 1), 1, 200, 0, money("212.50")),
    ]


def test_top_debtors_breaks_ties_by_customer_id(spark, bank_of):
    cards = [
        *(card(n, n, "5000.01") for n in range(1, 13)),
        card(20, 12, 6000),
        card(21, 11, 5000),
        card(22, 1, None),
    ]
    bank = bank_of(
        branches=[branch()],
        customers=[customer(n) for n in range(1, 13)],
        credit_cards=cards,
    )
    tied = [("B1", n + 1, n, money("5000.01")) for n in range(1, 10)]
    assert rows(portfolio.top_debtors_by_branch(spark, bank)) == [
        ("B1", 1, 12, money("11000.01")),
        *tied,
    ]


def test_vault_daily_statement(spark, movements):
    assert rows(cash.vault_daily_statement(spark, movements)) == [
        ("B1", None, 10007, 1, 0, 0, 10008),
        ("B1", MARCH_1, 10010, 7, 10, 1, 10007),
        ("B1", MARCH_2, 10007, 0, 0, 1, 10007),
    ]


def test_vault_shortfalls(spark, movements):
    assert rows(cash.vault_shortfalls(spark, movements)) == [
        ("B1", 10, 9996, timestamp_at(2), 4)
    ]


def test_account_daily_statement(spark, movements):
    statement = payments.account_daily_statement(spark, movements)
    assert rows(statement) == [
        (1, 1, MARCH_1, 100, 1, 60, 40),
        (1, 1, MARCH_2, 40, 1, 40, 0),
    ]


def test_refusal_summary(spark, movements):
    assert rows(audit_trail.refusal_summary(spark, movements)) == [
        (MARCH_1, "ATM", "below_floor", False, 1),
        (MARCH_1, "pay_card", "insufficient_funds", False, 1),
        (MARCH_2, "ATM", "amount_out_of_range", False, 1),
    ]


def test_stream_atm_branch_totals(spark, movements):
    totals = monitors.stream_atm_branch_totals(spark, movements)
    assert rows(totals) == [
        ("B1", MARCH_1, "Withdrawal", 2, 14),
        ("B1", MARCH_2, "Deposit", 1, None),
    ]


def test_stream_payments_after_failed_logins(spark, movements):
    flagged = monitors.stream_payments_after_failed_logins(spark, movements)
    assert rows(flagged) == [
        (1, 1, 60, 2, naive_timestamp_at(60)),
        (2, 1, 41, 2, naive_timestamp_at(60)),
    ]


def test_stream_loan_reviews(spark, holders):
    assert rows(postings.stream_loan_reviews(spark, holders)) == [
        (0, 1, money("0.9"), "Accepted"),
        (1, 2, 0, "Declined"),
        (2, 3, None, "Declined"),
        (3, None, None, "unknown_application"),
    ]


def test_stream_card_blocks(spark, bank_of):
    balances = ["100", "100.01", "200"]
    updates = [
        request(n, "update_card", {"outstanding_balance": balance}, card_id=1)
        for n, balance in enumerate(balances)
    ]
    updates.append(request(3, "update_card", {"credit_limit": "1"}, card_id=2))
    bank = bank_of(
        credit_cards=[card(1, 4, 0, 100), card(2, 4, 5, status=None)],
        change_requests=updates * 2,
    )
    reason = "Outstanding Balance (100.01) exceeded Credit Limit (100.00)"
    assert rows(postings.stream_card_blocks(spark, bank)) == [
        (1, 1, 4, timestamp_at(1), reason)
    ]


def test_stream_customer_onboarding(spark, bank_of):
    payloads = [
        new_customer("é@bank.test", "1"),
        new_customer("E@bank.test", "2"),
        new_customer(None, "3"),
    ]
    tied = [
        request(n, "add_customer", payload, requested_at=timestamp_at(0))
        for n, payload in enumerate(payloads)
    ]
    bank = bank_of(
        branches=[branch()], customers=[customer(7)], change_requests=tied[::-1]
    )
    assert rows(postings.stream_customer_onboarding(spark, bank, SSN_KEY)) == [
        (0, 8, "", "", "é@bank.test", "1")
    ]
