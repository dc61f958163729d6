"""Test job outputs against hand-computed cases and verify that reruns are idempotent."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.crypto import decrypt_column
from ledgerloom.jobs import (
    accounts,
    cards,
    cash,
    customers,
    guards,
    loans,
    logins,
    payments,
)
from ledgerloom.policy import REJECTION_MESSAGES
from ledgerloom.sources.change import ChangeSet
from tests.comparison import assert_same_rows
from tests.rows import (
    SSN_KEY,
    account,
    application,
    timestamp_at,
    branch,
    card,
    customer,
    append_extract_file,
    deposit,
    event,
    login,
    money,
    new_card,
    new_customer,
    payment,
    request,
    values,
)


def run_twice(job, bank, **options):
    job(bank.spark, bank, **options)
    return job(bank.spark, bank, **options)


def test_rejected_withdrawal_does_not_affect_later_withdrawals(spark, bank_of):
    cases = [
        (event(1, "Withdrawal", 1500), "posted"),
        (event(2, "Withdrawal", "500.01"), "below_floor"),
        (event(3, "withdrawal ", 500), "posted"),
        (event(4, "Withdrawal", 10000), "below_floor"),
        (event(5, "Deposit", 10000), "amount_out_of_range"),
        (event(6, "Deposit", None), "amount_out_of_range"),
        (event(7, "Transfer", 1), "unsupported_type"),
        (event(8, "Deposit", 1, branch_id="B2"), "no_single_vault"),
        (event(9, "Withdrawal", 30, service_date=None), "posted"),
        (event(10, "Withdrawal", -70), "posted"),
    ]
    in_store_event = event(1, "Withdrawal", 15, channel="In-Store")
    feed = [row for row, _ in cases] * 2 + [in_store_event]
    bank = bank_of(
        branches=[branch("B1", 12000), branch("B2", 10000, 20000)],
        cash_transactions=feed,
    )
    assert values(run_twice(cash.post_atm_transactions, bank), "outcome") == [
        outcome for _, outcome in cases
    ]
    assert values(bank["vaults"], "holdings_amount") == [10040, 10000, 20000]
    assert values(bank["rejected_cash_events"], "transaction_id") == [2, 4, 5, 6, 7, 8]

    assert [
        tuple(row) for row in cash.post_branch_transactions(spark, bank).collect()
    ] == [("B1", 10, 10040, 10025, 1, 0)]
    audited = values(
        bank["branch_transaction_audit"], "method", "transaction_id", "payment_amount"
    )
    assert audited == [
        ("ATM", 1, 1500),
        ("ATM", 3, 500),
        ("ATM", 10, -70),
        ("ATM", 9, 30),
        ("In-Store", 1, 15),
    ]


@pytest.fixture
def paying_bank(bank_of):
    return bank_of(
        customers=[customer(1), customer(2)],
        accounts=[account(1, 1, 100, status="Closed"), account(2, 2, None)],
        credit_cards=[
            card(1, 1, 60),
            card(2, 1, 500, 400, status=" expired"),
            card(3, 2, None),
        ],
        payment_requests=[
            payment(n, *case)
            for n, case in enumerate(
                [
                    (1, 1, 1, 61),
                    (1, 1, 1, 60),
                    (1, 1, 1, 41),
                    (1, 1, 2, 15),
                    (1, 1, 2, 25),
                    (1, 1, 3, 0),
                    (2, 2, 3, 0),
                    (9, 9, 9, -1),
                ]
            )
        ],
    )


def test_payments_update_both_balances_and_block_card_once(paying_bank):
    bank = paying_bank
    result = run_twice(payments.post_card_payments, bank)
    assert values(
        result.filter("card_blocked"), "request_id", "account_balance", "card_balance"
    ) == [(3, 25, 485)]
    assert values(bank["accounts"], "account_balance") == [0, None]
    assert values(bank["credit_cards"], "outstanding_balance", "status") == [
        (0, "Active"),
        (460, "Blocked"),
        (None, "Active"),
    ]
    assert values(bank["card_payment_audit"], "request_id", "payment_amount") == [
        (1, 60),
        (3, 15),
        (4, 25),
        (6, 0),
    ]
    reason = "Outstanding Balance (485.00) exceeded Credit Limit (400.00)"
    assert values(bank["blocked_card_audit"], "card_id", "old_status", "reason") == [
        (2, "Expired", reason)
    ]
    rejections = {
        0: "overpayment",
        2: "insufficient_funds",
        5: "not_owner",
        7: "amount_out_of_range",
    }
    expected = [
        (request_id, code, REJECTION_MESSAGES[code])
        for request_id, code in rejections.items()
    ]
    assert (
        values(bank["rejected_requests"], "request_id", "reason", "message") == expected
    )


def test_run_is_not_published_when_reconciliation_fails(
    spark, paying_bank, monkeypatch
):
    original_update = ChangeSet.update

    def skip_account_updates(self, name, after, changed):
        if name != "accounts":
            original_update(self, name, after, changed)

    with monkeypatch.context() as patch, pytest.raises(
        payments.ReconciliationError, match="1 balances differ"
    ):
        patch.setattr(ChangeSet, "update", skip_account_updates)
        payments.payment_reconciliation(spark, paying_bank)
    assert not paying_bank.warehouse.tables

    report_df = payments.payment_reconciliation(spark, paying_bank)
    assert values(
        report_df.groupBy("side").agg(F.sum("amount_paid").alias("paid")), "paid"
    ) == [100, 100]
    assert_same_rows(payments.payment_reconciliation(spark, paying_bank), report_df)


def test_loan_reviews_get_unique_ids_and_are_recorded_once(spark, bank_of):
    bank = bank_of(
        customers=[customer(1)],
        accounts=[account(1, 1, 900)],
        loan_applications=[application(1, 1), application(2, 1)],
        change_requests=[
            request(n, "review_loan", application_id=app_id)
            for n, app_id in enumerate([1, 1, 7, None])
        ],
    )
    assert values(
        run_twice(loans.loan_status, bank), "application_id", "review_id"
    ) == [(1, 0), (1, 1), (2, None)]
    assert values(bank["rejected_requests"], "request_id", "reason") == [
        (n, "unknown_application") for n in (2, 3)
    ]
    run_twice(loans.review_loans, bank)
    loans.review_loans(spark, bank, now=datetime(2025, 4, 16))
    assert values(bank["loan_score_audit"], "score_id", "application_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 2),
    ]


def test_login_audit_ids_continue_from_previous_run(spark, bank_of):
    bank = bank_of(
        online_banking_logins=[
            login(5, 1, 0),
            login(6, 1, 0, "Success"),
            login(7, None, None, " FAILED"),
        ]
    )
    logins.audit_failed_logins(spark, bank)
    append_extract_file(
        bank.extracts,
        "online_banking_logins",
        [login(5, 1, 0), login(2, 3, 0, ip="junk")],
    )
    assert values(
        logins.audit_failed_logins(spark, bank),
        "audit_id",
        "login_id",
        "action_description",
    ) == [
        (1, 5, "Failed login from IP 192.0.2.1 for Customer ID: 1"),
        (2, 7, None),
        (3, 2, "Failed login from IP junk for Customer ID: 3"),
    ]


def test_onboarding_applies_defaults_and_stores_no_plaintext_ssn(spark, bank_of):
    # The key and the SSN are dummy test values.
    key, ssn = "test-key", "000-00-0001"
    cases = [
        (new_customer("a@bank.test", "1"), "added"),
        (new_customer("Á@BANK.TEST", "2"), "duplicate"),
        (new_customer("b@bank.test", "2", cust_status="closed "), "added"),
        (new_customer("c@bank.test", "phone-7"), "duplicate"),
        (new_customer("c@bank.test", "3", cust_last_name=None), "invalid"),
        (new_customer("c@bank.test", "3", branch_id="b1"), "unknown_branch"),
    ]
    feed = [request(n, "add_customer", payload) for n, (payload, _) in enumerate(cases)]
    bank = bank_of(branches=[branch()], customers=[customer(7)], change_requests=feed)
    assert values(
        run_twice(customers.onboard_customers, bank, ssn_key=key), "outcome"
    ) == [outcome for _, outcome in cases]
    added_df = bank["customers"].filter("cust_id > 7")
    stored = values(
        decrypt_column(added_df, "cust_ssn", key),
        "cust_id",
        "cust_last_name",
        "cust_status",
        "cust_ssn",
    )
    assert stored == [(8, "", "Active", ssn), (9, "", "Closed", ssn)]
    assert values(bank["new_customer_audit"], "customer_id", "email") == [
        (8, "a@bank.test"),
        (9, "b@bank.test"),
    ]
    assert not any(ssn in str(bank[name].collect()) for name in bank.warehouse.tables)
    assert set(values(customers.encrypt_ssn(spark, bank, key), "ssn_hex")) == {
        values(added_df, "cust_ssn")[0].hex().upper()
    }


def test_missing_ssn_has_null_ciphertext(spark, bank_of):
    # The last payload is intentionally truncated JSON.
    payloads = [{"cust_ssn": ""}, {"cust_ssn": None}, {}, None, '{"cust_ssn": "000"']
    bank = bank_of(
        change_requests=[
            request(n, "add_customer", payload) for n, payload in enumerate(payloads)
        ]
        * 2
    )
    assert [
        ssn_hex and len(ssn_hex)
        for ssn_hex in values(customers.encrypt_ssn(spark, bank, SSN_KEY), "ssn_hex")
    ] == [32, None, None, None, None]


def test_issue_cards_preserves_explicit_ids_and_generates_higher_ids(bank_of):
    bank = bank_of(
        customers=[customer(1)],
        credit_cards=[card(1, 1)],
        change_requests=[
            request(
                1, "issue_card", new_card("a", outstanding_balance="900"), customer_id=1
            ),
            request(
                2,
                "issue_card",
                new_card("b", outstanding_balance=None, status=None),
                customer_id=1,
                card_id=50,
            ),
            request(3, "issue_card", new_card("c"), customer_id=1, card_id=50),
            request(4, "issue_card", new_card("c"), customer_id=1),
        ],
    )
    assert values(run_twice(cards.issue_cards, bank), "outcome") == [
        "issued",
        "issued",
        "duplicate",
        "issued",
    ]
    stored = values(bank["credit_cards"], "card_id", "outstanding_balance", "status")
    assert stored == [
        (1, 0, "Active"),
        (50, None, None),
        (51, 900, "Active"),
        (52, 0, "Active"),
    ]


CARD_UPDATES = [
    request(n, "update_card", payload, card_id=1)
    for n, payload in enumerate(
        [
            {"outstanding_balance": "100"},
            {"credit_limit": "99.99"},
            {},
            {"status": "active"},
            {},
        ],
        1,
    )
]


def test_reactivated_overlimit_card_is_blocked_on_next_update(bank_of):
    bank = bank_of(
        credit_cards=[card(1, 4, 0, 100), card(2, 4, 900, 1, status="odd")],
        change_requests=CARD_UPDATES,
    )
    assert values(run_twice(cards.block_overlimit_cards, bank), "outcome") == [
        "updated",
        "blocked",
        "updated",
        "updated",
        "blocked",
    ]
    assert values(bank["credit_cards"], "credit_limit", "status") == [
        (money("99.99"), "Blocked"),
        (1, "odd"),
    ]
    assert values(
        bank["blocked_card_audit"], "request_id", "customer_id", "blocked_on"
    ) == [(2, 4, timestamp_at(2)), (5, 4, timestamp_at(5))]


def test_incremental_batch_closes_current_card_version(spark, bank_of):
    bank = bank_of(credit_cards=[card(1, 4, 0, 100)], change_requests=CARD_UPDATES[:2])
    cards.card_history(spark, bank)
    append_extract_file(bank.extracts, "change_requests", CARD_UPDATES[1:])
    append_extract_file(bank.extracts, "credit_cards", [card(2, 4)])
    assert values(
        run_twice(cards.card_history, bank),
        "card_id",
        "version",
        "valid_from",
        "valid_to",
        "status",
    ) == [
        (1, 0, None, timestamp_at(1), "Active"),
        (1, 1, timestamp_at(1), timestamp_at(2), "Active"),
        (1, 2, timestamp_at(2), timestamp_at(4), "Blocked"),
        (1, 3, timestamp_at(4), timestamp_at(5), "Active"),
        (1, 4, timestamp_at(5), None, "Blocked"),
        (2, 0, None, None, "Active"),
    ]


def test_rejected_account_opening_is_audited_with_rounded_amount(bank_of):
    cases = [
        ("Checking", "4999.99", 9),
        ("Savings", "5000", 1),
        ("Business", "1", 1),
        ("Business", "1", 9),
    ]
    feed = [
        request(
            n,
            "open_account",
            {"account_type": account_type, "account_balance": amount},
            customer_id=customer_id,
        )
        for n, (account_type, amount, customer_id) in enumerate(cases)
    ]
    bank = bank_of(
        customers=[customer(1)], accounts=[account(20, 1)], change_requests=feed
    )
    assert values(run_twice(guards.open_accounts, bank), "outcome") == [
        "below_minimum",
        "opened",
        "opened",
        "unknown_customer",
    ]
    assert values(bank["accounts"], "account_id", "account_balance") == [
        (20, 0),
        (21, 5000),
        (22, 1),
    ]
    assert values(bank["minimum_balance_audit"], "customer_id", "amount_recorded") == [
        (9, 5000)
    ]


def test_delete_cascades_to_cards_unless_customer_has_obligations_or_references(
    spark, bank_of
):
    today = datetime(2025, 4, 15).date()
    bank = bank_of(
        customers=[customer(n) for n in range(1, 7)],
        loan_applications=[application(1, 1)],
        fixed_deposits=[deposit(1, 2), deposit(2, 3, maturity_date=today)],
        online_banking_logins=[login(1, 4, 0)],
        credit_cards=[card(1, 5, 0, 1), card(2, 6), card(3, 6)],
        change_requests=[
            CARD_UPDATES[0],
            *(
                request(10 + n, "delete_customer", customer_id=min(n, 6))
                for n in range(1, 8)
            ),
        ],
    )
    cards.block_overlimit_cards(spark, bank)
    outcomes = values(
        run_twice(guards.delete_customers, bank), "outcome", "cards_deleted"
    )
    assert outcomes == [("has_obligations", 0)] * 2 + [("still_referenced", 0)] * 3 + [
        ("deleted", 2),
        ("unknown_customer", 0),
    ]
    assert values(bank["customers"], "cust_id") == [1, 2, 3, 4, 5]
    assert values(bank["credit_cards"], "card_id") == [1]
    assert bank["rejected_requests"].count() == 6


def test_account_updates_keep_latest_value_per_column(spark, bank_of):
    updates = [
        (1, {"account_balance": "7", "status": "closed"}),
        (1, {"account_balance": "8"}),
        (1, {"status": None}),
        (2, {}),
    ]
    feed = [
        request(n, "update_account", payload, account_id=acct_id)
        for n, (acct_id, payload) in enumerate(updates)
    ]
    bank = bank_of(
        accounts=[account(1, 1), account(2, 1, status="odd")], change_requests=feed
    )
    for expected_changed in (1, 0):
        result = accounts.update_accounts(spark, bank)
        assert values(result, "account_balance", "status", "updates_applied") == [
            (8, "Closed", 2),
            (0, "odd", 1),
        ]
        assert bank.warehouse.notes["accounts_changed"] == expected_changed
    assert values(bank["rejected_requests"], "request_id", "reason") == [(2, "invalid")]


def test_freeze_and_unfreeze_report_affected_account_counts(spark, bank_of):
    cases = [
        ("Business", "999.99", "Active"),
        ("Business", 1000, "Active"),
        ("Savings", 1, "Active"),
        ("Investment", 1000, "account frozen"),
    ]
    bank = bank_of(
        accounts=[
            account(n, 1, balance, account_type=kind, status=status)
            for n, (kind, balance, status) in enumerate(cases)
        ]
    )
    for expected_frozen in (1, 0):
        accounts.freeze_risky_accounts(spark, bank)
        assert bank.warehouse.notes["accounts_frozen"] == expected_frozen
    assert values(
        accounts.unfreeze_accounts(spark, bank, recovered_only=True), "recovered"
    ) == [None, None, None, True]
    assert values(accounts.unfreeze_accounts(spark, bank), "recovered") == [
        False,
        None,
        None,
        None,
    ]
    assert (
        bank.warehouse.notes["accounts_unfrozen"] == 1
        and values(bank["accounts"], "status") == ["Active"] * 4
    )


def test_deleted_customer_and_card_ids_are_not_reused(spark, bank_of):
    bank = bank_of(
        branches=[branch()],
        customers=[customer(1), customer(2)],
        credit_cards=[card(6, 1), card(7, 2)],
        change_requests=[
            request(1, "delete_customer", customer_id=2),
            request(2, "add_customer", new_customer("new@bank.test", "p")),
            request(3, "issue_card", new_card("new"), customer_id=1),
        ],
    )
    assert values(guards.delete_customers(spark, bank), "outcome") == ["deleted"]
    assert values(
        customers.onboard_customers(spark, bank, ssn_key=SSN_KEY), "cust_id"
    ) == [3]
    assert values(cards.issue_cards(spark, bank), "card_id") == [8]


def test_onboarding_to_warehouse_requires_explicit_ssn_key(spark, bank_of):
    with pytest.raises(ValueError, match="ssn_key"):
        customers.onboard_customers(spark, bank_of())


def test_max_long_card_id_in_update_does_not_break_card_issuance(spark, bank_of):
    invalid_request = request(
        1, "update_card", {"credit_limit": "1"}, card_id=2**63 - 1
    )
    issue_request = request(2, "issue_card", new_card("new"), customer_id=1)
    bank = bank_of(
        customers=[customer(1)],
        credit_cards=[card(6, 1)],
        change_requests=[invalid_request, issue_request],
    )
    assert values(cards.issue_cards(spark, bank), "outcome") == ["issued"]
