"""Tests for the single insert path: constraints, the minimum balance check and insert auditing."""

from datetime import date, datetime

from ledgerloom.jobs import customers, inserts, logins
from tests.rows import (
    SSN_KEY,
    account,
    timestamp_at,
    branch,
    customer,
    login,
    payee,
    ticket,
    values,
)


def test_inserts_get_first_matching_outcome_and_are_idempotent(spark, bank_of):
    bank = bank_of(
        branches=[branch()],
        customers=[
            customer(1, cust_email="zoé@bank.test"),
            customer(2, cust_email="ZOE@bank.test"),
            customer(3, credit_score=299, branch_id="B9"),
            customer(4, branch_id="B9"),
            customer(5, cust_phone="phone-2"),
        ],
        accounts=[
            account(1, 1, 5000, account_type=" checking"),
            account(2, 2, "4999.99"),
            account(3, 2, 1, account_type="Business"),
            account(4, 1, None),
        ],
        account_beneficiaries=[payee(1, 1), payee(2, 2)],
        online_banking_logins=[
            login(1, 1, 0),
            login(1, 1, 0),
            login(2, 1, 1, "Success"),
            login(3, 4, 2),
        ],
    )
    for _ in range(2):
        assert values(
            inserts.insert_extracts(spark, bank),
            "table_name",
            "row_key",
            "outcome",
            "audit",
        ) == [
            ("account_beneficiaries", 1, "inserted", None),
            ("account_beneficiaries", 2, "unknown_parent", None),
            ("accounts", 1, "inserted", None),
            ("accounts", 2, "below_minimum", "minimum_balance"),
            ("accounts", 3, "unknown_parent", None),
            ("accounts", 4, "invalid", None),
            ("customers", 1, "inserted", "new_customer"),
            ("customers", 2, "duplicate", None),
            ("customers", 3, "invalid", None),
            ("customers", 4, "unknown_parent", None),
            ("customers", 5, "inserted", "new_customer"),
            ("online_banking_logins", 1, "inserted", "login_failed"),
            ("online_banking_logins", 2, "inserted", None),
            ("online_banking_logins", 3, "unknown_parent", None),
        ]
    assert values(bank["accounts"], "account_id", "account_type") == [(1, "Checking")]
    assert values(bank[customers.AUDIT], "customer_id") == [1, 5]
    assert values(bank[logins.AUDIT], "login_id") == [1]
    assert values(bank["accounts_quarantine"], "account_id") == [2, 3, 4]


def test_append_rows_applies_defaults_assigns_ids_and_enforces_constraints(
    spark, bank_of
):
    bank = bank_of(accounts=[account(1, 1)], service_tickets=[ticket(5)])
    data = [
        (None, 1, "b"),
        (None, 1, "a"),
        (9, 1, "chosen"),
        (5, 1, "taken"),
        (3, 2, None),
    ]
    df = spark.createDataFrame(
        data, "ticket_id long, account_id long, issue_category string"
    )
    inserts.append_rows(bank, "service_tickets", df, now=datetime(2025, 3, 1, 0, 7))
    inserted = values(
        bank["service_tickets"].filter("ticket_id <> 5"),
        "ticket_id",
        "issue_category",
        "status",
        "created_date",
    )
    assert inserted == [
        (9, "chosen", "Open", timestamp_at(7)),
        (10, "a", "Open", timestamp_at(7)),
        (11, "b", "Open", timestamp_at(7)),
    ]
    quarantined = values(
        bank["service_tickets_quarantine"], "ticket_id", "broken_rules"
    )
    assert quarantined == [
        (3, ["not_null:issue_category", "foreign_key:account_id"]),
        (5, ["unique"]),
    ]


def test_ssn_is_encrypted_for_inserted_and_quarantined_customers(spark, bank_of):
    # The SSN is a dummy test value.
    ssn = "000-00-0001"
    data = [
        (f"{score}@bank.test", str(score), date(1990, 1, 1), ssn, score, "B1")
        for score in (700, 1)
    ]
    columns = [
        "cust_email",
        "cust_phone",
        "cust_birth_date",
        "cust_ssn",
        "credit_score",
        "branch_id",
    ]
    bank = bank_of(branches=[branch()])
    inserts.append_rows(
        bank, "customers", spark.createDataFrame(data, columns), ssn_key=SSN_KEY
    )
    for table_name in ("customers", "customers_quarantine"):
        (stored_ssn,) = values(bank[table_name], "cust_ssn")
        assert len(stored_ssn) == 16 and ssn.encode() not in stored_ssn
