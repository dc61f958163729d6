"""Test root cause analysis of quarantined rows and their release after correction."""

import json

import pytest

from ledgerloom import Bank
from ledgerloom.jobs.inserts import append_rows
from ledgerloom.quality.quarantine import (
    blank_corrections,
    quarantine_causes,
    release_quarantined,
    release_rows,
)
from tests.rows import (
    SSN_KEY,
    account,
    branch,
    customer,
    event,
    login,
    payee,
    values,
    write_extracts,
)

# Synthetic SSN for testing.
SSN = "000-00-0001"


def corrections(spark, *entries):
    rows = [
        (table_name, str(key), json.dumps(new_values))
        for table_name, key, new_values in entries
    ]
    return (
        spark.createDataFrame(
            rows, "table_name string, row_key string, new_values string"
        )
        .coalesce(1)
        .cache()
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Load a bank, insert rows and run one release; return the bank, initial quarantine causes and release outcomes."""
    tables = {
        "branches": [branch()],
        "customers": [
            customer(1),
            customer(2, credit_score=900, cust_ssn=None),
            customer(3, cust_address=None),
            customer(4, credit_score=900),
            customer(5, cust_email=None),
            customer(6, cust_status="gone"),
        ],
        "accounts": [
            account(1, 2, 100),
            account(2, 2, 7, status=None),
            account(3, 3, 30),
            account(4, 99, 4),
            account(5, 6, 5, status=None),
        ],
        "account_beneficiaries": [payee(1, 1), payee(2, 2)],
        "online_banking_logins": [login(1, 2, 0), login(1, 2, 0)],
        "cash_transactions": [event(1, "Deposit", 5, branch_id="B9")],
    }
    folder = tmp_path_factory.mktemp("quarantine")
    bank = Bank(
        spark, write_extracts(folder / "extracts", tables), folder / "warehouse"
    )
    causes = quarantine_causes(spark, bank)
    orphan_login = spark.sql(
        "SELECT 9 AS login_id, 2 AS customer_id, 'Failed' AS login_status, '' AS ip_address"
    )
    append_rows(bank, "online_banking_logins", orphan_login)
    # Reuse the ID of quarantined customer 6 for a different customer.
    with bank.change() as change:
        change.append("customers", bank["customers"].replace(1, 6, "cust_id"))
    corrections_df = corrections(
        spark,
        *[("customers", 2, {"credit_score": "700", "cust_ssn": SSN, "cust_id": "77"})]
        * 2,
        ("customers", 4, {"credit_score": "7oo"}),
        ("customers", 5, {"cust_email": "C1@bank.test"}),
        ("customers", 1, {"credit_score": "300"}),
        ("accounts", 5, {"status": " active"}),
        ("cash_transactions", "ATM:1", {"branch_id": "B1"}),
        ("no_table", 1, {}),
    )
    version_before = bank.warehouse.version
    outcomes = release_rows(
        bank, corrections_df.union(blank_corrections(bank)), SSN_KEY
    )
    assert bank.warehouse.version == version_before + 1
    return bank, causes, outcomes


def test_blocked_rows_are_attributed_to_nearest_ancestor_with_own_violation(history):
    _, causes, _ = history
    assert values(causes, *causes.columns) == [
        ("accounts", "2", "foreign_key:customer_id,not_null:status", 1, 7),
        ("accounts", "4", "foreign_key:customer_id", 0, 4),
        ("accounts", "5", "foreign_key:customer_id,not_null:status", 0, 5),
        ("cash_transactions", "ATM:1", "foreign_key:branch_id", 0, 0),
        ("customers", "2", "check:credit_score,not_null:cust_ssn", 3, 100),
        ("customers", "3", "not_null:cust_address", 1, 30),
        ("customers", "4", "check:credit_score", 0, 0),
        ("customers", "5", "not_null:cust_email", 0, 0),
        ("customers", "6", "enum:cust_status", 0, 0),
    ]


def test_release_cascades_to_dependents_without_other_violations(history):
    _, _, outcomes = history
    assert values(outcomes, *outcomes.columns) == [
        ("account_beneficiaries", "1", "released", "", ""),
        ("accounts", "1", "released", "", ""),
        ("accounts", "2", "quarantined", "", "not_null:status"),
        ("accounts", "3", "released", "", ""),
        ("accounts", "5", "quarantined", "status", "foreign_key:customer_id"),
        ("cash_transactions", "ATM:1", "released", "branch_id", ""),
        ("customers", "1", "not_found", "", ""),
        ("customers", "2", "released", "cust_ssn,credit_score", ""),
        ("customers", "3", "released", "cust_address", ""),
        ("customers", "4", "quarantined", "", "check:credit_score,type:credit_score"),
        ("customers", "5", "quarantined", "cust_email", "unique"),
        ("no_table", "1", "not_found", "", ""),
        ("online_banking_logins", "1", "released", "", ""),
    ]


def test_release_loses_no_rows_and_keeps_rejected_inserts_quarantined(history):
    bank, _, _ = history
    for table_name, key, accepted_ids, quarantined_ids in [
        ("customers", "cust_id", [1, 2, 3, 6], [4, 5, 6]),
        ("accounts", "account_id", [1, 3], [2, 4, 5]),
        ("online_banking_logins", "login_id", [1], [9]),
    ]:
        assert (
            values(bank[table_name], key),
            values(bank[f"{table_name}_quarantine"], key),
        ) == (accepted_ids, quarantined_ids)


def test_malformed_correction_is_stored_as_raw_text_and_ssn_is_encrypted(history):
    bank, _, _ = history
    cast_error = {
        "column_name": "credit_score",
        "raw_value": "7oo",
        "reason": "malformed",
    }
    assert values(
        bank["customers_quarantine"].filter("cust_id = 4"),
        "credit_score",
        "unfit_values",
    ) == [(900, [cast_error])]
    ((score, encrypted_ssn),) = values(
        bank["customers"].filter("cust_id = 2"), "credit_score", "cust_ssn"
    )
    assert (
        score == 700 and len(encrypted_ssn) == 16 and SSN.encode() not in encrypted_ssn
    )


def test_conflicting_corrections_for_same_row_are_rejected(spark, bank_of):
    corrections_df = corrections(
        spark,
        ("accounts", 1, {"status": "Active"}),
        ("accounts", 1, {"status": "Closed"}),
    )
    with pytest.raises(ValueError, match="accounts 1"):
        release_rows(bank_of(), corrections_df)


def test_large_parent_table_keys_are_not_broadcast(spark, bank_of, broadcast_rows):
    customers = [
        customer(n) if n % 10 else customer(n, cust_address=None) for n in range(10_000)
    ]
    bank = bank_of(
        branches=[branch()],
        customers=customers,
        accounts=[account(1, 10), account(2, 11)],
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        outcomes = release_quarantined(spark, bank, ssn_key=SSN_KEY)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert values(outcomes, "outcome") == ["released"] * 1001
    assert values(bank["accounts"], "account_id") == [1, 2]
    assert max(broadcast_rows) < 100
