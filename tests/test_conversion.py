"""Tests for values that fail conversion to their column types. All values, including the SSN, are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ledgerloom.jobs.inserts import append_rows
from ledgerloom.quality.conversion import (
    quarantine_unfit_values,
    typed_requests_table_name,
)
from tests.rows import (
    SSN_KEY,
    customer,
    append_extract_file,
    new_card,
    new_customer,
    request,
    values,
)

SSN = "000-00-4711"


def test_invalid_values_are_quarantined_with_raw_value_and_reason(spark, bank_of):
    def build_update(request_id, new_values):
        return request(request_id, "update_account", new_values, account_id=1)

    requests = [
        build_update(1, {"account_balance": "10000000000", "status": " open "}),
        build_update(2, {"account_balance": " 5"}),
        build_update(3, {"account_balance": "1.005"}),
        build_update(4, {"account_balance": "٥"}),
        request(
            5,
            "issue_card",
            new_card("😀" * 17, cvv="2147483648", expiry_date="2030-02-30"),
            customer_id=1,
        ),
        request(
            6,
            "add_customer",
            new_customer("e", "p", credit_score="32768", cust_ssn=SSN),
        ),
        request(7, "add_customer", f'{{"cust_ssn": "{SSN}"'),
        build_update(8, '{"account_balance": 5}'),
        build_update(9, '{"status": "Active", "note": {"a": "b"}}'),
        build_update(10, None),
        build_update(11, "[]"),
        request(12, "delete_customer", "no values are read", customer_id=1),
    ]
    bank = bank_of(change_requests=requests + requests[:3])
    for _ in range(2):
        assert values(
            quarantine_unfit_values(spark, bank, SSN_KEY),
            "request_id",
            "column_name",
            "raw_value",
            "reason",
        ) == [
            (1, "account_balance", "10000000000", "overflow"),
            (1, "status", " open ", "unknown_code"),
            (2, "account_balance", " 5", "malformed"),
            (3, "account_balance", "1.005", "malformed"),
            (4, "account_balance", "٥", "malformed"),
            (5, "card_number", "😀" * 17, "too_long"),
            (5, "cvv", "2147483648", "overflow"),
            (5, "expiry_date", "2030-02-30", "malformed"),
            (6, "credit_score", "32768", "overflow"),
            *((request_id, None, None, "no_object") for request_id in range(7, 12)),
        ]
    assert all(
        bank[typed_requests_table_name(name)].isEmpty()
        for name in ("customers", "accounts", "credit_cards")
    )


def test_typed_rows_distinguish_null_from_omitted_and_store_no_plaintext_ssn(
    spark, bank_of
):
    valid_requests = [
        request(
            1,
            "update_card",
            {"status": " BLOCKED", "outstanding_balance": None, "cvv": "not read"},
            card_id=7,
        ),
        request(
            2,
            "update_card",
            {"credit_limit": "-099999999.9", "note": 'a "quoted" {5} \\' * 9000},
            card_id=7,
        ),
        request(
            3,
            "add_customer",
            new_customer(None, "😀" * 20, credit_score="32767", cust_ssn=SSN),
        ),
    ]
    bank = bank_of(change_requests=valid_requests[:1])
    quarantine_unfit_values(spark, bank, SSN_KEY)
    append_extract_file(bank.extracts, "change_requests", valid_requests)
    assert quarantine_unfit_values(spark, bank, SSN_KEY).isEmpty()
    assert values(
        bank[typed_requests_table_name("credit_cards")],
        "card_id",
        "credit_limit",
        "outstanding_balance",
        "status",
        "given",
    ) == [
        (7, None, None, "Blocked", ["outstanding_balance", "status"]),
        (7, Decimal("-99999999.90"), None, None, ["credit_limit"]),
    ]
    assert values(
        bank[typed_requests_table_name("customers")], "cust_birth_date", "credit_score"
    ) == [(date(1990, 5, 6), 32767)]
    files = Path(bank.warehouse.folder.path).rglob("*.parquet")
    assert not any(
        SSN in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )


def test_insert_rejects_only_rows_with_invalid_values(spark, bank_of):
    bank = bank_of(customers=[customer(1)])
    data = [
        ("1", "99999999999.00"),
        ("2", "7000"),
        ("3", "plenty"),
        ("four", "7000"),
        (None, "7000"),
        ("5", None),
    ]
    df = spark.createDataFrame(data, "account_id string, account_balance string")
    df = df.selectExpr("*", "1 AS customer_id", "'Savings' AS account_type")
    for _ in range(2):
        assert (
            append_rows(bank, "accounts", df).filter("outcome = 'invalid'").count() == 4
        )
    assert values(bank["accounts"], "account_id") == [2, 6]
    quarantined_df = bank["accounts_quarantine"].selectExpr(
        "account_id", "broken_rules", "inline_outer(unfit_values)"
    )
    assert values(quarantined_df, *quarantined_df.columns) == [
        (None, ["type:account_id"], "account_id", "four", "malformed"),
        (1, ["type:account_balance"], "account_balance", "99999999999.00", "overflow"),
        (3, ["type:account_balance"], "account_balance", "plenty", "malformed"),
        (5, ["not_null:account_balance"], None, None, None),
    ]


def test_narrowing_cast_rejects_only_overflowing_rows(spark, bank_of):
    data = [
        (1, 1, "Savings", Decimal("99999999999.00")),
        (2, 1, "Savings", Decimal("7000.00")),
    ]
    df = spark.createDataFrame(
        data,
        "account_id long, customer_id long, account_type string, account_balance decimal(20,2)",
    )
    assert values(
        append_rows(bank_of(customers=[customer(1)]), "accounts", df), "outcome"
    ) == ["invalid", "inserted"]
