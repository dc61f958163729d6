from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import udf

from ledgerloom import Bank
from ledgerloom.functions import payloads
from ledgerloom.plans.replay import replay_request_log
from ledgerloom.sources.files import TemporaryFolder
from tests.one_by_one import SequentialBank
from tests.rows import (
    SSN_KEY,
    account,
    application,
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
)


def assert_matches_sequential(bank: Bank) -> dict:
    replayed_df = replay_request_log(bank.spark, bank, ssn_key=SSN_KEY)
    outcomes = {
        (row.request_type, row.request_id): row.outcome for row in replayed_df.collect()
    }
    expected = SequentialBank(read_extracts(bank.extracts))
    assert outcomes == expected.outcomes
    for name, expected_rows in (
        ("customers", expected.customers),
        ("accounts", expected.accounts),
        ("credit_cards", expected.cards),
    ):
        columns = [column for column in bank[name].columns if column != "cust_ssn"]
        assert values(bank[name], *columns) == [
            tuple(expected_rows[key][column] for column in columns)
            for key in sorted(expected_rows)
        ]
    assert (
        dict(values(bank["loan_score_audit"], "request_id", "la_score"))
        == expected.scores
    )
    assert values(
        bank["blocked_card_audit"],
        "request_type",
        "request_id",
        "card_id",
        "old_status",
    ) == sorted(expected.blocks)
    return outcomes


def test_sample_log_replay_matches_sequential(spark, sample):
    assert_matches_sequential(Bank(spark, sample))


def test_replay_with_hot_keys_matches_sequential(spark, crowded, group_rows):
    with group_rows(40):
        outcomes = assert_matches_sequential(Bank(spark, crowded))
    assert {
        "deleted",
        "still_referenced",
        "duplicate",
        "blocked",
        "overpayment",
        "Accepted",
    } <= set(outcomes.values())


def test_each_request_payload_is_parsed_once(spark, bank_of, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = payloads._with_payload

    def count_call(payload):
        parse_count.add(1)
        return payload

    def count_and_parse(requests_df):
        return original_parse(
            requests_df.withColumn(
                "new_values", udf(count_call).asNondeterministic()("new_values")
            )
        )

    changes = [
        request(1, "add_customer", new_customer("new@bank.test", "new")),
        request(
            2,
            "open_account",
            {"account_type": "Business", "account_balance": "100"},
            customer_id=1,
        ),
        request(3, "issue_card", new_card("new-card"), customer_id=1),
        request(4, "update_card", {"credit_limit": "10"}, card_id=1),
        request(5, "update_account", {"account_balance": "70"}, account_id=1),
    ]
    bank = bank_of(
        branches=[branch()],
        customers=[customer(1), customer(2)],
        accounts=[account(1, 1, 100)],
        credit_cards=[card(1, 1, 50), card(2, 2, 50)],
        change_requests=[*changes, request(6, "delete_customer", customer_id=2)],
    )
    monkeypatch.setattr(payloads, "_with_payload", count_and_parse)
    assert_matches_sequential(bank)
    assert parse_count.value == len(changes)


def test_replay_carries_state_across_request_types(bank_of):
    over_limit = {"outstanding_balance": "501"}
    cases = [
        (request(0, "update_card", {"credit_limit": "1"}, card_id=9), "blocked"),
        (request(1, "add_customer", new_customer("c1@bank.test", "p")), "duplicate"),
        (request(2, "delete_customer", customer_id=1), "deleted"),
        (request(3, "add_customer", new_customer("c1@bank.test", "p")), "added"),
        (request(4, "update_card", over_limit, card_id=1), "unknown_card"),
        (
            request(5, "issue_card", new_card("card-1"), customer_id=2, card_id=1),
            "issued",
        ),
        (request(6, "update_card", over_limit, card_id=1), "blocked"),
        (request(7, "delete_customer", customer_id=2), "still_referenced"),
        (
            request(8, "issue_card", new_card("CARD-1"), customer_id=3, card_id=2),
            "duplicate",
        ),
        (request(9, "update_card", over_limit, card_id=2), "unknown_card"),
        (request(10, "delete_customer", customer_id=3), "deleted"),
        (
            request(
                12,
                "issue_card",
                new_card("new", outstanding_balance="900"),
                customer_id=4,
                card_id=5,
            ),
            "issued",
        ),
        (
            request(14, "update_account", {"account_balance": "300"}, account_id=1),
            "updated",
        ),
        (request(15, "review_loan", application_id=1), "Accepted"),
        (request(17, "review_loan", application_id=1), "Declined"),
        (
            request(
                18,
                "open_account",
                {"account_type": "Business", "account_balance": "200"},
                customer_id=4,
            ),
            "opened",
        ),
        (request(19, "review_loan", application_id=1), "Accepted"),
    ]
    bank = bank_of(
        branches=[branch()],
        customers=[customer(n) for n in (1, 2, 3, 4)],
        accounts=[account(1, 4, None)],
        credit_cards=[card(1, 1), card(9, None, 2)],
        loan_applications=[application(1, 4, 500)],
        change_requests=[row for row, _ in cases],
        payment_requests=[payment(n, 4, 1, 5, 300) for n in (11, 13, 16)],
    )
    outcomes = assert_matches_sequential(bank)
    assert [outcomes[row["request_type"], row["request_id"]] for row, _ in cases] == [
        expected for _, expected in cases
    ]
    assert [outcomes["pay_card", n] for n in (11, 13, 16)] == [
        "not_owner",
        "insufficient_funds",
        "posted",
    ]

    late_duplicate = cases[0][0]
    later_request = request(
        20,
        "delete_customer",
        customer_id=2,
        requested_at=late_duplicate["requested_at"] + timedelta(1),
    )
    append_extract_file(
        bank.extracts, "change_requests", [late_duplicate, later_request]
    )
    assert assert_matches_sequential(bank)["delete_customer", 20] == "still_referenced"


def test_plaintext_ssn_is_not_written_to_warehouse_or_scratch(
    spark, bank_of, monkeypatch
):
    # Synthetic SSN used only for this test.
    ssn = "000-00-4711"
    payload = new_customer("new@bank.test", "p", cust_ssn=ssn)
    bank = bank_of(
        branches=[branch()], change_requests=[request(1, "add_customer", payload)]
    )
    file_contents = []
    original_discard = TemporaryFolder.discard

    def capture_files(folder):
        file_contents.extend(
            str(pq.ParquetFile(file).read().to_pylist())
            for file in Path(folder.path).rglob("*.parquet")
        )

    def capture_and_discard(folder):
        capture_files(folder)
        original_discard(folder)

    monkeypatch.setattr(TemporaryFolder, "discard", capture_and_discard)
    assert values(replay_request_log(spark, bank, ssn_key=SSN_KEY), "outcome") == [
        "added"
    ]
    assert any("new@bank.test" in content for content in file_contents)
    capture_files(bank.warehouse.folder)
    assert not any(ssn in content for content in file_contents)
