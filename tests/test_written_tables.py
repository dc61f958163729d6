"""Compare each job's output tables on edge-case data with the result of applying its requests sequentially."""

from functools import partial

import pytest

from ledgerloom.jobs import accounts, cards, customers, guards, payments
from ledgerloom.schema import CARD_STATUSES
from tests.crowded_bank import generate_dense_tables
from tests.one_by_one import SequentialBank, normalize_code
from tests.rows import SSN_KEY, values

JOBS = {
    "add_customer": partial(customers.onboard_customers, ssn_key=SSN_KEY),
    "delete_customer": guards.delete_customers,
    "open_account": guards.open_accounts,
    "update_account": accounts.update_accounts,
    "issue_card": cards.issue_cards,
    "update_card": cards.block_overlimit_cards,
    "pay_card": payments.post_card_payments,
}
SUCCESS_OUTCOMES = {
    "added",
    "deleted",
    "opened",
    "updated",
    "issued",
    "blocked",
    "posted",
}


def comparable(row: dict) -> dict:
    """Prepare a row for comparison: normalize the card status, or null out the SSN, which only the job encrypts."""
    if "card_id" in row:
        return row | {"status": normalize_code(row["status"], CARD_STATUSES)}
    return row | {"cust_ssn": None}


@pytest.mark.parametrize("request_type", JOBS)
def test_job_output_tables_match_sequential(spark, bank_of, request_type):
    tables = generate_dense_tables(seed=5)
    for feed in ("change_requests", "payment_requests"):
        tables[feed] = [
            row
            for row in tables[feed]
            if row.get("request_type", "pay_card") == request_type
        ]
    bank = bank_of(**tables)
    expected = SequentialBank(tables)
    JOBS[request_type](spark, bank)

    expected_tables = {
        "customers": expected.customers,
        "accounts": expected.accounts,
        "credit_cards": expected.cards,
    }
    for name, expected_rows in expected_tables.items():
        actual_rows = bank[name].orderBy(bank[name].columns[0]).toArrow().to_pylist()
        assert list(map(comparable, actual_rows)) == [
            comparable(expected_rows[key]) for key in sorted(expected_rows)
        ]
    rejections = [
        (request_id, outcome)
        for (_, request_id), outcome in expected.outcomes.items()
        if outcome not in SUCCESS_OUTCOMES
    ]
    assert values(bank["rejected_requests"], "request_id", "reason") == sorted(
        rejections
    )
    card_blocks = values(
        bank["blocked_card_audit"],
        "request_type",
        "request_id",
        "card_id",
        "old_status",
    )
    assert card_blocks == sorted(expected.blocks)
