"""Historical reports must return the same results before and after the jobs they describe have run."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import median, unix_micros

from ledgerloom import Bank
from ledgerloom.jobs import cards, cash, cash_sql, payments, payments_sql
from ledgerloom.plans import audit_trail, audit_trail_sql
from ledgerloom.policy import BUSINESS_TIME
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    account,
    timestamp_at,
    card,
    customer,
    append_extract_file,
    payment,
    request,
    values,
)

HISTORIES = {
    cash.vault_daily_statement: cash_sql.VAULT_DAILY_STATEMENT_SQL,
    cash.vault_shortfalls: cash_sql.VAULT_SHORTFALLS_SQL,
    payments.account_daily_statement: payments_sql.ACCOUNT_DAILY_STATEMENT_SQL,
}


def filter_earlier_half(df, timestamp_column):
    (median_micros,) = df.agg(median(unix_micros(timestamp_column))).first()
    return df.filter(unix_micros(timestamp_column) < median_micros)


@pytest.fixture(scope="module")
def half_posted(spark, crowded, tmp_path_factory):
    bank = Bank(spark, crowded, tmp_path_factory.mktemp("warehouse"))
    with bank.change() as change:
        cash.post_cash(
            bank,
            change,
            filter_earlier_half(bank["cash_transactions"], "service_date"),
            BUSINESS_TIME,
        )
        payments.post_payments(
            bank,
            change,
            filter_earlier_half(bank["payment_requests"], "requested_at"),
            BUSINESS_TIME,
        )
    return bank


@pytest.mark.parametrize("report", HISTORIES, ids=lambda report: report.__name__)
def test_posted_transactions_are_not_applied_twice(spark, crowded, half_posted, report):
    assert_same_rows(report(spark, half_posted), run_sql(HISTORIES[report], crowded))


def test_recorded_and_pending_rejections_sum_to_total(spark, crowded, half_posted):
    summary_df = audit_trail.refusal_summary(spark, half_posted)
    assert {row.is_recorded for row in summary_df.collect()} == {True, False}
    totals_df = summary_df.groupBy("day", "kind", "reason").agg(
        F.sum("refusals").alias("refusals")
    )
    assert_same_rows(
        totals_df,
        run_sql(audit_trail_sql.REFUSAL_SUMMARY_SQL, crowded).drop_columns(
            "is_recorded"
        ),
    )


def test_audit_trail_is_unchanged_after_jobs_run(spark, bank_of):
    def collect_audit_trail():
        return values(
            audit_trail.customer_audit_trail(spark, bank),
            "seq",
            "kind",
            "source_id",
            "occurred_at",
        )

    bank = bank_of(
        customers=[customer(1)],
        accounts=[account(1, 1, 100)],
        credit_cards=[card(1, 1, 500), card(2, 1, 500)],
        payment_requests=[payment(1, 1, 1, 1, 60), payment(3, 1, 1, 1, 60)],
        change_requests=[request(2, "update_card", {"credit_limit": "1"}, card_id=2)],
    )
    expected = [
        (1, "card_payment", 1, timestamp_at(1)),
        (2, "card_blocked", 2, timestamp_at(2)),
    ]
    assert collect_audit_trail() == expected
    payments.post_card_payments(spark, bank)
    cards.block_overlimit_cards(spark, bank)
    append_extract_file(
        bank.extracts,
        "payment_requests",
        [payment(4, 1, 1, 1, 41), payment(5, 1, 1, 1, 40)],
    )
    assert collect_audit_trail() == [*expected, (3, "card_payment", 5, timestamp_at(5))]


def test_card_history_starts_from_initial_row_after_updates_are_applied(spark, bank_of):
    update = request(1, "update_card", {"outstanding_balance": "2000"}, card_id=1)
    bank = bank_of(
        customers=[customer(1)],
        credit_cards=[card(1, 1, 500, 1000)],
        change_requests=[update],
    )
    cards.block_overlimit_cards(spark, bank)
    history = values(
        cards.card_history(spark, bank), "version", "outstanding_balance", "status"
    )
    assert history == [(0, 500, "Active"), (1, 2000, "Blocked")]
