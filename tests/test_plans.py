"""Test the output of multi-step plans and their behaviour on failure and restart."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgerloom import Bank
from ledgerloom.jobs import accounts, guards, loans_sql, payments
from ledgerloom.plans import catalog, close, ingest, load, publish, refresh, refresh_sql
from ledgerloom.plans.replay import replay_request_log
from ledgerloom.reports import (
    metrics_sql,
    portfolio,
    standard,
    standard_sql,
    views,
    views_sql,
)
from ledgerloom.schema import ACCOUNT_TYPES, CASH_LEDGER, TABLES
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    account,
    timestamp_at,
    branch,
    card,
    customer,
    append_extract_file,
    deposit,
    event,
    login,
    new_customer,
    payment,
    request,
    ticket,
    values,
)

LOGIN_COLUMNS = ["login_id", "customer_id", "login_status", "ip_address"]


class Stop(Exception):
    pass


def stop(*_):
    raise Stop


def test_reports_on_nested_tables_match_extracts_after_load(spark, bank_of):
    employee = {
        "employee_id": 1,
        "first_name": "A",
        "last_name": "B",
        "job_title": "C",
        "email": "d",
        "phone": "e",
        "salary": 5,
    }
    schedule_entry = {
        "schedule_id": 1,
        "interest_amount": 3,
        "scheduled_date": date(2025, 1, 1),
        "status": "scheduled",
    }
    bank = bank_of(
        branches=[branch("B1", 10000, employees=[employee]), branch("B2")],
        customers=[customer(1)],
        accounts=[account(1, 1)],
        fixed_deposits=[deposit(1, 1, interest_schedule=[schedule_entry])],
        service_tickets=[
            ticket(1, feedback={"feedback_id": 1, "rating": 4}),
            ticket(2),
        ],
    )
    load.load_bank(spark, bank)
    for report in (
        standard.employee_directory,
        portfolio.branch_scorecard,
        portfolio.deposit_interest_due,
        portfolio.ticket_feedback_summary,
    ):
        assert not report(spark, bank).isEmpty()
        assert_same_rows(report(spark, bank), report(spark, bank.extracts))


def test_cash_ingestion_deduplicates_loaded_and_quarantined_lines(
    spark, bank_of, tmp_path
):
    # Synthetic CSV lines; most are intentionally invalid.
    atm_line = "1,ATM,B1, deposit,,5.5,2025-03-01T00:01:00Z"
    in_store_line = '1,In-Store,B1,"Transfer",2025-03-01 00:02:00,,2025-03-02T00:00:00Z'
    invalid_lines = {
        "2,ATM,B1,Deposit,,1.005,2025-03-01T00:01:00Z": "malformed",
        "3,ATM,B1,Deposit": "malformed",
        "4,ATM,B1,Deposit,,1,2025-03-01T00:01:00Z,surplus": "malformed",
        "5,ATM,B1,Deposit,yesterday,1,2025-03-01T00:01:00Z": "malformed",
        "6,ATM, B1,Deposit,,1,2025-03-01T00:01:00Z": "unknown_branch",
        "7,ATM,B1,Loan,,1,2025-03-01T00:01:00Z": "unknown_service_type",
    }
    folders = [tmp_path / "first", tmp_path / "second"]
    for folder, lines in zip(
        folders,
        (
            [atm_line, atm_line, *invalid_lines],
            [in_store_line, atm_line, *invalid_lines],
        ),
    ):
        folder.mkdir()
        (folder / "events.csv").write_text(
            "\n".join([",".join(TABLES["cash_transactions"].columns), *lines])
        )
    bank = bank_of(branches=[branch()])
    for paths in (folders[:1], folders[1:], folders):
        ledger = ingest.ingest_cash_files(spark, bank, list(map(str, paths)))
    assert values(ledger, "channel", "service_type", "service_date", "amount") == [
        ("ATM", "Deposit", None, 5.5),
        ("In-Store", "Transfer", timestamp_at(2), None),
    ]
    assert sorted(values(bank[ingest.QUARANTINE], "line", "reason")) == list(
        invalid_lines.items()
    )
    for df in (ledger, load.compact_table(spark, bank, CASH_LEDGER)):
        partitions = {Path(file).parent.name for file in df.inputFiles()}
        assert partitions == {"recorded_day=2025-03-01", "recorded_day=2025-03-02"}


def test_publish_replaces_all_reports_atomically(spark, crowded, tmp_path, monkeypatch):
    bank = Bank(spark, crowded, tmp_path)
    assert set(
        values(publish.publish_reports(spark, Bank(spark, {}, tmp_path)), "row_count")
    ) == {0}
    bank.warehouse.refresh()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(publish, "side_by_side", stop)
        publish.publish_reports(spark, bank)
    assert Bank(spark, warehouse=tmp_path)["customer_total_balance"].isEmpty()

    publish.publish_reports(spark, bank)
    for report in publish.REPORTS:
        assert_same_rows(
            bank[report.__name__],
            run_sql(getattr(standard_sql, f"{report.__name__.upper()}_SQL"), crowded),
        )
    (folder,) = bank.warehouse.tables["customer_total_balance"].folders
    written_balances = pq.read_table(tmp_path / folder)["total_balance"].to_pylist()
    assert written_balances == sorted(written_balances, reverse=True)


def test_registered_views_and_metrics_match_reference_sql(spark, crowded):
    catalog.register_sql(spark, crowded)
    for query, reference_sql in {
        "TABLE customer_account_overview": views_sql.CUSTOMER_ACCOUNT_OVERVIEW_SQL,
        "TABLE loan_status": loans_sql.LOAN_STATUS_SQL,
        "TABLE branch_performance": views_sql.BRANCH_PERFORMANCE_SQL,
        "TABLE transaction_summary": views_sql.TRANSACTION_SUMMARY_SQL,
        "TABLE accounts": "FROM accounts",
        "SELECT fixeddeposits_id, deposit_annual_return(fixeddeposits_id) AS apr_return FROM fixed_deposits": (
            f"SELECT fixeddeposits_id, apr_return FROM ({metrics_sql.DEPOSIT_ANNUAL_RETURN_SQL})"
        ),
        "SELECT card_id, card_utilization(outstanding_balance, credit_limit) || '%' AS used FROM credit_cards": (
            f"SELECT card_id, utilization_percentage AS used FROM ({metrics_sql.CARD_UTILIZATION_SQL})"
        ),
    }.items():
        assert_same_rows(spark.sql(query), run_sql(reference_sql, crowded))


def test_end_of_day_close_resumes_from_previous_close(spark, bank_of):
    bank = bank_of(
        branches=[branch("B1", 10000)],
        customers=[customer(1)],
        accounts=[account(1, 1, 1100, account_type="Business")],
        credit_cards=[card(1, 1, 500)],
        payment_requests=[payment(1, 1, 1, 1, 60)],
        cash_transactions=[event(1, "Deposit", 5)],
    )
    assert tuple(close.end_of_day_close(spark, bank).first()) == (
        "B1",
        1,
        60,
        0,
        0,
        1040,
        10005,
    )
    append_extract_file(bank.extracts, "payment_requests", [payment(2, 1, 1, 1, 70)])
    assert tuple(close.end_of_day_close(spark, bank, date(2025, 4, 16)).first()) == (
        "B1",
        1,
        70,
        1,
        0,
        970,
        10005,
    )


def overlapping_increments(df, key):
    """Split a DataFrame into out-of-order, overlapping and duplicate increments."""
    return [df.filter(col(key) % 3 != remainder) for remainder in (0, 1, 0)]


def test_incremental_daily_summary_matches_full_recompute(spark, crowded):
    bank = Bank(spark, crowded)
    for increment in overlapping_increments(
        bank["cash_transactions"], "transaction_id"
    ):
        refresh.merge_cash_increment(bank, increment)
    assert_same_rows(
        bank[refresh.DAILY_SUMMARY],
        run_sql(refresh_sql.DAILY_TRANSACTION_SUMMARY_SQL, crowded),
    )


def test_incremental_branch_totals_match_full_recompute(spark, crowded):
    bank = Bank(spark, crowded)
    refresh.init_branch_totals(bank)
    for increment in overlapping_increments(bank["change_requests"], "request_id"):
        refresh.merge_balance_increment(bank, increment)
    assert_same_rows(
        bank[refresh.BRANCH_TOTALS], run_sql(refresh_sql.BRANCH_TOTALS_SQL, crowded)
    )


def test_branch_totals_reflect_new_accounts_updates_and_payments(spark, bank_of):
    def collect_totals(report):
        return values(report, "branch_id", "total_accounts", "total_balance")

    bank = bank_of(
        branches=[branch()],
        customers=[customer(1)],
        accounts=[account(1, 1, 100)],
        credit_cards=[card(1, 1, 500)],
    )
    assert collect_totals(
        refresh.refresh_branch_performance(spark, bank, increments=1)
    ) == [("B1", 1, 100)]
    open_request = request(
        1,
        "open_account",
        {"account_type": "Savings", "account_balance": "5000"},
        customer_id=1,
    )
    append_extract_file(bank.extracts, "change_requests", [open_request])
    guards.open_accounts(spark, bank)
    append_extract_file(
        bank.extracts,
        "change_requests",
        [request(2, "update_account", {"account_balance": "7000"}, account_id=2)],
    )
    append_extract_file(bank.extracts, "payment_requests", [payment(3, 1, 1, 1, 30)])
    accounts.update_accounts(spark, bank)
    payments.post_card_payments(spark, bank)
    assert collect_totals(
        refresh.refresh_branch_performance(spark, bank, increments=1)
    ) == [("B1", 2, 7070)]
    assert collect_totals(views.branch_performance(spark, bank)) == [("B1", 2, 7070)]


def test_daily_summary_merges_only_new_files(spark, bank_of):
    def refresh_and_collect():
        summary = refresh.refresh_daily_transaction_summary(spark, bank, increments=1)
        return values(summary, "service_day", "transaction_count", "total_amount")

    first_event = event(1, "Deposit", 5)
    bank = bank_of(
        cash_transactions=[
            first_event,
            event(2, " deposit", None),
            event(3, "Deposit", 1, service_date=None),
        ]
    )
    assert refresh_and_collect() == [(None, 1, 1), (date(2025, 3, 1), 2, 5)]
    append_extract_file(
        bank.extracts,
        "cash_transactions",
        [first_event, event(9000, "Deposit", 20, service_date=timestamp_at(0))],
    )
    assert refresh_and_collect() == [(None, 1, 1), (date(2025, 3, 1), 3, 25)]
    version = bank.warehouse.version
    refresh_and_collect()
    assert bank.warehouse.version == version
