"""End-of-day close pipeline."""

from __future__ import annotations

from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.money import TOTAL_TYPE, total, zero_fill_columns
from ledgerloom.jobs.accounts import freeze
from ledgerloom.jobs.cash import post_cash, get_eligible_vaults
from ledgerloom.jobs.loans import get_full_review_audit_rows, review_all_applications
from ledgerloom.jobs.payments import post_payments
from ledgerloom.operators.intake import current_feed
from ledgerloom.policy import BUSINESS_DATE, RISK_LIMIT
from ledgerloom.reports.holdings import (
    home_branches,
    left_join_all,
    aggregate_by_customer,
)
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.deliveries import read_new_files

SUMMARIES = "close_summaries"
FREEZES = "close_freezes"


class _DailyClose:
    """Stages of the close for one business date. Each stage sees the changes committed by earlier stages."""

    def __init__(self, bank: Bank, as_of: date, risk_limit: Decimal):
        self.bank = bank
        self.as_of = as_of
        self.risk_limit = risk_limit
        self.now = datetime.combine(as_of, time())
        self.stages = (
            self.pay_cards,
            self.post_cash,
            self.freeze_accounts,
            self.review_loans,
            self.summarize,
        )

    def _since_last_close(self, change: ChangeSet, feed: str) -> DataFrame:
        new_files = read_new_files(self.bank, feed, "close")
        new_files.acknowledge(change)
        return new_files.rows

    def pay_cards(self, change: ChangeSet) -> None:
        post_payments(
            self.bank,
            change,
            self._since_last_close(change, "payment_requests"),
            self.now,
        )

    def post_cash(self, change: ChangeSet) -> None:
        current_feed(self.bank, "cash_transactions")
        post_cash(
            self.bank,
            change,
            self._since_last_close(change, "cash_transactions"),
            self.now,
        )

    def freeze_accounts(self, change: ChangeSet) -> None:
        frozen_accounts = freeze(self.bank, change, self.risk_limit).filter("frozen")
        change.append(
            FREEZES,
            frozen_accounts.select(
                "account_id", "customer_id", lit(self.as_of).alias("business_date")
            ),
        )

    def review_loans(self, change: ChangeSet) -> None:
        review_all_applications(self.bank, change, self.now)

    def summarize(self, change: ChangeSet) -> None:
        bank = self.bank
        payments = bank["card_payment_audit"].filter(
            col("posted_at") == timestamp_literal(self.now)
        )
        frozen_accounts = bank[FREEZES].filter(col("business_date") == self.as_of)
        accepted_loans = get_full_review_audit_rows(bank, self.now).filter(
            "decision = 'Accepted'"
        )
        customer_metrics = left_join_all(
            home_branches(bank),
            "cust_id",
            aggregate_by_customer(
                payments,
                payments_posted=count("*"),
                amount_paid=total("payment_amount"),
            ),
            aggregate_by_customer(frozen_accounts, accounts_frozen=count("*")),
            aggregate_by_customer(
                bank["loan_applications"].join(accepted_loans, "application_id"),
                loans_accepted=count("*"),
            ),
            aggregate_by_customer(
                bank["accounts"], total_balance=total("account_balance")
            ),
        )
        activity_columns = [
            "payments_posted",
            "amount_paid",
            "accounts_frozen",
            "loans_accepted",
        ]
        branch_totals = customer_metrics.groupBy("branch_id").agg(
            *(F.sum(name).alias(name) for name in [*activity_columns, "total_balance"])
        )
        summary = left_join_all(
            bank["branches"], "branch_id", branch_totals, get_eligible_vaults(bank)
        ).select(
            "branch_id",
            *zero_fill_columns(*activity_columns),
            "total_balance",
            col("holdings_amount").cast(TOTAL_TYPE),
            lit(self.as_of).alias("business_date"),
        )
        change.append(SUMMARIES, summary)
        for name in filter(bank.warehouse.has_edits, bank.warehouse.tables):
            change.fold(name)


def end_of_day_close(
    spark: SparkSession,
    source: Source,
    as_of: date = BUSINESS_DATE,
    risk_limit: Decimal = RISK_LIMIT,
) -> DataFrame:
    """Post card payments and ATM and counter cash transactions, freeze risky accounts and review all loans.

    Reads only the feed files that arrived since the last close. The final stage compacts the day's edits
    into their tables. Changes become visible to readers only after all stages complete. A restart resumes after
    the last completed stage, and an already closed day is skipped. Returns the day's summary by branch.
    """
    bank = open_bank(spark, source)
    checkpoint_key = f"close_{as_of}"
    if checkpoint_key not in bank.warehouse.notes:
        # Key the draft by the thresholds so that a run started with different values is not resumed.
        thresholds = f"{risk_limit:.2f}-{bank.limits.vault_floor:.2f}-{bank.limits.loan_pass_score:.4f}"
        with bank.draft(f"{checkpoint_key}-limits-{thresholds}") as draft:
            completed_stages = draft.warehouse.notes.get(checkpoint_key, 0)
            for stage_number, stage in enumerate(
                _DailyClose(draft, as_of, risk_limit).stages[completed_stages:],
                completed_stages + 1,
            ):
                with draft.change() as change:
                    stage(change)
                    change.note(**{checkpoint_key: stage_number})
    return bank[SUMMARIES].filter(col("business_date") == as_of).drop("business_date")
