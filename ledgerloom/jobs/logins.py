"""Audit failed login attempts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.text import is_code
from ledgerloom.operators.intake import current_feed
from ledgerloom.operators.maintenance import with_audit_ids
from ledgerloom.policy import BUSINESS_TIME
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet

AUDIT = "failed_login_audit"


def audit_logins(bank: Bank, change: ChangeSet, feed: DataFrame, now: datetime) -> None:
    """Audit new failed logins in ``feed``, continuing the audit id sequence in ``login_id`` order."""
    failures = feed.filter(is_code("login_status", "Failed")).select(
        "login_id", "customer_id", "ip_address"
    )
    new_failures = bank.unseen(
        failures, AUDIT, ["login_id"], clustered_by="login_id"
    ).distinct()
    audit_rows = new_failures.selectExpr(
        # These strings follow the existing audit record format.
        "'Online_Banking_Logins' AS table_name",
        "'LOGIN_FAIL' AS action_type",
        "'Failed login from IP ' || ip_address || ' for Customer ID: ' || customer_id AS action_description",
        "login_id",
    )
    change.append(
        AUDIT,
        with_audit_ids(
            bank,
            AUDIT,
            audit_rows.withColumn("action_timestamp", timestamp_literal(now)),
            ["login_id"],
        ),
    )


def audit_failed_logins(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Write one numbered audit row for every failed login, and return the audit table."""
    bank = open_bank(spark, source)
    with bank.change() as change:
        audit_logins(bank, change, current_feed(bank, "online_banking_logins"), now)
    return bank[AUDIT]
