"""Onboard new customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.crypto import encrypt_column
from ledgerloom.functions.payloads import parse_inserts
from ledgerloom.jobs.requests import (
    ADD_CUSTOMER,
    REQUEST_ORDER,
    first_matching_outcome,
    with_request_order,
    log_outcomes,
    read_outcome_log,
    get_pending_requests,
    get_distinct_requests,
)
from ledgerloom.operators.claims import find_rejected_turns, unique_values
from ledgerloom.operators.joins import flag_matches
from ledgerloom.operators.maintenance import id_high_water_mark, select_distinct_keys
from ledgerloom.operators.numbering import add_row_numbers
from ledgerloom.policy import BUSINESS_TIME
from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

CUSTOMERS = TABLES["customers"]
AUDIT = "new_customer_audit"
AUDITED_DETAILS = ("customer_fn", "customer_ln", "email", "phone")


def _select_unique_keys(customers: DataFrame, *columns: str | Column) -> DataFrame:
    return customers.select(
        *columns, unique_values([field for field in CUSTOMERS.fields if field.unique])
    )


def parse_new_customers(requests: DataFrame, ssn_key: str) -> DataFrame:
    """Parse each request's payload into customer columns and a ``valid`` flag. No plaintext SSN goes downstream."""
    return encrypt_column(
        parse_inserts(requests, CUSTOMERS.fields[1:]), "cust_ssn", ssn_key
    )


def evaluate_new_customers(
    bank: Bank,
    requests: DataFrame,
    last_id: int,
    deleted_customers: DataFrame | None = None,
) -> DataFrame:
    """Add ``outcome`` to each parsed request and assign ids after ``last_id`` to the accepted customers.

    ``deleted_customers`` has the ``customer_id`` of each customer deleted in the same run, and ``until``,
    the deletion's position in request order. Their email and phone can be reused after that point.
    """
    with_branch_flag = flag_matches(
        with_request_order(requests),
        select_distinct_keys(bank, "branches", "branch_id"),
        "has_branch",
    )
    outcome = first_matching_outcome(
        "added", invalid="NOT valid", unknown_branch="NOT has_branch"
    )
    validated = materialize(with_branch_flag.withColumn("outcome", outcome))

    candidates = validated.filter("outcome = 'added'")
    requested_keys = _select_unique_keys(candidates, "turn")
    existing_keys = _select_unique_keys(
        bank["customers"], col("cust_id").alias("customer_id")
    )
    if deleted_customers is not None:
        existing_keys = existing_keys.join(deleted_customers, "customer_id", "left")
    accepted = candidates.join(
        find_rejected_turns(requested_keys, existing_keys), "turn", "left_anti"
    ).select(*REQUEST_ORDER)
    outcomes = validated.join(
        add_row_numbers(accepted, REQUEST_ORDER, "cust_id", last_id).drop(
            "requested_at"
        ),
        "request_id",
        "left",
    )
    return outcomes.withColumn(
        "outcome",
        expr("if(outcome = 'added' AND cust_id IS NULL, 'duplicate', outcome)"),
    )


def build_customer_audit_rows(customers: DataFrame) -> DataFrame:
    """Build audit rows for inserted customers. The input must include the originating ``request_id`` (nullable)."""
    rows = customers.select(
        "cust_id",
        "request_id",
        "cust_first_name",
        "cust_last_name",
        "cust_email",
        "cust_phone",
    )
    return rows.toDF("customer_id", "request_id", *AUDITED_DETAILS)


def audit_new_customers(change: ChangeSet, customers: DataFrame, now: datetime) -> None:
    change.append(
        AUDIT,
        build_customer_audit_rows(customers).withColumn(
            "created_at", timestamp_literal(now)
        ),
    )


def record_new_customers(change: ChangeSet, outcomes: DataFrame, now: datetime) -> None:
    added = outcomes.filter("outcome = 'added'")
    log_outcomes(change, ADD_CUSTOMER, outcomes, "cust_id")
    change.append("customers", added.select(*CUSTOMERS.columns))
    audit_new_customers(change, added, now)


def onboard_customers(
    spark: SparkSession,
    source: Source,
    ssn_key: str | None = None,
    now: datetime = BUSINESS_TIME,
) -> DataFrame:
    """Add the requested customers with defaults, new ids and encrypted SSNs, and audit each of them.

    Requests are rejected for invalid values, an unknown branch, or a duplicate email or phone. Returns each
    request's outcome, with the id and the audited details of an added customer.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        requests = parse_new_customers(
            get_pending_requests(bank, bank["change_requests"], ADD_CUSTOMER),
            bank.key_or_demo(ssn_key),
        )
        record_new_customers(
            change,
            evaluate_new_customers(
                bank, requests, id_high_water_mark(bank, "customers")
            ),
            now,
        )
    return read_outcome_log(bank, ADD_CUSTOMER).join(
        bank[AUDIT].select("request_id", *AUDITED_DETAILS), "request_id", "left"
    )


def encrypt_ssn(
    spark: SparkSession, source: Source, ssn_key: str | None = None
) -> DataFrame:
    """Return the SSN of each add-customer request, encrypted as the bank stores it and hex-encoded."""
    bank = open_bank(spark, source)
    requests = get_distinct_requests(bank["change_requests"], ADD_CUSTOMER)
    encrypted = encrypt_column(
        parse_inserts(requests, [CUSTOMERS["cust_ssn"]]),
        "cust_ssn",
        bank.key_or_demo(ssn_key),
    )
    return encrypted.select("request_id", F.hex("cust_ssn").alias("ssn_hex"))
