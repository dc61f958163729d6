"""Merge duplicate customer records into one surviving record per person."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    length,
    min_by,
    when,
)

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.money import zero_fill_columns
from ledgerloom.functions.text import canonicalize_code
from ledgerloom.jobs.cards import ORIGINALS, audit_blocks, get_card_opening_state
from ledgerloom.jobs.guards import LOGINS
from ledgerloom.operators.card_states import is_live
from ledgerloom.operators.intake import current_feed
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.maintenance import retire_keys
from ledgerloom.policy import BUSINESS_TIME
from ledgerloom.reports.holdings import (
    account_totals,
    left_join_all,
    aggregate_by_customer,
)
from ledgerloom.reports.networks import duplicate_customer_clusters
from ledgerloom.schema import BANK_TABLES, TABLES, Field
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

MERGES = "customer_merges"

# Request type recorded in the blocked card audit. There is no actual request, so the card id is used as the request id.
MOVE_CARD = "move_card"

_CUSTOMERS = TABLES["customers"]
_HOLDINGS = [
    table.name
    for table in BANK_TABLES
    if any(field.parent == "customers" for field in table.fields)
]
_MOVED = "survivor_id IS NOT NULL"


def _first_non_empty(field: Field) -> Column:
    """Return the first non-null, non-empty value in ``cust_id`` order, falling back to the survivor's value."""
    has_value = (
        length(field.name) > 0
        if field.type in ("string", "binary")
        else isnotnull(field.name)
    )
    first_value = min_by(field.name, when(has_value, col("cust_id")))
    return coalesce(first_value, min_by(field.name, "cust_id")).alias(field.name)


def _reassign_to_survivors(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap ``customer_id`` to the surviving customer. ``survivor_id`` is set only on reassigned rows."""
    joined = lookup_join(
        rows, merges.withColumnRenamed("cust_id", "customer_id"), "customer_id"
    )
    return joined.withColumn("customer_id", coalesce("survivor_id", "customer_id"))


def _block_over_limit_cards(
    bank: Bank, change: ChangeSet, cards: DataFrame, merges: DataFrame, now: datetime
) -> DataFrame:
    """Block and audit reassigned cards that exceed their credit limit, since reassignment counts as an update."""
    cards = cards.withColumn(
        "old_status",
        canonicalize_code("status", TABLES["credit_cards"]["status"].codes),
    )
    should_block = expr(f"{_MOVED} AND outstanding_balance > credit_limit") & is_live(
        col("old_status")
    )
    request_columns = {
        "request_id": col("card_id"),
        "requested_at": timestamp_literal(now).cast("timestamp"),
    }
    audit_blocks(
        change,
        MOVE_CARD,
        cards.filter(should_block).withColumns(request_columns),
        "outstanding_balance",
        "credit_limit",
    )

    # Card history starts from a snapshot of the original values. It is keyed by owner, so it must be reassigned too.
    snapshots = get_card_opening_state(cards.filter(should_block), "customer_id")
    if bank.stores(ORIGINALS):
        existing_snapshots = bank[ORIGINALS].join(
            bank["credit_cards"], ["card_id", "customer_id"], "left_semi"
        )
        existing_snapshots = (
            _reassign_to_survivors(existing_snapshots, merges)
            .filter(_MOVED)
            .drop("survivor_id")
        )
        snapshots = existing_snapshots.unionByName(
            snapshots.join(existing_snapshots, "card_id", "left_anti")
        )
    change.upsert(ORIGINALS, snapshots, "card_id", "customer_id")
    return cards.withColumn(
        "status", when(should_block, "Blocked").otherwise(col("status"))
    )


def merge_customers(
    bank: Bank, change: ChangeSet, merges: DataFrame, now: datetime
) -> None:
    """Delete each ``cust_id`` in the materialized ``merges`` mapping and reassign its records to its ``survivor_id``.

    A survivor must have a lower id than the customers merged into it, and must not itself be deleted.
    """
    id_mapping = merges.union(
        merges.selectExpr("survivor_id", "survivor_id").distinct()
    )
    cluster_members = id_mapping.join(bank["customers"], "cust_id")
    survivors = (
        cluster_members.groupBy("survivor_id")
        .agg(*map(_first_non_empty, _CUSTOMERS.fields[1:]))
        .toDF(*_CUSTOMERS.columns)
    )
    retire_keys(change, "customers", merges.select("cust_id"))
    change.upsert("customers", survivors, "cust_id")
    for table_name in _HOLDINGS:
        needs_dedup = TABLES[table_name].feed and not bank.stores(table_name)
        rows = _reassign_to_survivors(
            bank[table_name].distinct() if needs_dedup else bank[table_name], merges
        )
        if table_name == "credit_cards":
            rows = _block_over_limit_cards(bank, change, rows, merges, now)
        change.update(table_name, rows, changed=expr(_MOVED))
    if bank.stores(MERGES):
        remapped_merges = _reassign_to_survivors(
            bank[MERGES].toDF("removed_id", "customer_id"), merges
        ).filter(_MOVED)
        change.upsert(
            MERGES,
            remapped_merges.selectExpr("removed_id AS cust_id", "survivor_id"),
            "cust_id",
        )
    change.append(MERGES, merges)


def merge_duplicate_customers(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Merge customers transitively linked by email, phone or SSN into the record with the lowest id.

    The survivor's missing values are filled from its duplicates in id order, and their accounts, cards, deposits,
    loan applications and logins are reassigned to it, all in one commit. ``customer_merges`` maps every removed
    id to its survivor. Returns each remaining customer with a summary of their holdings. The job is idempotent.
    """
    bank = open_bank(spark, source)
    current_feed(bank, LOGINS)
    with bank.change() as change:
        duplicates = duplicate_customer_clusters(spark, bank).filter(
            "cust_id <> cluster_id"
        )
        merge_customers(
            bank,
            change,
            materialize(duplicates.selectExpr("cust_id", "cluster_id AS survivor_id")),
            now,
        )
    count_sources = {
        "records_removed": bank[MERGES].selectExpr("survivor_id AS customer_id"),
        "cards": bank["credit_cards"],
        "deposits": bank["fixed_deposits"],
        "applications": bank["loan_applications"],
        "logins": bank[LOGINS],
        "cards_blocked": bank["blocked_card_audit"].filter(
            col("request_type") == MOVE_CARD
        ),
    }
    counts = (
        aggregate_by_customer(rows, **{name: count("*")})
        for name, rows in count_sources.items()
    )
    customers = left_join_all(
        bank["customers"],
        "cust_id",
        account_totals(bank).toDF("cust_id", "accounts", "total_balance"),
        *counts,
    )
    metrics = zero_fill_columns(
        "records_removed",
        "accounts",
        "cards",
        "deposits",
        "applications",
        "logins",
        "cards_blocked",
        "total_balance",
    )
    return customers.select(
        "cust_id", "cust_email", "cust_phone", "credit_score", "branch_id", *metrics
    )
