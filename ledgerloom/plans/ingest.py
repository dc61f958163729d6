"""Ingest daily CSV files of ATM and counter events into a typed ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, to_date, when

from ledgerloom.functions.text import code
from ledgerloom.operators.joins import flag_matches
from ledgerloom.operators.maintenance import select_distinct_keys
from ledgerloom.schema import CASH_LEDGER, SERVICE_TYPES, TABLES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.text_files import read_csv_lines

CASH = TABLES["cash_transactions"]
QUARANTINE = f"{CASH_LEDGER}_quarantine"


def _read_and_validate_lines(bank: Bank, paths: Sequence[str]) -> DataFrame:
    """Return deduplicated rows. Valid events have a null ``reason``; invalid rows have a ``reason`` and the raw ``line``."""
    lines = flag_matches(
        read_csv_lines(bank.spark, paths, CASH),
        select_distinct_keys(bank, "branches", "branch_id"),
        "has_branch",
    )
    reason = (
        when(
            expr(
                "NOT fits OR transaction_id IS NULL OR channel IS NULL OR recorded_at IS NULL"
            ),
            "malformed",
        )
        .when(~col("has_branch"), "unknown_branch")
        .when(isnull("service_type"), "unknown_service_type")
    )
    validated = lines.withColumn(
        "service_type", code("service_type", SERVICE_TYPES)
    ).select(
        *CASH.columns,
        to_date("recorded_at").alias("recorded_day"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("line"),
    )
    return validated.distinct()


def _filter_new_rows(bank: Bank, validated: DataFrame) -> DataFrame:
    if not (bank.stores(CASH_LEDGER) or bank.stores(CASH.name)):
        return validated
    validated = materialize(validated)
    valid_events = validated.filter("reason IS NULL")
    invalid_lines = validated.filter("reason IS NOT NULL")
    if bank.stores(QUARANTINE):
        invalid_lines = invalid_lines.join(bank[QUARANTINE], "line", "left_anti")
    # Reading the loaded cash table also reads the ledger, so one lookup deduplicates against both.
    log_table, cluster_column = (
        (CASH.name, "transaction_id")
        if bank.stores(CASH.name)
        else (CASH_LEDGER, "recorded_day")
    )
    return bank.unseen(valid_events, log_table, CASH.key, cluster_column).unionByName(
        invalid_lines
    )


def ingest_cash_files(
    spark: SparkSession, source: Source, paths: Sequence[str]
) -> DataFrame:
    """Append events from CSV files or directories to the ledger, which is partitioned by arrival date.

    Events are deduplicated across files and runs. Lines that do not match the schema or have an
    unknown branch or service type are also deduplicated, and quarantined with a rejection reason.
    Returns the full ledger.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        new_rows = _filter_new_rows(bank, _read_and_validate_lines(bank, paths))
        change.sift(
            CASH_LEDGER,
            new_rows,
            isnull("reason"),
            [*CASH.columns, "recorded_day"],
            by=["recorded_day"],
        )
    return bank[CASH_LEDGER].drop("recorded_day")
