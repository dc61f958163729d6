"""Cast the string values of incoming requests to typed rows, quarantining invalid values without failing the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit

from ledgerloom.functions.crypto import encrypt_column
from ledgerloom.functions.payloads import parse_payload
from ledgerloom.jobs.accounts import UPDATABLE
from ledgerloom.jobs.requests import (
    ADD_CUSTOMER,
    ARGUMENTS,
    ISSUE_CARD,
    OPEN_ACCOUNT,
    UPDATE_ACCOUNT,
    UPDATE_CARD,
    get_distinct_requests,
)
from ledgerloom.operators.card_states import CARD_VALUES
from ledgerloom.operators.joins import union_tables
from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.feeds import AVAILABLE_NOW, Pace, run_stream, read_feed

QUARANTINE = "unfit_values"
_CONVERTED = "converted_requests"

# For each table, the request types that write to it and the columns they may set.
VALUE_COLUMNS: dict[str, dict[str, Sequence[str]]] = {
    "customers": {ADD_CUSTOMER: TABLES["customers"].columns[1:]},
    "accounts": {
        OPEN_ACCOUNT: TABLES["accounts"].columns[2:],
        UPDATE_ACCOUNT: UPDATABLE,
    },
    "credit_cards": {
        ISSUE_CARD: TABLES["credit_cards"].columns[2:],
        UPDATE_CARD: CARD_VALUES,
    },
}


def typed_requests_table_name(name: str) -> str:
    return f"{name}_typed_requests"


def _cast_request_values(feed: DataFrame, name: str, ssn_key: str) -> DataFrame:
    """Return the deduplicated requests for one table, with their typed values, ``given`` and ``unfit_values``."""
    request_dfs = []
    for kind, columns in VALUE_COLUMNS[name].items():
        requests = get_distinct_requests(feed, kind).select(
            "request_id",
            "requested_at",
            lit(kind).alias("request_type"),
            *ARGUMENTS[kind],
        )
        parsed_requests = parse_payload(
            requests, [TABLES[name][column] for column in columns]
        )
        request_dfs.append(
            encrypt_column(parsed_requests, "cust_ssn", ssn_key)
            if "cust_ssn" in columns
            else parsed_requests
        )
    return union_tables(request_dfs)


def convert_requests(
    bank: Bank, change: ChangeSet, feed: DataFrame, ssn_key: str
) -> None:
    """Append each new insert or update in ``feed`` to its table's typed requests, or quarantine its invalid values."""
    feed = bank.unseen(feed, _CONVERTED, ["request_id"], clustered_by="request_id")
    requests_by_table = {
        name: _cast_request_values(feed, name, ssn_key) for name in VALUE_COLUMNS
    }
    all_requests = materialize(
        union_tables(
            requests.withColumn("table_name", lit(name))
            for name, requests in requests_by_table.items()
        )
    )
    for name, requests in requests_by_table.items():
        valid_requests = all_requests.filter(
            f"table_name = '{name}' AND size(unfit_values) = 0"
        )
        change.append(
            typed_requests_table_name(name),
            valid_requests.select(*requests.columns).drop("unfit_values"),
        )
    change.append(
        QUARANTINE,
        all_requests.select("request_id", "table_name", inline("unfit_values")),
    )
    change.append(_CONVERTED, all_requests.select("request_id"))


def quarantine_unfit_values(
    spark: SparkSession, source: Source, ssn_key: str | None = None
) -> DataFrame:
    """Cast the values of all new inserts and updates to their column types, and return the quarantine table.

    A request whose values are all valid is appended to ``<table>_typed_requests``, with its codes in canonical
    spelling and its SSN encrypted. ``given`` lists the columns it supplied, distinguishing an explicit null from
    an omitted value. Any other request gets one row in ``unfit_values`` per invalid value, with the raw text and a
    reason: ``malformed``, ``overflow``, ``too_long`` or ``unknown_code``. A payload that is not a JSON object of
    strings and nulls gets a single ``no_object`` row, which omits the raw text because it might contain an SSN.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        convert_requests(
            bank, change, bank["change_requests"], bank.key_or_demo(ssn_key)
        )
    return bank[QUARANTINE]


def stream_unfit_values(
    spark: SparkSession,
    source: Source,
    ssn_key: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the streaming equivalent of ``quarantine_unfit_values`` and count invalid values by column and reason.

    ``example`` is the minimum raw value in each group, included to help the sender diagnose the error.
    """
    bank = open_bank(spark, source)
    encryption_key = bank.key_or_demo(ssn_key)
    feed = read_feed(bank, "change_requests", pace)
    run_stream(
        bank,
        "unfit_values",
        feed,
        lambda change, batch: convert_requests(bank, change, batch, encryption_key),
        pace,
    )
    aggregations = count("*").alias("requests"), F.min("raw_value").alias("example")
    return (
        bank[QUARANTINE]
        .groupBy("table_name", "column_name", "reason")
        .agg(*aggregations)
    )
