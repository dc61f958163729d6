"""Row factories with valid defaults, and helpers to read and write extracts. All test data is synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.schema import EXTRACTS, TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)
FIRST_DELIVERY = START + timedelta(days=30)

# Dummy key, for tests only.
SSN_KEY = "test-key"


def timestamp_at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START + timedelta(minutes=minutes)


def naive_timestamp_at(minutes: float | None) -> datetime | None:
    return None if minutes is None else timestamp_at(minutes).replace(tzinfo=None)


def money(amount: str | int | None) -> Decimal | None:
    return None if amount is None else Decimal(amount).quantize(Decimal("0.01"))


def branch(name: str = "B1", *holdings: str | int | None, **overrides) -> dict:
    vaults = [
        {"vault_id": 10 * int(name[1:]) + n, "holdings_amount": money(amount)}
        for n, amount in enumerate(holdings)
    ]
    return {
        "branch_id": name,
        "branch_name": f"{name} Office",
        "address": "1 Row",
        "phone": name,
        "vaults": vaults,
    } | overrides


def customer(cust_id: int, **overrides) -> dict:
    return {
        "cust_id": cust_id,
        "cust_first_name": "Ana",
        "cust_last_name": f"No{cust_id}",
        "cust_email": f"c{cust_id}@bank.test",
        "cust_phone": f"phone-{cust_id}",
        "cust_birth_date": date(1980, 1, 1),
        "cust_ssn": f"cipher-{cust_id}".encode(),
        "credit_score": 680,
        "cust_address": "2 Row",
        "cust_status": "Active",
        "branch_id": "B1",
    } | overrides


def account(
    account_id: int, customer_id: int | None, balance: str | int | None = 0, **overrides
) -> dict:
    return {
        "account_id": account_id,
        "customer_id": customer_id,
        "account_type": "Checking",
        "account_balance": money(balance),
        "status": "Active",
    } | overrides


def payee(
    beneficiary_id: int,
    account_id: int | None,
    account_number: str | None = "out-1",
    name: str | None = "Bo",
) -> dict:
    return {
        "beneficiary_id": beneficiary_id,
        "account_id": account_id,
        "beneficiary_name": name,
        "beneficiary_account_number": account_number,
    }


def card(
    card_id: int,
    customer_id: int | None,
    balance: str | int | None = 0,
    limit: str | int | None = 9000,
    **overrides,
) -> dict:
    return {
        "card_id": card_id,
        "customer_id": customer_id,
        "card_type": "Visa",
        "card_number": f"card-{card_id}",
        "expiry_date": date(2030, 1, 1),
        "cvv": 0,
        "credit_limit": money(limit),
        "outstanding_balance": money(balance),
        "status": "Active",
    } | overrides


def deposit(
    deposit_id: int,
    customer_id: int | None,
    amount: str | int | None = 1000,
    rate: str | None = "4",
    **overrides,
) -> dict:
    return {
        "fixeddeposits_id": deposit_id,
        "customer_id": customer_id,
        "amount": money(amount),
        "interest_rate": money(rate),
        "maturity_date": date(2026, 1, 1),
        "status": "Active",
    } | overrides


def application(
    application_id: int,
    customer_id: int | None,
    amount: str | int | None = 1000,
    **overrides,
) -> dict:
    return {
        "application_id": application_id,
        "customer_id": customer_id,
        "application_date": date(2025, 2, 3),
        "loan_type": "Home",
        "amount_requested": money(amount),
    } | overrides


def ticket(ticket_id: int, account_id: int | None = 1, **overrides) -> dict:
    return {
        "ticket_id": ticket_id,
        "account_id": account_id,
        "created_date": timestamp_at(0),
        "issue_category": "Fees",
    } | overrides


def login(
    login_id: int,
    customer_id: int | None,
    minute: float | None,
    status: str | None = "Failed",
    ip="192.0.2.1",
) -> dict:
    return {
        "login_id": login_id,
        "customer_id": customer_id,
        "login_timestamp": naive_timestamp_at(minute),
        "login_status": status,
        "ip_address": ip,
    }


def event(
    transaction_id: int, service_type: str | None, amount: str | int | None, **overrides
) -> dict:
    """Build an ATM transaction whose service and recorded times are ``transaction_id`` minutes after ``START``."""
    return {
        "transaction_id": transaction_id,
        "channel": "ATM",
        "branch_id": "B1",
        "service_type": service_type,
        "service_date": timestamp_at(transaction_id),
        "amount": money(amount),
        "recorded_at": timestamp_at(transaction_id),
    } | overrides


def payment(
    request_id: int,
    customer_id: int | None,
    account_id: int | None,
    card_id: int | None,
    amount,
    **overrides,
) -> dict:
    ids = {"customer_id": customer_id, "account_id": account_id, "card_id": card_id}
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(request_id),
        **ids,
        "amount": money(amount),
    } | overrides


def request(
    request_id: int,
    request_type: str,
    new_values: dict | str | None = None,
    **overrides,
) -> dict:
    payload = json.dumps(new_values) if isinstance(new_values, dict) else new_values
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(request_id),
        "request_type": request_type,
        "new_values": payload,
    } | overrides


def new_customer(email: str | None, phone: str | None, **overrides) -> dict:
    defaults = {
        "cust_birth_date": "1990-05-06",
        "cust_ssn": "000-00-0001",
        "credit_score": "700",
        "branch_id": "B1",
    }
    return {"cust_email": email, "cust_phone": phone, **defaults} | overrides


def new_card(number: str | None, **overrides) -> dict:
    return {
        "card_type": "Visa",
        "card_number": number,
        "expiry_date": "2030-01-31",
        "cvv": "0",
        "credit_limit": "500",
    } | overrides


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLES[name].extract_ddl))


def append_extract_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table's directory, with a later modification time than the existing files."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file = table_dir / f"{file_index:04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(name)), file)
    os.utime(file, (FIRST_DELIVERY.timestamp() + file_index,) * 2)


def write_extracts(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name in EXTRACTS:
        append_extract_file(folder, name, tables.get(name, []))
    return str(folder)


def read_extracts(folder: Path | str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        for name in EXTRACTS
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), ordered by the first column of ``df``."""
    rows = df.orderBy(df.columns[0], *columns).select(*columns).toArrow().to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]
