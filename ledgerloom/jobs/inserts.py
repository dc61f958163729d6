"""Insert rows into any bank table, applying its constraints, business rules and insert audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    concat,
    expr,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerloom.functions.crypto import encrypt_column
from ledgerloom.jobs.customers import audit_new_customers
from ledgerloom.jobs.guards import audit_below_minimum_openings, below_minimum
from ledgerloom.jobs.logins import audit_logins
from ledgerloom.jobs.requests import first_matching_outcome
from ledgerloom.operators.joins import union_tables
from ledgerloom.operators.maintenance import (
    apply_defaults,
    assign_ids,
    id_high_water_mark,
    store_or_quarantine,
    validate_rows,
)
from ledgerloom.policy import BUSINESS_TIME
from ledgerloom.schema import TABLES, Table
from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

# Tables in foreign key dependency order: each group references only branches and earlier groups.
_GENERATIONS = (
    ("customers",),
    ("accounts", "fixed_deposits", "loan_applications", "online_banking_logins"),
    ("account_beneficiaries", "service_tickets"),
)

_AUDITS = {
    "customers": ("new_customer", "outcome = 'inserted'"),
    "accounts": ("minimum_balance", "outcome = 'below_minimum'"),
    "online_banking_logins": (
        "login_failed",
        "outcome = 'inserted' AND login_status = 'Failed'",
    ),
}


def _prepare_rows(
    bank: Bank, table: Table, rows: DataFrame, now: datetime, ssn_key: str | None
) -> DataFrame:
    """Encrypt SSNs, apply defaults, deduplicate and assign missing keys, adding a ``digest`` for idempotent reruns.

    The digest of a row without a key includes a batch hash, since only the batch distinguishes a replay
    from an intentional second insert of the same values.
    """
    rows, key_field = (
        rows.select(*(name for name in table.columns if name in rows.columns)),
        table.fields[0],
    )
    if dict(rows.dtypes).get("cust_ssn", "binary") != "binary":
        rows = encrypt_column(
            rows.withColumn("cust_ssn", expr("string(cust_ssn)")),
            "cust_ssn",
            bank.key_or_demo(ssn_key),
        )
    rows = apply_defaults(
        rows, table, now, md5(to_json(struct(*rows.columns))).alias("digest")
    ).distinct()
    is_missing_key = isnull(key_field.name) & ~array_contains(
        "unfit_values.column_name", key_field.name
    )
    if key_field.type != "bigint" or rows.filter(is_missing_key).isEmpty():
        return rows
    (batch_hash,) = rows.agg(bit_xor(xxhash64("digest"))).first()
    rows = rows.withColumn(
        "digest", concat("digest", when(is_missing_key, str(batch_hash)).otherwise(""))
    )
    return assign_ids(
        rows,
        key_field.name,
        is_missing_key,
        table.columns,
        id_high_water_mark(bank, table.name, rows.select(key_field.name)),
    )


def _evaluate_inserts(bank: Bank, table: Table, rows: DataFrame) -> DataFrame:
    business_rules = (
        {"minimum:account_balance": expr(below_minimum(bank.limits))}
        if table.name == "accounts"
        else {}
    )
    if table.feed:
        existing_keys = bank[table.name].select(*table.key)
        validated = validate_rows(
            bank,
            table,
            rows.join(existing_keys.distinct(), table.key, "left_anti"),
            unique=[],
        )
    else:
        unique_fields = [
            table.fields[0],
            *(field for field in table.fields if field.unique),
        ]
        validated = validate_rows(
            bank, table, rows, unique_fields, bank[table.name], business_rules
        )
    outcome = first_matching_outcome(
        "inserted",
        invalid="exists(broken_rules, rule -> rule NOT RLIKE '^(minimum|foreign_key|unique)')",
        below_minimum="exists(broken_rules, rule -> rule LIKE 'minimum%')",
        unknown_parent="exists(broken_rules, rule -> rule LIKE 'foreign_key%')",
        duplicate="size(broken_rules) > 0",
    )
    return validated.withColumn("outcome", outcome)


def _audit_name_column(table: Table) -> Column:
    audit_name, condition = _AUDITS.get(table.name, ("", "false"))
    return when(expr(condition), audit_name)


def _record_inserts(
    bank: Bank, change: ChangeSet, table: Table, outcomes: DataFrame, now: datetime
) -> None:
    store_or_quarantine(change, table, outcomes)
    audit_rows = outcomes.filter("audit IS NOT NULL").withColumn(
        "request_id", lit(None).cast("bigint")
    )
    if table.name == "customers":
        audit_new_customers(change, audit_rows, now)
    elif table.name == "accounts":
        audit_below_minimum_openings(bank, change, audit_rows)
    elif table.name == "online_banking_logins":
        audit_logins(bank, change, audit_rows, now)


def append_rows(
    bank: Bank,
    name: str,
    rows: DataFrame,
    now: datetime = BUSINESS_TIME,
    ssn_key: str | None = None,
) -> DataFrame:
    """Insert a batch of ``rows`` in key order, and return each with ``broken_rules``, ``outcome`` and ``audit``.

    Omitted columns take their defaults, missing keys are generated, and non-binary SSNs are encrypted
    before anything is written. Identical rows are deduplicated, and feed rows whose key already exists
    are skipped. The outcome is the first match among ``invalid``, ``below_minimum``,
    ``unknown_parent``, ``duplicate`` and ``inserted``. Rejected rows are written to ``<name>_quarantine``.
    A value that cannot be cast to its column type marks only its own row ``invalid``, and is quarantined
    as text in ``unfit_values``. New customers, failed logins and accounts below the minimum balance are audited.

    All writes are committed atomically. Replaying a batch does not duplicate inserts, rejections or audits,
    but a previously rejected row is inserted if its missing dependencies have since been added.
    """
    table = TABLES[name]
    log_table = f"{name}_insert_outcomes"
    key_column = table.columns[0]
    rows = _prepare_rows(bank, table, rows, now, ssn_key)
    if bank.stores(log_table):
        already_inserted = bank[log_table].filter("outcome = 'inserted'")
        replayed = (
            rows.drop(key_column)
            .join(already_inserted, "digest")
            .withColumn("broken_rules", array().cast("array<string>"))
        )
        outcomes = _evaluate_inserts(
            bank, table, rows.join(already_inserted, "digest", "left_anti")
        ).unionByName(replayed)
    else:
        outcomes = _evaluate_inserts(bank, table, rows)
    outcomes = materialize(outcomes.withColumn("audit", _audit_name_column(table)))
    new_outcomes = (
        outcomes.join(bank[log_table], ["digest", "outcome"], "left_anti")
        if bank.stores(log_table)
        else outcomes
    )
    with bank.change() as change:
        change.append(log_table, new_outcomes.select("digest", key_column, "outcome"))
        _record_inserts(bank, change, table, new_outcomes, now)
    return outcomes.select(
        *table.columns, "unfit_values", "broken_rules", "outcome", "audit"
    )


def _outcomes(name: str, outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(
        f"'{name}' AS table_name",
        f"{outcomes.columns[0]} AS row_key",
        "outcome",
        "audit",
    )


def insert_rows(
    spark: SparkSession,
    source: Source,
    name: str,
    paths: Sequence[str],
    now: datetime = BUSINESS_TIME,
    ssn_key: str | None = None,
) -> DataFrame:
    """Insert rows from Parquet files into a table, with defaults, generated ids, validation and audits.

    Returns each row's key, its outcome and the audit it triggered. Rejected rows are quarantined.
    """
    return _outcomes(
        name,
        append_rows(
            open_bank(spark, source), name, spark.read.parquet(*paths), now, ssn_key
        ),
    )


def insert_extracts(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Ingest the customer, account, deposit, loan, login, beneficiary and ticket extracts as new records.

    Unlike the initial load, this applies the minimum balance check and the insert audits to the extracted rows.
    It starts from the existing warehouse data, or from branches alone if there is none. Returns each row's outcome.
    """
    source_bank = open_bank(spark, source)
    bank = source_bank.with_extracts({"branches": source_bank.extract("branches")})

    def insert_extract(name: str) -> DataFrame:
        return _outcomes(name, append_rows(bank, name, source_bank.extract(name), now))

    return union_tables(
        outcomes
        for table_names in _GENERATIONS
        for outcomes in side_by_side(
            spark, [partial(insert_extract, name) for name in table_names]
        )
    )
