"""Root cause analysis, correction and release of rows quarantined during the load.

An invalid customer blocks all of their accounts, and each account blocks its payees and tickets. Rows are therefore
traced to their root cause, and releasing a corrected row also releases the descendants blocked only by that row.

A row is identified by ``table_name`` and ``row_key``, its key as a string (``ATM:17`` for a cash event). Rejected
inserts are not handled here: they must be resubmitted so that they go through insert validation and are audited.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from ledgerloom.functions.crypto import encrypt_column
from ledgerloom.functions.payloads import parse_payload
from ledgerloom.operators.joins import (
    flag_matches,
    lookup_join,
    with_shuffle_hint,
    union_tables,
)
from ledgerloom.operators.maintenance import validate_rows
from ledgerloom.plans.load import load_bank
from ledgerloom.schema import BANK_TABLES, TABLES, Table
from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.scratch import materialize, materialize_if_any
from ledgerloom.sources.warehouse import empty_dataframe

_ROW = ["table_name", "row_key"]
_OUTCOME = (
    "table_name string, row_key string, outcome string, corrected string, faults string"
)

# Columns holding customer funds, which are excluded from the bank's totals while a row is quarantined.
_FUNDS = {"accounts": "account_balance", "fixed_deposits": "amount"}


def _read_quarantine(bank: Bank, table: Table) -> DataFrame:
    """Read a table's quarantine, adding ``row_key`` and an ``is_insert`` flag for keys submitted as inserts."""
    row_key = expr(" || ':' || ".join(f"string({name})" for name in table.key))
    rows = bank[f"{table.name}_quarantine"]
    inserts = bank.get(f"{table.name}_insert_outcomes")
    if inserts is None:
        return rows.withColumns({"is_insert": lit(False), "row_key": row_key})
    return flag_matches(
        rows, inserts.select(table.columns[0]).distinct(), "is_insert"
    ).withColumn("row_key", row_key)


def _quarantined_load_rows(bank: Bank, table: Table) -> DataFrame:
    return (
        _read_quarantine(bank, table)
        .filter("NOT is_insert")
        .withColumn("table_name", lit(table.name))
    )


def trace_causes(bank: Bank) -> DataFrame:
    """Return each row quarantined by the load with its ``broken_rules``, ``funds``, ``is_held`` and ``cause``.

    ``is_held`` is true when a row's only violation is a foreign key to a parent that is also quarantined. Such a
    row inherits its parent's root cause. Any other row is its own root cause.
    """
    traced_by_table: dict[str, DataFrame] = {}
    for table in BANK_TABLES:
        rows = _quarantined_load_rows(bank, table)
        inherited_cause = lit(None)
        for field in table.foreign_keys:
            parents = traced_by_table[field.parent].selectExpr(
                "row_key AS parent_key", "cause"
            )
            rows = lookup_join(
                rows.withColumn("parent_key", col(field.name).cast("string")),
                parents,
                "parent_key",
            )
            inherited_cause = expr(
                f"if(broken_rules = array('foreign_key:{field.name}'), cause, NULL)"
            )
        traced_by_table[table.name] = rows.select(
            *_ROW,
            "broken_rules",
            expr(_FUNDS.get(table.name, "NULL")).cast("decimal(15,2)").alias("funds"),
            inherited_cause.isNotNull().alias("is_held"),
            coalesce(inherited_cause, struct(*_ROW)).alias("cause"),
        )
    return union_tables(traced_by_table.values())


def quarantine_causes(spark: SparkSession, source: Source) -> DataFrame:
    """List the root cause rows rejected by the load, with the downstream impact of each.

    ``rows_held`` counts the descendants that are blocked by the row and violate no other rule. ``funds_kept_out``
    sums the account balances and deposits of the row and those descendants. Both help prioritize corrections.
    Nested entries with a duplicate or null key are grouped into one output row. Loads the bank first if needed.
    """
    bank = open_bank(spark, source)
    load_bank(spark, bank)
    root_violations = flatten(collect_set(expr("if(is_held, NULL, broken_rules)")))
    return (
        trace_causes(bank)
        .groupBy("cause.table_name", "cause.row_key")
        .agg(
            array_join(sort_array(array_distinct(root_violations)), ",").alias(
                "faults"
            ),
            count_if("is_held").alias("rows_held"),
            coalesce(F.sum("funds"), lit(0))
            .cast("decimal(38,2)")
            .alias("funds_kept_out"),
        )
    )


def blank_corrections(bank: Bank) -> DataFrame:
    """Build corrections that fill nulls with an empty string, only where that is the column's declared default."""

    def build_table_corrections(table: Table, column_names: list[str]) -> DataFrame:
        defaults = struct(
            *(when(count(name) == 0, "").alias(name) for name in column_names)
        )
        new_values = to_json(defaults, {"ignoreNullFields": "true"}).alias("new_values")
        return (
            _quarantined_load_rows(bank, table)
            .groupBy(*_ROW)
            .agg(new_values)
            .filter("new_values <> '{}'")
            .dropna()
        )

    fillable_columns = {
        table: [field.name for field in table.fields if field.default == ""]
        for table in BANK_TABLES
    }
    return union_tables(
        build_table_corrections(table, names)
        for table, names in fillable_columns.items()
        if names
    )


def _cast_corrections(
    bank: Bank, table: Table, corrections: DataFrame, ssn_key: str | None
) -> DataFrame:
    """Cast a table's corrections into typed values (``new``), columns to update (``fit``) and errors (``unfit``)."""
    non_key_fields = [field for field in table.fields if field.name not in table.key]
    parsed = parse_payload(
        corrections.filter(col("table_name") == table.name), non_key_fields
    )
    if "cust_ssn" in parsed.columns:
        parsed = encrypt_column(parsed, "cust_ssn", bank.key_or_demo(ssn_key))
    parsed = parsed.withColumn(
        "unfit",
        expr("filter(unfit_values, v -> v.reason IN ('overflow', 'malformed'))"),
    )
    new_values = struct(*(field.name for field in non_key_fields)).alias("new")
    return parsed.select(
        "row_key",
        new_values,
        array_except("given", "unfit.column_name").alias("fit"),
        "unfit",
    )


def _apply_corrections(rows: DataFrame) -> DataFrame:
    """Apply corrected values. If a cast failed, keep the existing value and record the raw text in ``unfit_values``."""
    column_names = rows.schema["new"].dataType.names
    remaining_errors = "filter(unfit_values, v -> NOT array_contains(fit || unfit.column_name, v.column_name))"
    return rows.withColumns(
        {
            name: expr(f"if(array_contains(fit, '{name}'), new.{name}, {name})")
            for name in column_names
        }
        | {
            "unfit_values": expr(
                f"if(fit IS NULL, unfit_values, {remaining_errors} || unfit)"
            )
        }
    )


def _release_table(
    bank: Bank,
    table: Table,
    corrections: DataFrame,
    outcomes: dict[str, DataFrame],
    ssn_key: str | None,
) -> DataFrame:
    """Revalidate rows that have a correction or a parent released in ``outcomes``, and release the valid ones."""
    quarantine_table = f"{table.name}_quarantine"
    extra_checks = {}
    rows = lookup_join(
        _read_quarantine(bank, table),
        with_shuffle_hint(_cast_corrections(bank, table, corrections, ssn_key)),
        "row_key",
    )
    is_candidate = isnotnull("fit")
    for field in table.foreign_keys:
        released_keys, quarantined_keys = (
            with_shuffle_hint(
                parents.select(col("row_key").cast(field.type).alias(field.name))
            )
            for parents in (
                outcomes[field.parent].filter("outcome = 'released'"),
                _quarantined_load_rows(bank, TABLES[field.parent]),
            )
        )
        rows = flag_matches(
            flag_matches(rows, released_keys, "parent_released"),
            quarantined_keys,
            "parent_waits",
        )
        is_candidate |= col("parent_released")
        # A new customer may have been assigned a quarantined customer's ID and must not inherit their accounts.
        extra_checks[f"foreign_key:{field.name}"] = col("parent_waits")
    is_candidate &= ~col("is_insert")
    unique_fields = (
        []
        if table.feed
        else [table.fields[0], *(field for field in table.fields if field.unique)]
    )
    with bank.change() as change:
        candidates = materialize_if_any(
            _apply_corrections(rows.filter(is_candidate)).drop(
                "new", "unfit", "broken_rules"
            )
        )
        if candidates is None:
            return empty_dataframe(bank.spark, _OUTCOME)
        validated = validate_rows(
            bank, table, candidates, unique_fields, bank[table.name], extra_checks
        )
        validated = materialize(
            validated.withColumn("broken_rules", array_distinct("broken_rules"))
        )
        is_valid = size("broken_rules") == 0
        columns = bank[quarantine_table].columns
        change.append(table.name, validated.filter(is_valid).select(*table.columns))
        change.replace(
            quarantine_table,
            rows.filter(~is_candidate)
            .select(*columns)
            .union(validated.filter(~is_valid).select(*columns)),
        )
        table_outcomes = validated.select(
            lit(table.name).alias("table_name"),
            "row_key",
            when(is_valid, "released").otherwise("quarantined").alias("outcome"),
            concat_ws(",", "fit").alias("corrected"),
            concat_ws(",", sort_array("broken_rules")).alias("faults"),
        )
        return change.record(f"{table.name}_release_outcomes", table_outcomes)


def _foreign_key_depth(table: Table) -> int:
    return max(
        (_foreign_key_depth(TABLES[field.parent]) + 1 for field in table.foreign_keys),
        default=0,
    )


def release_rows(
    bank: Bank, corrections: DataFrame, ssn_key: str | None = None
) -> DataFrame:
    """Apply corrections to a loaded bank's quarantined rows and move those that pass validation to their tables.

    ``corrections`` has ``table_name``, ``row_key`` and ``new_values``, a JSON object of strings as in a change request.
    Key columns cannot be corrected, and SSNs are encrypted before any write. Identical corrections are deduplicated,
    and conflicting corrections for a row raise ``ValueError``. Existing rows take precedence in uniqueness conflicts.

    Returns each revalidated row with its ``corrected`` columns, its remaining violations (``faults``) and an
    ``outcome`` of ``released`` or ``quarantined``. A correction that matches no quarantined row is reported as
    ``not_found``, so a rerun never releases a row twice. Changes to all tables are committed atomically.
    """
    corrections = corrections.selectExpr(
        "table_name", "string(row_key) AS row_key", "new_values"
    ).distinct()
    if conflict := corrections.groupBy(*_ROW).count().filter("count > 1").first():
        raise ValueError(
            f"There are different corrections for {conflict.table_name} {conflict.row_key}."
        )
    outcomes: dict[str, DataFrame] = {}
    # Use a unique draft name because another run may apply different corrections.
    with bank.draft(f"release-{uuid.uuid4().hex}") as draft:
        for _, tables in groupby(
            sorted(BANK_TABLES, key=_foreign_key_depth), _foreign_key_depth
        ):
            steps = {
                table.name: partial(
                    _release_table, draft, table, corrections, outcomes, ssn_key
                )
                for table in tables
            }
            outcomes.update(zip(steps, side_by_side(bank.spark, steps.values())))
    all_outcomes = union_tables(outcomes.values())
    unmatched = corrections.join(all_outcomes, _ROW, "left_anti")
    return all_outcomes.union(unmatched.selectExpr(*_ROW, "'not_found'", "''", "''"))


def release_quarantined(
    spark: SparkSession,
    source: Source,
    paths: Sequence[str] = (),
    ssn_key: str | None = None,
) -> DataFrame:
    """Correct quarantined rows and release them along with the descendants they blocked.

    ``paths`` are Parquet files with ``table_name``, ``row_key`` and ``new_values``. If none are given, null names,
    titles and addresses are set to their default, an empty string. Loads the bank first if needed. Returns the
    outcome of every revalidated row.
    """
    bank = open_bank(spark, source)
    load_bank(spark, bank)
    return release_rows(
        bank, spark.read.parquet(*paths) if paths else blank_corrections(bank), ssn_key
    )
