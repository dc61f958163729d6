"""Table-level inserts, updates and deletes that enforce the schema's constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.payloads import cast_error_reason, unfit_values
from ledgerloom.functions.rules import broken_rules, canonicalize_code_columns
from ledgerloom.operators.claims import find_rejected_turns, unique_values
from ledgerloom.operators.joins import (
    fits_broadcast,
    flag_matches,
    lookup_join,
    with_shuffle_hint,
)
from ledgerloom.operators.numbering import Order, add_row_numbers
from ledgerloom.schema import AUDIT_TABLES, BANK_TABLES, NOW, TABLES, Field, Table
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.counts import max_from_footers
from ledgerloom.sources.scratch import materialize

# IDs above this leave no headroom to continue the sequence, so they are ignored.
_MAX_USABLE_ID = 2**63 - 2**40


def apply_defaults(
    df: DataFrame, table: Table, now: datetime, *extra_cols: Column
) -> DataFrame:
    """Conform ``df`` to the table's schema. Missing columns take their default; nulls stay null.

    A value that cannot be cast becomes null, and its original value is recorded in ``unfit_values``.
    """

    def column_or_default(field: Field) -> Column:
        if field.name in df.columns:
            return col(field.name)
        return timestamp_literal(now) if field.default == NOW else lit(field.default)

    cast_errors_sql = unfit_values(
        (field.name, f"string({field.name})", cast_error_reason(field))
        for field in table.fields
        if field.name in df.columns
    )
    typed_cols = (
        column_or_default(field).try_cast(field.type).alias(field.name)
        for field in table.fields
    )
    return df.select(
        *typed_cols, expr(f"{cast_errors_sql} AS unfit_values"), *extra_cols
    )


def _deleted_keys_table_name(table_name: str) -> str:
    return f"{table_name}_deleted"


def retire_keys(change: ChangeSet, table_name: str, keys_df: DataFrame) -> None:
    """Delete rows from one table by key, and record tombstones so the keys are never generated again."""
    change.delete(table_name, keys_df)
    change.append(_deleted_keys_table_name(table_name), keys_df)


def _max_id_from_footers(bank: Bank, table_name: str) -> int | None:
    """Return a table's maximum ID from file footer statistics, or ``None`` if they cannot provide it."""
    # A nested table's key may be null, and extracts are not guaranteed to have statistics.
    if not bank.stores(table_name) or TABLES[table_name].nested_in:
        return None
    warehouse = bank.warehouse
    paths = [
        f"{warehouse.folder.path}/{folder}"
        for table in (table_name, _deleted_keys_table_name(table_name))
        for folder in warehouse.folders(table)
    ]
    max_id = (
        max_from_footers(bank.spark, paths, TABLES[table_name].key[0]).first()[0]
        if paths
        else None
    )
    return max(max_id or 0, 0) if (max_id or 0) <= _MAX_USABLE_ID else None


def id_high_water_mark(bank: Bank, table_name: str, *reserved_dfs: DataFrame) -> int:
    """Return the highest ID ever used in a table or listed in the single-column ``reserved_dfs``, at least 0.

    Deleted rows are included so that a new customer cannot inherit a deleted customer's requests and rejections.
    Stored tables are not scanned, so the cost of numbering a micro-batch does not grow with an audit table.
    """
    id_dfs = list(reserved_dfs)
    footer_max_id = _max_id_from_footers(bank, table_name)
    if footer_max_id is None:
        id_dfs.append(bank[table_name].select(TABLES[table_name].key[0]))
        if bank.stores(_deleted_keys_table_name(table_name)):
            id_dfs.append(bank[_deleted_keys_table_name(table_name)])
    if not id_dfs:
        return footer_max_id
    usable_ids_df = (
        reduce(DataFrame.union, id_dfs)
        .toDF("id")
        .filter(col("id").between(0, _MAX_USABLE_ID))
    )
    return max(usable_ids_df.agg(F.max("id")).first()[0] or 0, footer_max_id or 0)


def with_audit_ids(
    bank: Bank, table_name: str, df: DataFrame, order_by: Order
) -> DataFrame:
    """Continue an audit table's ID sequence over ``df``, sorted by ``order_by``, and select the table's columns."""
    table = TABLES[table_name]
    last_id = id_high_water_mark(bank, table_name) if bank.stores(table_name) else 0
    return add_row_numbers(df, order_by, table.key[0], last_id).select(*table.columns)


def assign_ids(
    df: DataFrame, id_col: str, needs_id: Column, order_by: Order, after: int
) -> DataFrame:
    """Assign IDs from ``after + 1`` to rows matching ``needs_id``, sorted by ``order_by``. Other rows keep theirs."""
    existing_id = col(id_col) if id_col in df.columns else lit(None)
    numbered_df = add_row_numbers(
        df.withColumn("has_id", ~needs_id), ["has_id", *order_by], "next_id", after
    )
    return numbered_df.withColumn(
        id_col, when(col("has_id"), existing_id).otherwise(col("next_id"))
    ).drop("has_id", "next_id")


def select_distinct_keys(bank: Bank, table_name: str, alias: str) -> DataFrame:
    """Return a table's distinct keys, aliased to the name of the referencing column."""
    keys_df = bank[table_name].select(col(TABLES[table_name].key[0]).alias(alias))
    return keys_df.distinct() if TABLES[table_name].feed else keys_df


def validate_rows(
    bank: Bank,
    table: Table,
    df: DataFrame,
    unique: Sequence[Field],
    existing_df: DataFrame | None = None,
    guards: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``broken_rules`` to a deduplicated ``df`` and canonicalize its codes. Valid rows get an empty list.

    Each entry in ``unfit_values`` from ``apply_defaults`` violates the ``type`` rule.
    Values, ``guards`` conditions and foreign keys are checked first. Rows that pass are then checked, in key
    order, for conflicts on the ``unique`` fields with ``existing_df`` and with earlier accepted rows.
    """

    def append_violation(condition: Column, rule: str) -> Column:
        return when(condition, array_append("broken_rules", rule)).otherwise(
            col("broken_rules")
        )

    violations = broken_rules(table.fields)
    if "unfit_values" in df.columns:
        type_violations, cast_null_violations = (
            expr(f"transform(unfit_values, v -> '{rule}:' || v.column_name)")
            for rule in ("type", "not_null")
        )
        violations = concat(
            type_violations, array_except(violations, cast_null_violations)
        )
    else:
        df = df.withColumn("unfit_values", expr(unfit_values([])))
    output_cols = [*df.columns, "broken_rules"]
    df = df.withColumn("broken_rules", violations)
    for rule, condition in (guards or {}).items():
        df = df.withColumn("broken_rules", append_violation(condition, rule))
    for field in table.foreign_keys:
        is_orphan = col(field.name).isNotNull() & ~col("has_parent")
        # Use the known size of the whole parent table: the estimate for its keys alone is far too low.
        parent_keys_df = select_distinct_keys(bank, field.parent, field.name)
        df = flag_matches(
            df,
            (
                parent_keys_df
                if fits_broadcast(bank[field.parent])
                else with_shuffle_hint(parent_keys_df)
            ),
            "has_parent",
        )
        df = df.withColumn(
            "broken_rules", append_violation(is_orphan, f"foreign_key:{field.name}")
        ).drop("has_parent")
    if unique:
        # Break ties between rows with the same key by content hash, so the order is deterministic.
        tiebreaker = md5(to_json(struct(*table.columns))).alias("digest")
        df = materialize(df.withColumn("turn", struct(*table.key, tiebreaker)))
        candidates_df = df.filter("size(broken_rules) = 0").select(
            "turn", unique_values(unique)
        )
        existing_values_df = (
            None if existing_df is None else existing_df.select(unique_values(unique))
        )
        df = flag_matches(
            df, find_rejected_turns(candidates_df, existing_values_df), "is_duplicate"
        )
        df = df.withColumn(
            "broken_rules", append_violation(col("is_duplicate"), "unique")
        )
    return df.select(*output_cols).withColumns(canonicalize_code_columns(table.fields))


def store_or_quarantine(
    change: ChangeSet, table: Table, validated_df: DataFrame
) -> None:
    """Append valid rows to the table and invalid rows to its quarantine table."""
    df = validated_df.select(*table.columns, "unfit_values", "broken_rules")
    change.append(
        table.name, df.filter("size(broken_rules) = 0").select(*table.columns)
    )
    change.append(f"{table.name}_quarantine", df.filter("size(broken_rules) > 0"))


def update_rows(
    df: DataFrame, condition: Column, updates: Mapping[str, Column], flag_col: str
) -> DataFrame:
    """Apply ``updates`` to the rows matching ``condition``, and mark those rows in ``flag_col``."""
    flagged_df = df.withColumn(flag_col, coalesce(condition, lit(False)))
    return flagged_df.withColumns(
        {
            name: when(col(flag_col), value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def upsert_by_day(
    bank: Bank,
    change: ChangeSet,
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    day_col: str,
    deletes_df: DataFrame | None = None,
) -> None:
    """Upsert ``df`` on ``key_cols`` and ``day_col``, and delete the stored rows that match ``deletes_df``.

    The table is partitioned by ``day_col``, which must not be null. Only affected partitions are read and
    written, so the cost of a micro-batch does not grow with the table's history.
    """
    affected_days = []
    if bank.stores(table_name):
        df = materialize(df)
        merge_keys = list(dict.fromkeys([*key_cols, day_col]))
        affected_keys_df = (
            df.select(*merge_keys)
            if deletes_df is None
            else df.select(*merge_keys).union(deletes_df.select(*merge_keys))
        )
        affected_days = [
            day
            for (day,) in affected_keys_df.select(col(day_col).cast("string"))
            .distinct()
            .collect()
        ]
        existing_df = bank[table_name].filter(
            col(day_col).isin([lit(day).cast("date") for day in affected_days])
        )
        df = df.unionByName(existing_df.join(affected_keys_df, merge_keys, "left_anti"))
    change.replace_partitions(table_name, df, day_col, set(affected_days))


def is_partitioned_by_day(bank: Bank, table_name: str) -> bool:
    """Return whether a stored table has the partition layout that ``upsert_by_day`` maintains."""
    metadata = bank.warehouse.tables[table_name]
    return any(
        f"/{day_col}=" in folder
        for day_col in metadata.partitioned_by
        for folder in metadata.folders
    )


def _child_foreign_keys(table_name: str) -> Iterator[tuple[Table, Field]]:
    for table in (*BANK_TABLES, *AUDIT_TABLES):
        yield from (
            (table, field) for field in table.foreign_keys if field.parent == table_name
        )


def delete_restricted_keys(bank: Bank, table_name: str) -> DataFrame:
    """Return the ``key`` of each row that cannot be deleted, once per blocking reference.

    A child row blocks its parent's deletion unless the delete cascades to it and it is not blocked itself.
    """
    restricted_key_dfs = [select_distinct_keys(bank, table_name, "key").limit(0)]
    for child, field in _child_foreign_keys(table_name):
        child_df = bank[child.name]
        if field.cascade:
            child_df = child_df.join(
                delete_restricted_keys(bank, child.name).distinct().toDF(*child.key),
                child.key,
                "left_semi",
            )
        restricted_key_dfs.append(child_df.select(field.name))
    return reduce(DataFrame.union, restricted_key_dfs).dropna()


def delete_rows(
    bank: Bank,
    change: ChangeSet,
    table_name: str,
    keys_df: DataFrame,
    **child_deletes: DataFrame,
) -> None:
    """Delete rows by key and cascade to child tables. Keys must be distinct and have no blocking references.

    A caller that has already found the rows to delete from a child table can pass them under that table's name.
    """
    keys_df = keys_df.toDF(*TABLES[table_name].key)
    retire_keys(change, table_name, keys_df)
    for child, field in _child_foreign_keys(table_name):
        if field.cascade:
            deletes_df = child_deletes.get(child.name)
            if deletes_df is None:
                deletes_df = lookup_join(
                    bank[child.name], keys_df.toDF(field.name), field.name, "left_semi"
                )
            delete_rows(bank, change, child.name, deletes_df.select(*child.key))
