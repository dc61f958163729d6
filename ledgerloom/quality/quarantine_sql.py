"""DuckDB reference SQL for the quarantine root cause query, used in tests."""

from ledgerloom.functions.fragments_sql import is_code
from ledgerloom.plans.load_sql import NESTED_TABLE_PARENTS, LOADED_TABLE_CTES
from ledgerloom.quality.checks_sql import (
    ALLOWED_CODES,
    MAX_LENGTHS,
    FOREIGN_KEYS,
    RANGE_CHECKS,
    REQUIRED_COLUMNS,
    UNIQUE_COLUMNS,
    primary_key_column,
    distinct_rows_sql,
)

_FUNDS_COLUMNS = {"accounts": "account_balance", "fixed_deposits": "amount"}


def _root_cause_ctes(table: str) -> str:
    """Build the CTEs for ``traced_<table>``, which lists each rejected row with its root cause."""
    rules = {
        f"not_null:{column}": f"{column} IS NOT NULL"
        for column in REQUIRED_COLUMNS[table].split()
    }
    rules |= {
        f"too_long:{column}": f"length({column}) <= {max_length}"
        for column, max_length in MAX_LENGTHS.get(table, {}).items()
    }
    rules |= {
        f"enum:{column}": is_code(column, *codes.split(","))
        for column, codes in ALLOWED_CODES.get(table, {}).items()
    }
    rules |= {
        f"check:{column}": f"{column} {bounds}"
        for column, bounds in RANGE_CHECKS.get(table, {}).items()
    }
    fk_column, parent_table = (FOREIGN_KEYS | NESTED_TABLE_PARENTS).get(
        table, ("NULL", "nothing")
    )
    if table != "branches":
        parent_keys = (
            f"(SELECT {primary_key_column(parent_table)} FROM loaded_{parent_table})"
        )
        rules[f"foreign_key:{fk_column}"] = (
            f"{fk_column} IS NULL OR {fk_column} IN {parent_keys}"
        )
    violations = ", ".join(
        f"CASE WHEN ({predicate}) IS FALSE THEN '{rule}' END"
        for rule, predicate in rules.items()
    )
    row_key = (
        "channel || ':' || transaction_id"
        if table == "cash_transactions"
        else f"{primary_key_column(table)}::VARCHAR"
    )
    source_columns = (
        "* EXCLUDE (turn, wants)"
        if table in UNIQUE_COLUMNS | NESTED_TABLE_PARENTS
        else "*"
    )
    return f"""
    refused_{table} AS (
        SELECT {row_key} AS row_key, {fk_column}::VARCHAR AS parent_key, {_FUNDS_COLUMNS.get(table, "0")}::DECIMAL(15,2) AS funds,
               coalesce(nullif(concat_ws(',', {violations}), ''), 'unique') AS faults
        FROM (SELECT * FROM {distinct_rows_sql(table)} EXCEPT SELECT {source_columns} FROM loaded_{table})),
    traced_{table} AS MATERIALIZED (
        SELECT r.row_key, r.faults, r.funds, p.row_key IS NOT NULL AS is_held,
               coalesce(p.cause_table, '{table}') AS cause_table, coalesce(p.cause_key, r.row_key) AS cause_key
        FROM refused_{table} r
        LEFT JOIN traced_{parent_table} p ON p.row_key = if(r.faults = 'foreign_key:{fk_column}', r.parent_key, NULL))"""


QUARANTINE_CAUSES_SQL = f"""
WITH RECURSIVE {LOADED_TABLE_CTES},
traced_nothing AS (SELECT '' AS row_key, '' AS cause_table, '' AS cause_key WHERE false),
{", ".join(map(_root_cause_ctes, REQUIRED_COLUMNS))}
SELECT cause_table AS table_name, cause_key AS row_key,
       array_to_string(list_sort(list_distinct(split(string_agg(faults, ',') FILTER (NOT is_held), ','))), ',')
           AS faults,
       count(*) FILTER (is_held) AS rows_held, coalesce(sum(funds), 0) AS funds_kept_out
FROM ({" UNION ALL ".join(f"SELECT * FROM traced_{table}" for table in REQUIRED_COLUMNS)})
GROUP BY cause_table, cause_key
"""
