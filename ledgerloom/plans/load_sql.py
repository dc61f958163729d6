"""DuckDB reference SQL used by the tests to verify the initial load summary."""

from ledgerloom.functions.fragments_sql import (
    first_come_first_served_ctes,
    fold_case_and_accents,
    is_code,
)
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

NESTED_TABLE_PARENTS = {
    "vaults": ("branch_id", "branches"),
    "employees": ("branch_id", "branches"),
    "interest_schedule": ("fixeddeposits_id", "fixed_deposits"),
    "feedback": ("ticket_id", "service_tickets"),
}


def _loaded_ctes(table: str) -> str:
    """Build the CTEs that validate and deduplicate a table, ending in ``loaded_<table>``."""
    rules = [f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS[table].split()]
    rules += [
        f"length({column}) <= {length}"
        for column, length in MAX_LENGTHS.get(table, {}).items()
    ]
    rules += [
        is_code(column, *codes.split(","))
        for column, codes in ALLOWED_CODES.get(table, {}).items()
    ]
    rules += [
        f"{column} {bounds}" for column, bounds in RANGE_CHECKS.get(table, {}).items()
    ]
    if table != "branches":
        column, parent = (FOREIGN_KEYS | NESTED_TABLE_PARENTS)[table]
        rules.append(
            f"{column} IN (SELECT {primary_key_column(parent)} FROM loaded_{parent})"
        )
    valid_rows_clause = f"FROM {distinct_rows_sql(table)} WHERE " + " AND ".join(
        f"({rule}) IS NOT FALSE" for rule in rules
    )
    if table not in UNIQUE_COLUMNS | NESTED_TABLE_PARENTS:
        return f"loaded_{table} AS MATERIALIZED (SELECT * {valid_rows_clause})"
    unique_columns = [primary_key_column(table), *UNIQUE_COLUMNS.get(table, "").split()]
    unique_keys_sql = ", ".join(
        f"'{column} ' || {fold_case_and_accents(f'{column}::VARCHAR')}"
        for column in unique_columns
    )
    return f"""
    sound_{table} AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY {primary_key_column(table)}) AS turn, [{unique_keys_sql}] AS wants {valid_rows_clause}),
    {first_come_first_served_ctes(f"loaded_{table}", f"sound_{table}")}"""


def _row_counts_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {distinct_rows_sql(table).replace("DISTINCT", "")}) AS rows_read,
           (SELECT count(*) FROM {distinct_rows_sql(table)}) AS different, (SELECT count(*) FROM loaded_{table}) AS rows_loaded"""


LOADED_TABLE_CTES = ", ".join(map(_loaded_ctes, REQUIRED_COLUMNS))

LOAD_SUMMARY_SQL = f"""
WITH RECURSIVE {LOADED_TABLE_CTES}
SELECT table_name, rows_read, rows_read - different AS copies_dropped, rows_loaded,
       different - rows_loaded AS rows_quarantined
FROM ({" UNION ALL ".join(map(_row_counts_sql, REQUIRED_COLUMNS))})
"""
