"""DuckDB reference query used by the tests to verify the customers remaining after duplicates are merged."""

from ledgerloom.functions.fragments_sql import LOGINS, is_code
from ledgerloom.reports.networks_sql import DUPLICATE_CUSTOMER_CLUSTERS_SQL


def _first_non_empty(column: str) -> str:
    return f"first({column} ORDER BY coalesce({column}::VARCHAR, '') = '', cust_id) AS {column}"


def _cluster_aggregate(aggregate: str, table: str) -> str:
    from_clause = f"{table} JOIN clusters c ON c.cust_id = customer_id"
    return f"(SELECT {aggregate} FROM {from_clause} WHERE c.cluster_id = s.cust_id)"


_SURVIVOR_COLUMNS = ", ".join(
    map(_first_non_empty, ("cust_email", "cust_phone", "credit_score", "branch_id"))
)
_NEWLY_BLOCKED = f"""count(*) FILTER (
    c.cust_id <> c.cluster_id AND outstanding_balance > credit_limit AND NOT {is_code("status", "Blocked")})"""

MERGED_CUSTOMERS_SQL = f"""
WITH clusters AS MATERIALIZED ({DUPLICATE_CUSTOMER_CLUSTERS_SQL}),
survivors AS (
    SELECT min(cust_id) AS cust_id, {_SURVIVOR_COLUMNS}, count(*) - 1 AS records_removed
    FROM customers JOIN clusters USING (cust_id) GROUP BY cluster_id)
SELECT *,
       {_cluster_aggregate("count(*)", "accounts")} AS accounts,
       {_cluster_aggregate("count(*)", "credit_cards")} AS cards,
       {_cluster_aggregate("count(*)", "fixed_deposits")} AS deposits,
       {_cluster_aggregate("count(*)", "loan_applications")} AS applications,
       {_cluster_aggregate("count(*)", LOGINS)} AS logins,
       {_cluster_aggregate(_NEWLY_BLOCKED, "credit_cards")} AS cards_blocked,
       coalesce({_cluster_aggregate("sum(account_balance)", "accounts")}, 0) AS total_balance
FROM survivors s
"""
