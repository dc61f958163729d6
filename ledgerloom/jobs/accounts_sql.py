"""DuckDB reference queries that the tests use to verify the account jobs."""

from ledgerloom.functions.fragments_sql import (
    code,
    has_json_key,
    is_code,
    parse_money,
    distinct_requests,
    value,
)
from ledgerloom.schema import ACCOUNT_STATUSES

UPDATED_ACCOUNTS_SQL = f"""
WITH updates AS (
    SELECT account_id, count(*) AS n,
           last(balance ORDER BY requested_at, request_id) FILTER (balance IS NOT NULL) AS last_balance,
           last(state ORDER BY requested_at, request_id) FILTER (state IS NOT NULL) AS last_state
    FROM (
        SELECT *, {parse_money(value("account_balance"), 12)} AS balance, {code(value("status"), ACCOUNT_STATUSES)} AS state
        FROM {distinct_requests("update_account")})
    WHERE {has_json_key("account_balance")} = (balance IS NOT NULL) AND {has_json_key("status")} = (state IS NOT NULL) GROUP BY 1)
SELECT account_id, customer_id, account_type, coalesce(last_balance, account_balance) AS account_balance,
       coalesce(last_state, status) AS status, coalesce(n, 0) AS updates_applied
FROM accounts LEFT JOIN updates USING (account_id)
"""

FROZEN_ACCOUNTS_SQL = f"""
SELECT * REPLACE (CASE WHEN frozen THEN 'Account Frozen' ELSE status END AS status)
FROM (
    SELECT *, ({is_code("account_type", "Business", "Investment")} AND {is_code("status", "Active")}
               AND account_balance < 1000) IS TRUE AS frozen
    FROM accounts)
"""

UNFROZEN_ACCOUNTS_SQL = f"""
SELECT account_id, account_balance, CASE WHEN unfrozen THEN 'Active' ELSE status END AS status, unfrozen,
       CASE WHEN unfrozen THEN (account_balance >= 1000) IS TRUE END AS recovered
FROM (SELECT *, ({is_code("status", "Account Frozen")}) IS TRUE AS unfrozen FROM accounts)
"""
