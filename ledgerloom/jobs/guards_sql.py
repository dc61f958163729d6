"""Reference DuckDB SQL for account openings and customer deletions. It gives the tests expected results."""

from ledgerloom.functions.fragments_sql import (
    AS_OF_DATE,
    is_code,
    parse_money,
    distinct_requests,
    value,
)
from ledgerloom.policy import REJECTION_MESSAGES
from ledgerloom.schema import ACCOUNT_STATUSES, ACCOUNT_TYPES

# CTEs that evaluate each request against the initial state, before any other request is applied.
OPENING_CTES = f"""
    openings AS MATERIALIZED (
        SELECT *, {parse_money(value("account_balance", "0.00"), 12)} AS balance,
               CASE WHEN (balance IS NOT NULL AND {is_code(value("account_type"), *ACCOUNT_TYPES)}
                          AND {is_code(value("status", "Active"), *ACCOUNT_STATUSES)}) IS NOT TRUE THEN 'invalid'
                    WHEN {is_code(value("account_type"), "Savings", "Checking")} AND balance < 5000 THEN 'below_minimum'
                    WHEN (customer_id IN (SELECT cust_id FROM customers)) IS NOT TRUE THEN 'unknown_customer'
                    ELSE 'opened' END AS outcome
        FROM {distinct_requests("open_account")})"""

DELETION_CTES = f"""
    deletions AS MATERIALIZED (
        SELECT *, CASE WHEN (customer_id IN (SELECT cust_id FROM customers)) IS NOT TRUE THEN 'unknown_customer'
                       WHEN customer_id IN (
                           SELECT customer_id FROM loan_applications
                           UNION SELECT customer_id FROM fixed_deposits
                           WHERE {is_code("status", "Active")} AND maturity_date > {AS_OF_DATE}) THEN 'has_obligations'
                       WHEN customer_id IN (
                           SELECT customer_id FROM accounts UNION SELECT customer_id FROM fixed_deposits
                           UNION SELECT customer_id FROM online_banking_logins) THEN 'still_referenced'
                       ELSE 'deleted' END AS outcome
        FROM {distinct_requests("delete_customer")})"""

OPENED_ACCOUNTS_SQL = f"""
WITH {OPENING_CTES}
SELECT request_id, outcome,
       CASE WHEN outcome = 'opened' THEN greatest(0, (SELECT max(account_id) FROM accounts))
            + row_number() OVER (PARTITION BY outcome ORDER BY requested_at, request_id) END AS account_id,
       CASE WHEN outcome = 'below_minimum' THEN round(balance)::BIGINT END AS amount_recorded,
       CASE WHEN outcome = 'below_minimum' THEN '{REJECTION_MESSAGES["below_minimum"]}' END AS message
FROM openings
"""

DELETED_CUSTOMERS_SQL = f"""
WITH {DELETION_CTES},
judged AS (
    SELECT request_id, customer_id,
           CASE WHEN outcome = 'deleted'
                AND row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) > 1
                THEN 'unknown_customer' ELSE outcome END AS outcome
    FROM deletions)
SELECT *, (SELECT count(*) FROM credit_cards c WHERE c.customer_id = judged.customer_id AND outcome = 'deleted')
       AS cards_deleted
FROM judged
"""
