"""Reference DuckDB SQL for onboarding. It processes requests sequentially to give the tests expected results."""

from ledgerloom.functions.fragments_sql import (
    day,
    first_come_first_served_ctes,
    fold_case_and_accents,
    is_code,
    distinct_requests,
    value,
    parse_integer,
)
from ledgerloom.schema import CUSTOMER_STATUSES

ONBOARDED_CUSTOMERS_SQL = f"""
WITH RECURSIVE
screened AS MATERIALIZED (
    SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
           {value("cust_first_name", "")} AS customer_fn, {value("cust_last_name", "")} AS customer_ln,
           {value("cust_email")} AS email, {value("cust_phone")} AS phone,
           ['email ' || {fold_case_and_accents("email")}, 'phone ' || {fold_case_and_accents("phone")}] AS wants,
           CASE WHEN (length(customer_fn) <= 100 AND length(customer_ln) <= 100
                      AND length(email) <= 100 AND length(phone) <= 20
                      AND {day(value("cust_birth_date"))} IS NOT NULL
                      AND {value("cust_ssn")} IS NOT NULL
                      AND {parse_integer(value("credit_score"))} BETWEEN 300 AND 850
                      AND length({value("cust_address", "")}) <= 500
                      AND {is_code(value("cust_status", "Active"), *CUSTOMER_STATUSES)}
                      AND length({value("branch_id")}) <= 10) IS NOT TRUE THEN 'invalid'
                WHEN {value("branch_id")} NOT IN (SELECT branch_id FROM branches) THEN 'unknown_branch' END AS refusal
    FROM {distinct_requests("add_customer")}),
candidates AS MATERIALIZED (
    SELECT * FROM screened
    WHERE refusal IS NULL AND ({fold_case_and_accents("email")} IN (SELECT {fold_case_and_accents("cust_email")} FROM customers)) IS NOT TRUE
      AND ({fold_case_and_accents("phone")} IN (SELECT {fold_case_and_accents("cust_phone")} FROM customers)) IS NOT TRUE),
{first_come_first_served_ctes("winners", "candidates")},
added AS (
    SELECT *, row_number() OVER (ORDER BY turn) + greatest(0, (SELECT max(cust_id) FROM customers)) AS id FROM winners)
SELECT request_id, coalesce(s.refusal, CASE WHEN id IS NULL THEN 'duplicate' ELSE 'added' END) AS outcome,
       id AS cust_id, a.customer_fn, a.customer_ln, a.email, a.phone
FROM screened s LEFT JOIN added a USING (request_id)
"""
