"""Reference DuckDB SQL for the card jobs. It processes requests sequentially to give the tests expected results."""

from ledgerloom.functions.fragments_sql import (
    code,
    day,
    first_come_first_served_ctes,
    fold_case_and_accents,
    has_json_key,
    parse_money,
    distinct_requests,
    value,
    parse_integer,
)
from ledgerloom.schema import CARD_STATUSES, CARD_TYPES

_BALANCE = "outstanding_balance"
_LIMIT = "credit_limit"
_STATUS = "status"

ISSUED_CARDS_SQL = f"""
WITH RECURSIVE
screened AS MATERIALIZED (
    SELECT request_id, card_id, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
           {fold_case_and_accents(value("card_number"))} AS number, ['id ' || card_id, 'number ' || number] AS wants,
           {parse_money(value(_BALANCE, "0.00"), 10)} AS balance, {code(value(_STATUS, "Active"), CARD_STATUSES)} AS state,
           CASE WHEN ({code(value("card_type"), CARD_TYPES)} IS NOT NULL
                      AND length({value("card_number")}) <= 16
                      AND {day(value("expiry_date"))} IS NOT NULL
                      AND {parse_integer(value("cvv"))} IS NOT NULL
                      AND {parse_money(value(_LIMIT), 10)} IS NOT NULL
                      AND (balance IS NOT NULL OR {value(_BALANCE)} IS NULL)
                      AND (state IS NOT NULL OR {value(_STATUS)} IS NULL)) IS NOT TRUE THEN 'invalid'
                WHEN (customer_id IN (SELECT cust_id FROM customers)) IS NOT TRUE THEN 'unknown_customer' END AS refusal
    FROM {distinct_requests("issue_card")}),
candidates AS MATERIALIZED (
    SELECT * FROM screened
    WHERE refusal IS NULL AND (card_id IN (SELECT card_id FROM credit_cards)) IS NOT TRUE
      AND (number IN (SELECT {fold_case_and_accents("card_number")} FROM credit_cards)) IS NOT TRUE),
{first_come_first_served_ctes("winners", "candidates")},
issued AS (
    SELECT request_id, balance, state,
           coalesce(card_id, count(*) FILTER (card_id IS NULL) OVER (ORDER BY turn) + greatest(
               0, (SELECT max(card_id) FROM credit_cards), (SELECT max(card_id) FROM change_requests))) AS card_id
    FROM winners)
SELECT request_id, coalesce(refusal, CASE WHEN i.card_id IS NULL THEN 'duplicate' ELSE 'issued' END) AS outcome,
       i.card_id, i.balance AS outstanding_balance, i.state AS status
FROM screened LEFT JOIN issued i USING (request_id)
"""

# Recursive CTEs ending in ``card_steps``: each card's initial state and its state after every valid update.
CARD_UPDATE_CTES = f"""
    card_updates AS MATERIALIZED (
        SELECT request_id, requested_at, card_id,
               {has_json_key(_BALANCE)} AS sets_balance, {parse_money(value(_BALANCE), 10)} AS new_balance,
               {parse_money(value(_LIMIT), 10)} AS new_limit,
               {has_json_key(_STATUS)} AS sets_state, {code(value(_STATUS), CARD_STATUSES)} AS new_state,
               j IS NOT NULL AND (new_balance IS NOT NULL OR {value(_BALANCE)} IS NULL)
                   AND (new_limit IS NOT NULL OR NOT {has_json_key(_LIMIT)})
                   AND (new_state IS NOT NULL OR {value(_STATUS)} IS NULL) AS is_valid
        FROM {distinct_requests("update_card")}),
    card_queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY requested_at, request_id) AS n
        FROM card_updates WHERE is_valid),
    card_steps(card_id, customer_id, n, request_id, requested_at, balance, ceiling, state, old_state, reason) AS (
        SELECT card_id, customer_id, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMPTZ, outstanding_balance, credit_limit,
               coalesce({code("status", CARD_STATUSES)}, status), NULL::VARCHAR, NULL::VARCHAR
        FROM credit_cards
        UNION ALL
        SELECT card_id, customer_id, n, request_id, requested_at, owed, allowed,
               CASE WHEN blocks THEN 'Blocked' WHEN sets_state THEN new_state ELSE state END, state,
               CASE WHEN blocks THEN format('Outstanding Balance ({{}}) exceeded Credit Limit ({{}})',
                                            owed::TEXT, allowed::TEXT) END
        FROM (
            SELECT q.*, customer_id, state, CASE WHEN sets_balance THEN new_balance ELSE balance END AS owed,
                   coalesce(new_limit, ceiling) AS allowed, owed > allowed AND state <> 'Blocked' AS blocks
            FROM card_steps s JOIN card_queue q ON q.card_id = s.card_id AND q.n = s.n + 1))"""

CARD_UPDATES_SQL = f"""
WITH RECURSIVE {CARD_UPDATE_CTES}
SELECT request_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN n IS NULL THEN 'unknown_card'
            WHEN reason IS NULL THEN 'updated' ELSE 'blocked' END AS outcome,
       old_state AS old_status, state AS new_status, reason
FROM card_updates LEFT JOIN card_steps USING (request_id)
"""

CARD_HISTORY_SQL = f"""
WITH RECURSIVE {CARD_UPDATE_CTES},
versions AS (
    SELECT * FROM card_steps WINDOW card AS (PARTITION BY card_id ORDER BY n)
    QUALIFY n = 0 OR balance IS DISTINCT FROM lag(balance) OVER card
         OR ceiling IS DISTINCT FROM lag(ceiling) OVER card OR state IS DISTINCT FROM lag(state) OVER card)
SELECT card_id, row_number() OVER card - 1 AS version, requested_at AS valid_from,
       lead(requested_at) OVER card AS valid_to,
       balance AS outstanding_balance, ceiling AS credit_limit, state AS status
FROM versions WINDOW card AS (PARTITION BY card_id ORDER BY n)
"""
