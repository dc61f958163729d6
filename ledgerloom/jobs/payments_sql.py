"""DuckDB reference queries used by the tests to verify the payment jobs. Requests are evaluated sequentially."""

from ledgerloom.functions.fragments_sql import is_code

# Recursive CTEs ending in ``payments_judged``. The recursion accumulates a list of posted payments per customer.
PAYMENT_CTES = f"""
    payments_taken AS MATERIALIZED (
        SELECT r.*, coalesce(account_balance, 0) AS funds, coalesce(outstanding_balance, 0) AS debt, credit_limit,
               NOT {is_code("c.status", "Blocked")} AS blockable,
               CASE WHEN amount IS NULL OR amount < 0 OR amount >= 10000 THEN 'amount_out_of_range'
                    WHEN (cust_id = a.customer_id AND cust_id = c.customer_id) IS NOT TRUE
                    THEN 'not_owner' END AS refusal
        FROM (SELECT DISTINCT * FROM payment_requests) r
        LEFT JOIN customers ON cust_id = r.customer_id
        LEFT JOIN accounts a ON a.account_id = r.account_id
        LEFT JOIN credit_cards c ON c.card_id = r.card_id),
    payments_queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) AS n
        FROM payments_taken WHERE refusal IS NULL),
    payments_steps(customer_id, n, request_id, held, owed, posted) AS (
        SELECT DISTINCT customer_id, 0::BIGINT, NULL::BIGINT, NULL::DECIMAL(38,2), NULL::DECIMAL(38,2),
               []::STRUCT(a BIGINT, c BIGINT, paid DECIMAL(12,2))[]
        FROM payments_queue
        UNION ALL
        SELECT customer_id, n, request_id, has, owes,
               CASE WHEN amount <= least(has, owes)
                    THEN list_append(posted, {{'a': account_id, 'c': card_id, 'paid': amount}}) ELSE posted END
        FROM (
            SELECT q.*, posted,
                   funds - coalesce(list_sum([p.paid FOR p IN posted IF p.a = account_id]), 0) AS has,
                   debt - coalesce(list_sum([p.paid FOR p IN posted IF p.c = card_id]), 0) AS owes
            FROM payments_steps s JOIN payments_queue q ON q.customer_id = s.customer_id AND q.n = s.n + 1)),
    payments_judged AS MATERIALIZED (
        SELECT t.*, n,
               coalesce(refusal, CASE WHEN held < amount THEN 'insufficient_funds'
                                      WHEN owed < amount THEN 'overpayment' ELSE 'posted' END) AS outcome,
               CAST(CASE WHEN outcome = 'posted' THEN held - amount END AS DECIMAL(12,2)) AS account_balance,
               CAST(CASE WHEN outcome = 'posted' THEN owed - amount END AS DECIMAL(10,2)) AS card_balance
        FROM payments_taken t LEFT JOIN payments_steps USING (request_id))"""

CARD_PAYMENTS_SQL = f"""
WITH RECURSIVE {PAYMENT_CTES}
SELECT request_id, outcome, account_balance, card_balance,
       (n = min(n) FILTER (blockable AND card_balance > credit_limit) OVER (PARTITION BY card_id)) IS TRUE
       AS card_blocked
FROM payments_judged
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH RECURSIVE {PAYMENT_CTES},
sides AS (
    SELECT 'account' AS side, account_id AS entity_id, customer_id, funds AS opening, amount, outcome
    FROM payments_judged
    UNION ALL SELECT 'card', card_id, customer_id, debt, amount, outcome FROM payments_judged)
SELECT side, entity_id, customer_id, opening::DECIMAL(12,2) AS opening_balance, count(*) AS payments,
       sum(amount) AS amount_paid, CAST(opening - sum(amount) AS DECIMAL(12,2)) AS closing_balance
FROM sides WHERE outcome = 'posted' GROUP BY side, entity_id, customer_id, opening
"""

ACCOUNT_DAILY_STATEMENT_SQL = f"""
WITH RECURSIVE {PAYMENT_CTES},
days AS (
    SELECT account_id, customer_id, (requested_at AT TIME ZONE 'UTC')::DATE AS payment_day, funds,
           count(*) AS payments, sum(amount) AS amount_paid
    FROM payments_judged WHERE outcome = 'posted' GROUP BY ALL)
SELECT account_id, customer_id, payment_day,
       CAST(funds + amount_paid - sum(amount_paid) OVER so_far AS DECIMAL(12,2)) AS opening_balance,
       payments, amount_paid, CAST(funds - sum(amount_paid) OVER so_far AS DECIMAL(12,2)) AS closing_balance
FROM days WINDOW so_far AS (PARTITION BY account_id ORDER BY payment_day)
"""
