"""DuckDB reference SQL for the metrics, used in tests."""

from ledgerloom.functions.fragments_sql import (
    FULL_NAME,
    to_cents,
    divide_half_up,
    is_code,
)
from ledgerloom.policy import PRODUCTS_BY_AGE, SENIOR_PRODUCT

DEBT_TO_LIQUIDITY_SQL = f"""
SELECT cust_id, {divide_half_up("1000000 * owed * a.n", "held * c.n")} / 1e6 AS debt_to_liquidity,
       {divide_half_up("1000000 * owed", "held")} / 1e6 AS corrected_ratio
FROM (SELECT customer_id, {to_cents("sum(outstanding_balance)")} AS owed, count(*) AS n FROM credit_cards GROUP BY 1) c
JOIN (SELECT customer_id, {to_cents("sum(account_balance)")} AS held, count(*) AS n FROM accounts GROUP BY 1) a
    USING (customer_id)
JOIN customers ON cust_id = customer_id
"""

DEPOSIT_ANNUAL_RETURN_SQL = f"""
SELECT customer_id, fixeddeposits_id, amount, interest_rate, status,
       earning * {divide_half_up(to_cents("interest_rate"), "100")} / 1e4 AS apr_return,
       earning * {to_cents("interest_rate")} / 1e6 AS corrected_return
FROM (SELECT *, CASE WHEN {is_code("status", "Active")} THEN {to_cents("amount")} END AS earning FROM fixed_deposits)
"""

_YOUTH, _STUDENT, _STANDARD = (product for _, product in PRODUCTS_BY_AGE)

ACCOUNT_SUGGESTION_SQL = f"""
SELECT cust_id, {FULL_NAME} AS full_name,
       CASE WHEN cust_birth_date > DATE '2007-04-15' THEN '{_YOUTH}'
            WHEN cust_birth_date > DATE '1999-04-15' THEN '{_STUDENT}'
            WHEN cust_birth_date > DATE '1965-04-15' THEN '{_STANDARD}'
            ELSE '{SENIOR_PRODUCT}' END AS suggested_account
FROM customers
"""

CARD_UTILIZATION_SQL = f"""
SELECT card_id, customer_id, card_type, outstanding_balance, credit_limit,
       CASE WHEN credit_limit = 0 THEN '0.00%'
            WHEN abs(points) < 100000 THEN CAST(points::BIGINT * 0.01 AS DECIMAL(5,2)) || '%'
       END AS utilization_percentage
FROM (SELECT *, {divide_half_up("10000 * " + to_cents("outstanding_balance"), to_cents("credit_limit"))} AS points
      FROM credit_cards)
"""

ACTIVE_DEPOSIT_TOTAL_SQL = f"""
SELECT cust_id, coalesce(sum(amount) FILTER ({is_code("status", "Active")}), 0) AS total_fd_balance
FROM customers LEFT JOIN fixed_deposits ON customer_id = cust_id GROUP BY 1
"""
