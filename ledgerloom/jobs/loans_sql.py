"""DuckDB reference queries used by the tests to verify the loan jobs."""

from ledgerloom.functions.fragments_sql import (
    FULL_NAME,
    to_cents,
    code,
    divide_half_up,
    distinct_requests,
)
from ledgerloom.schema import LOAN_TYPES

# Defines the ``scored`` CTE. The score is computed with integer arithmetic, scaled by 10,000.
SCORING_CTES = f"""
    scored AS (
        SELECT *, CASE WHEN la_score >= 0.6 THEN 'Accepted' ELSE 'Declined' END AS decision
        FROM (
            SELECT l.*, {to_cents("amount_requested")} AS asked,
                   CASE WHEN a.customer_id IS NULL THEN NULL WHEN asked = 0 THEN 0
                        ELSE {divide_half_up("5000 * (credit_score * asked + 850 * held)", "850 * asked")} END AS points,
                   CAST(points::DECIMAL(24,0) * 0.0001 AS DECIMAL(24,4)) AS la_score
            FROM loan_applications l
            LEFT JOIN customers ON cust_id = l.customer_id
            LEFT JOIN (SELECT customer_id, {to_cents("sum(account_balance)")} AS held FROM accounts GROUP BY 1) a
                ON a.customer_id = cust_id))"""

LOAN_REVIEWS_SQL = f"""
WITH {SCORING_CTES}
SELECT application_id, la_score, decision, TIMESTAMP '2025-04-15' AS reviewed_at FROM scored
"""

LOAN_STATUS_SQL = f"""
WITH {SCORING_CTES}
SELECT application_id, request_id AS review_id, cust_id, {FULL_NAME} AS customer_name, amount_requested AS loanamount,
       CASE WHEN request_id IS NOT NULL THEN decision END AS loanstatus,
       CASE WHEN request_id IS NOT NULL THEN la_score END AS score
FROM scored JOIN customers ON cust_id = scored.customer_id LEFT JOIN {distinct_requests("review_loan")} USING (application_id)
"""

LOAN_APPROVAL_SUMMARY_SQL = f"""
WITH {SCORING_CTES}
SELECT date_trunc('month', application_date)::DATE AS application_month, {code("loan_type", LOAN_TYPES)} AS loan_type,
       count(*) AS applications, count(*) FILTER (decision = 'Accepted') AS accepted,
       count(*) - count(la_score) AS unscored,
       coalesce(sum(amount_requested) FILTER (decision = 'Accepted'), 0) AS amount_accepted,
       list(la_score ORDER BY la_score NULLS LAST)[(count(la_score) + 1) // 2] AS median_score
FROM scored GROUP BY 1, 2
"""
