"""DuckDB reference SQL used by the tests to verify the end-of-day close summary."""

from ledgerloom.functions.fragments_sql import is_code
from ledgerloom.jobs.cash_sql import posting_ctes
from ledgerloom.jobs.loans_sql import SCORING_CTES
from ledgerloom.jobs.payments_sql import PAYMENT_CTES

CLOSE_SUMMARY_SQL = f"""
WITH RECURSIVE {PAYMENT_CTES}, {posting_ctes("true")},
posted AS (SELECT * FROM payments_judged WHERE outcome = 'posted'),
debited AS MATERIALIZED (
    SELECT a.* REPLACE (account_balance - coalesce(paid, 0) AS account_balance)
    FROM accounts a LEFT JOIN (SELECT account_id, sum(amount) AS paid FROM posted GROUP BY 1) USING (account_id)),
{SCORING_CTES.replace("FROM accounts", "FROM debited")},
homes AS (SELECT cust_id AS customer_id, branch_id FROM customers)
SELECT branch_id, coalesce(payments, 0) AS payments_posted, coalesce(paid, 0) AS amount_paid,
       coalesce(frozen, 0) AS accounts_frozen, coalesce(accepted, 0) AS loans_accepted, total_balance, holdings_amount
FROM branches
LEFT JOIN (
    SELECT branch_id, count(*) AS payments, sum(amount) AS paid FROM posted JOIN homes USING (customer_id) GROUP BY 1
) USING (branch_id)
LEFT JOIN (
    SELECT branch_id, sum(account_balance) AS total_balance,
           count(*) FILTER ({is_code("account_type", "Business", "Investment")} AND {is_code("status", "Active")}
                            AND account_balance < 1000) AS frozen
    FROM debited JOIN homes USING (customer_id) GROUP BY 1
) USING (branch_id)
LEFT JOIN (
    SELECT branch_id, count(*) AS accepted FROM scored JOIN homes USING (customer_id)
    WHERE decision = 'Accepted' GROUP BY 1
) USING (branch_id)
LEFT JOIN (SELECT branch_id, arg_max(held, n) AS holdings_amount FROM cash_steps GROUP BY 1) USING (branch_id)
"""
