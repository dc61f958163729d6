"""DuckDB reference queries used by the tests to verify the management summaries."""

from ledgerloom.functions.fragments_sql import CASH, LOGINS, AS_OF_DATE, code, is_code
from ledgerloom.schema import CARD_TYPES

CUSTOMER_FINANCIAL_PROFILE_SQL = f"""
WITH parts AS (SELECT cust_id,
    (SELECT coalesce(sum(account_balance), 0) FROM accounts WHERE customer_id = cust_id) AS account_total,
    (SELECT coalesce(sum(amount), 0) FROM fixed_deposits
     WHERE customer_id = cust_id AND {is_code("status", "Active")}) AS deposit_total,
    (SELECT coalesce(sum(outstanding_balance), 0) FROM credit_cards WHERE customer_id = cust_id) AS card_debt,
    (SELECT coalesce(sum(amount_requested), 0) FROM loan_applications WHERE customer_id = cust_id) AS loans_requested,
    (SELECT count(*) FROM service_tickets t JOIN accounts USING (account_id)
     WHERE customer_id = cust_id AND {is_code("t.status", "Open", "In Progress")}) AS open_tickets,
    (SELECT count(*) FROM {LOGINS}
     WHERE customer_id = cust_id AND {is_code("login_status", "Failed")}) AS failed_logins,
    (SELECT max(login_timestamp) FROM {LOGINS}
     WHERE customer_id = cust_id AND {is_code("login_status", "Success")}) AS last_login
    FROM customers)
SELECT cust_id, account_total, deposit_total, card_debt, account_total + deposit_total - card_debt AS net_position,
       loans_requested, open_tickets, failed_logins, last_login
FROM parts
"""

BRANCH_SCORECARD_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY total_balance DESC) AS INTEGER) AS balance_rank
FROM (
    SELECT branch_id,
        (SELECT count(e) FROM unnest(b.employees) AS staff(e)) AS employee_count,
        (SELECT coalesce(sum(e.salary), 0) FROM unnest(b.employees) AS staff(e)) AS payroll,
        (SELECT count(*) FROM customers WHERE branch_id = b.branch_id) AS customer_count,
        (SELECT coalesce(sum(account_balance), 0) FROM accounts JOIN customers ON cust_id = customer_id
         WHERE branch_id = b.branch_id) AS total_balance,
        (SELECT coalesce(sum(amount), 0) FROM {CASH}
         WHERE branch_id = b.branch_id AND {is_code("service_type", "Deposit")}) AS cash_in,
        (SELECT coalesce(sum(amount), 0) FROM {CASH}
         WHERE branch_id = b.branch_id AND {is_code("service_type", "Withdrawal")}) AS cash_out
    FROM branches b)
"""

CARD_EXPOSURE_BY_BRANCH_SQL = f"""
WITH taken AS (
    SELECT branch_id, coalesce({code("card_type", CARD_TYPES)}, 'Other') AS kind, outstanding_balance, credit_limit
    FROM credit_cards JOIN customers ON cust_id = customer_id JOIN branches USING (branch_id)
    WHERE outstanding_balance IS NOT NULL AND credit_limit IS NOT NULL),
grains AS (
    SELECT 'type' AS grain, * FROM taken
    UNION ALL SELECT 'branch', * REPLACE (NULL AS kind) FROM taken
    UNION ALL SELECT 'bank', * REPLACE (NULL AS branch_id, NULL AS kind) FROM taken)
SELECT grain, branch_id, kind AS card_type, count(*) AS cards,
       count(*) FILTER (outstanding_balance > credit_limit) AS over_limit,
       sum(outstanding_balance) AS total_debt, sum(credit_limit) AS total_limit,
       CASE WHEN total_limit = 0 THEN 0 ELSE 100 * total_debt::DOUBLE / total_limit::DOUBLE END AS utilization
FROM grains GROUP BY 1, 2, 3
"""

TOP_DEBTORS_BY_BRANCH_SQL = """
SELECT branch_id,
       CAST(row_number() OVER (PARTITION BY branch_id ORDER BY total_debt DESC, cust_id) AS INTEGER) AS debt_rank,
       cust_id, total_debt
FROM (
    SELECT branch_id, cust_id, sum(outstanding_balance) AS total_debt
    FROM credit_cards JOIN customers ON cust_id = customer_id JOIN branches USING (branch_id)
    WHERE outstanding_balance > 5000 GROUP BY ALL)
QUALIFY debt_rank <= 10
"""

DEPOSIT_MATURITY_LADDER_SQL = f"""
SELECT *, sum(principal) OVER (ORDER BY maturity_month) AS cumulative_principal
FROM (
    SELECT date_trunc('month', maturity_date)::DATE AS maturity_month, count(*) AS deposits, sum(amount) AS principal,
           round(sum(amount::DECIMAL(24,2) * coalesce(interest_rate, 0) * 0.01), 2) AS annual_interest
    FROM fixed_deposits
    WHERE {is_code("status", "Active")} AND maturity_date > {AS_OF_DATE} AND amount IS NOT NULL GROUP BY 1)
"""

DEPOSIT_INTEREST_DUE_SQL = f"""
SELECT fixeddeposits_id, customer_id, count(*) FILTER (due) AS payments_due,
       min(e.scheduled_date) FILTER (due) AS oldest_due,
       coalesce(sum(e.interest_amount) FILTER (due), 0) AS interest_due,
       coalesce(sum(e.interest_amount) FILTER ({is_code("e.status", "Paid")}), 0) AS interest_paid
FROM (
    SELECT *, {is_code("e.status", "Scheduled")} AND e.scheduled_date <= {AS_OF_DATE} AS due
    FROM (SELECT *, unnest(interest_schedule) AS e FROM fixed_deposits WHERE {is_code("status", "Active")}))
GROUP BY 1, 2 HAVING payments_due > 0
"""

TICKET_FEEDBACK_SUMMARY_SQL = f"""
SELECT branch_id, nullif(lower(trim(issue_category, ' ')), '') AS category, count(*) AS tickets,
       count(*) FILTER ({is_code("t.status", "Open", "In Progress")}) AS open_tickets,
       count(*) FILTER (feedback.rating BETWEEN 1 AND 5) AS ratings,
       avg(feedback.rating) FILTER (feedback.rating BETWEEN 1 AND 5) AS mean_rating
FROM service_tickets t LEFT JOIN accounts USING (account_id) LEFT JOIN customers ON cust_id = customer_id GROUP BY 1, 2
"""
