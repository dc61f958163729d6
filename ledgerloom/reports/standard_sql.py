"""DuckDB reference queries used by the tests to verify the standard reports."""

from ledgerloom.functions.fragments_sql import (
    CASH,
    FULL_NAME,
    code,
    fold_case_and_accents,
    is_code,
)

EMPLOYEE_DIRECTORY_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.job_title,
       branch_id || ' - ' || branch_name AS managed_branch, address
FROM (SELECT *, unnest(employees) AS e FROM branches) WHERE e IS NOT NULL
"""

CUSTOMER_BALANCE_SUMMARY_SQL = f"""
SELECT cust_id, {FULL_NAME} AS customer_name, cust_email, cust_phone, count(account_id) AS total_accounts,
       '$ ' || sum(account_balance) AS total_account_balance
FROM customers LEFT JOIN accounts ON customer_id = cust_id GROUP BY ALL
"""

ATM_BRANCH_TOTALS_SQL = f"""
SELECT branch_id, branch_name, {code("service_type", ["Deposit", "Withdrawal"])} AS service_type,
       sum(amount) AS branch_transaction
FROM {CASH} JOIN branches USING (branch_id)
WHERE channel = 'ATM' AND {is_code("service_type", "Deposit", "Withdrawal")} GROUP BY 1, 2, 3
"""

OPEN_TICKETS_BY_CUSTOMER_SQL = f"""
SELECT cust_id, {FULL_NAME} AS customer_name, count(DISTINCT account_id) AS active_accounts, count(*) AS open_tickets
FROM service_tickets t JOIN accounts USING (account_id) JOIN customers ON cust_id = customer_id
WHERE {is_code("t.status", "Open", "In Progress")} GROUP BY ALL
"""

HIGH_CARD_DEBT_SQL = """
SELECT cust_id, cust_first_name, cust_last_name, sum(outstanding_balance) AS total_debt, count(*) AS number_of_accounts
FROM customers JOIN credit_cards ON customer_id = cust_id AND outstanding_balance > 5000 GROUP BY ALL
"""

DEPOSITS_WITH_ACCOUNTS_SQL = f"""
SELECT cust_id, {FULL_NAME} AS cust_name, cust_email, fixeddeposits_id, amount AS fixed_deposit_amount, maturity_date,
       account_id AS primary_account_id, {code("account_type", ["Savings", "Checking"])} AS primary_account_type,
       account_balance AS primary_account_balance
FROM fixed_deposits JOIN accounts a USING (customer_id) JOIN customers ON cust_id = customer_id
WHERE {is_code("a.status", "Active")} AND primary_account_type IS NOT NULL
"""

BENEFICIARY_DEPOSIT_HOLDINGS_SQL = f"""
WITH names AS (
    SELECT customer_id, first(beneficiary_name ORDER BY beneficiary_id) AS beneficiary_name, count(*) AS listings,
           (SELECT sum(amount) FROM fixed_deposits d WHERE d.customer_id = a.customer_id) AS held
    FROM account_beneficiaries JOIN accounts a USING (account_id) GROUP BY customer_id, {fold_case_and_accents("beneficiary_name")})
SELECT cust_id, cust_first_name, cust_last_name, beneficiary_name,
       held * listings AS total_fixed_deposit_holdings, held AS corrected_holdings
FROM names JOIN customers ON cust_id = customer_id
"""

CUSTOMER_TOTAL_BALANCE_SQL = f"""
SELECT cust_id, {FULL_NAME} AS customer_name,
       a.held * greatest(d.n, 1) + d.held * greatest(a.n, 1) AS total_balance, a.held + d.held AS corrected_balance
FROM customers,
     LATERAL (SELECT coalesce(sum(account_balance), 0) AS held, count(*) AS n
              FROM accounts WHERE customer_id = cust_id) a,
     LATERAL (SELECT coalesce(sum(amount), 0) AS held, count(*) AS n
              FROM fixed_deposits WHERE customer_id = cust_id) d
"""
