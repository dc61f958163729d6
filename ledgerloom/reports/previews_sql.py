"""DuckDB reference queries used by the tests to verify the previews."""

from ledgerloom.functions.fragments_sql import CASH, FULL_NAME, AS_OF_DATE, is_code

LOAN_APPLICANT_PROFILE_SQL = f"""
SELECT cust_id, {FULL_NAME} AS cust_name, credit_score, application_id, amount_requested,
       sum(account_balance) AS total_balance
FROM loan_applications JOIN accounts USING (customer_id) JOIN customers ON cust_id = customer_id GROUP BY ALL
"""

CARD_PAYMENT_OPTIONS_SQL = """
SELECT cust_id, card_id, outstanding_balance, account_id, account_balance
FROM credit_cards JOIN accounts USING (customer_id) JOIN customers ON cust_id = customer_id
"""

CASH_ACTIVITY_WITH_HOLDINGS_SQL = f"""
SELECT channel, transaction_id, branch_id, service_type, service_date, amount, v.vault_id, v.holdings_amount
FROM {CASH} JOIN (SELECT branch_id, unnest(vaults) AS v FROM branches) USING (branch_id) WHERE v IS NOT NULL
"""

LOW_BALANCE_ACCOUNTS_SQL = "SELECT * FROM accounts WHERE account_balance < 1000"

UNDELETABLE_CUSTOMERS_SQL = f"""
SELECT cust_id, application_id, fixeddeposits_id, 'Active' AS status, maturity_date
FROM loan_applications JOIN fixed_deposits d USING (customer_id) JOIN customers ON cust_id = customer_id
WHERE {is_code("d.status", "Active")} AND maturity_date > {AS_OF_DATE}
"""

DEPOSIT_LOOKUP_SQL = """
SELECT * EXCLUDE (interest_schedule) FROM fixed_deposits
WHERE customer_id IN (SELECT customer_id FROM change_requests WHERE request_type = 'delete_customer')
"""
