"""DuckDB reference queries used by the tests to verify the views."""

from ledgerloom.functions.fragments_sql import CASH, FULL_NAME, code
from ledgerloom.schema import SERVICE_TYPES

CUSTOMER_ACCOUNT_OVERVIEW_SQL = f"""
SELECT cust_id, {FULL_NAME} AS customer_name, sum(account_balance) AS total_balance,
       (SELECT sum(account_balance) FROM accounts own WHERE own.customer_id = cust_id) AS corrected_balance,
       count(beneficiary_id) AS number_of_beneficiaries
FROM accounts LEFT JOIN account_beneficiaries USING (account_id) JOIN customers ON cust_id = customer_id GROUP BY 1, 2
"""

BRANCH_PERFORMANCE_SQL = """
SELECT branch_id, branch_name, count(account_id) AS total_accounts, sum(account_balance) AS total_balance
FROM branches LEFT JOIN (SELECT * FROM accounts JOIN customers ON cust_id = customer_id) USING (branch_id) GROUP BY ALL
"""

TRANSACTION_SUMMARY_SQL = f"""
SELECT {code("service_type", SERVICE_TYPES)} AS transaction_type, count(*) AS transaction_count,
       sum(amount) AS total_amount
FROM {CASH} WHERE channel = 'In-Store' GROUP BY ALL
"""
