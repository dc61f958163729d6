"""DuckDB reference SQL used by the tests to verify each summary table after its final increment."""

from ledgerloom.functions.fragments_sql import CASH, code
from ledgerloom.jobs.accounts_sql import UPDATED_ACCOUNTS_SQL
from ledgerloom.schema import SERVICE_TYPES

DAILY_TRANSACTION_SUMMARY_SQL = f"""
SELECT (service_date AT TIME ZONE 'UTC')::DATE AS service_day, channel,
       {code("service_type", SERVICE_TYPES)} AS transaction_type,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM {CASH} GROUP BY ALL
"""

BRANCH_TOTALS_SQL = f"""
SELECT branch_id, count(account_id) AS total_accounts, sum(opening) AS opening_balance, sum(closing) AS total_balance
FROM branches
LEFT JOIN (
    SELECT branch_id, account_id, a.account_balance AS opening, u.account_balance AS closing
    FROM accounts a JOIN ({UPDATED_ACCOUNTS_SQL}) u USING (account_id) JOIN customers ON cust_id = a.customer_id
) USING (branch_id)
GROUP BY 1
"""
