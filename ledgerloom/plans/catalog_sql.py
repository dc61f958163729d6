"""DuckDB reference query used to test the account holder briefing."""

from ledgerloom.reports import metrics_sql, views_sql

ACCOUNT_HOLDER_BRIEFING_SQL = f"""
SELECT cust_id, number_of_beneficiaries, total_fd_balance, suggested_account
FROM ({views_sql.CUSTOMER_ACCOUNT_OVERVIEW_SQL})
JOIN ({metrics_sql.ACTIVE_DEPOSIT_TOTAL_SQL}) USING (cust_id)
JOIN ({metrics_sql.ACCOUNT_SUGGESTION_SQL}) USING (cust_id)
"""
