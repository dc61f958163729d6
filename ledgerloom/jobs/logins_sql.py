"""DuckDB reference query used by the tests to verify the failed login audit."""

from ledgerloom.functions.fragments_sql import LOGINS, is_code

FAILED_LOGIN_AUDIT_SQL = f"""
SELECT row_number() OVER (ORDER BY login_id) AS audit_id, 'Online_Banking_Logins' AS table_name,
       'LOGIN_FAIL' AS action_type,
       printf('Failed login from IP %s for Customer ID: %d', ip_address, customer_id) AS action_description,
       login_id, TIMESTAMP '2025-04-15' AS action_timestamp
FROM {LOGINS} WHERE {is_code("login_status", "Failed")}
"""
