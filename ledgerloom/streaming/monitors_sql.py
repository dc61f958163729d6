"""DuckDB reference queries for the tests: each monitor's expected output once its feeds are fully processed."""

from ledgerloom.functions.fragments_sql import CASH, LOGINS, code, is_code

_FAILURES = f"""(
    SELECT * FROM {LOGINS}
    WHERE {is_code("login_status", "Failed")} AND customer_id IS NOT NULL AND login_timestamp IS NOT NULL)"""

ATM_DAILY_TOTALS_SQL = f"""
SELECT branch_id, (service_date AT TIME ZONE 'UTC')::DATE AS service_day,
       {code("service_type", ["Deposit", "Withdrawal"])} AS service_type,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM {CASH} JOIN branches USING (branch_id)
WHERE channel = 'ATM' AND service_date IS NOT NULL AND {is_code("service_type", "Deposit", "Withdrawal")}
GROUP BY 1, 2, 3
"""

FAILED_LOGIN_BURSTS_SQL = f"""
SELECT customer_id, min(login_timestamp) AS first_failure, max(login_timestamp) AS last_failure, count(*) AS failures,
       count(DISTINCT lower(ip_address)) AS addresses
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY login_timestamp) AS burst
    FROM (
        SELECT *, login_timestamp - INTERVAL 10 MINUTE
                  > lag(login_timestamp) OVER (PARTITION BY customer_id ORDER BY login_timestamp) AS starts
        FROM {_FAILURES}))
GROUP BY customer_id, burst HAVING count(*) >= 5
"""

FLAGGED_PAYMENTS_SQL = f"""
SELECT request_id, customer_id, amount, count(*) AS failures, max(login_timestamp) AS last_failure
FROM (SELECT DISTINCT * FROM payment_requests) JOIN {_FAILURES} USING (customer_id)
WHERE epoch_us(requested_at) - epoch_us(login_timestamp) BETWEEN 0 AND 3600000000 GROUP BY 1, 2, 3
"""
