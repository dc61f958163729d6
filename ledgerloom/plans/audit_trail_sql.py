"""DuckDB reference queries used to test the audit trail and rejection summary."""

from ledgerloom.functions.fragments_sql import LOGINS, is_code, distinct_requests
from ledgerloom.jobs.cards_sql import CARD_UPDATE_CTES
from ledgerloom.jobs.cash_sql import posting_ctes
from ledgerloom.jobs.guards_sql import OPENING_CTES
from ledgerloom.jobs.payments_sql import PAYMENT_CTES

CUSTOMER_AUDIT_TRAIL_SQL = f"""
WITH RECURSIVE {OPENING_CTES}, {CARD_UPDATE_CTES}, {PAYMENT_CTES},
audited(cust_id, kind, source_id, occurred_at) AS (
    SELECT customer_id, 'account_refused', request_id, requested_at FROM openings WHERE outcome = 'below_minimum'
    UNION ALL SELECT customer_id, 'card_blocked', request_id, requested_at FROM card_steps WHERE reason IS NOT NULL
    UNION ALL SELECT customer_id, 'card_payment', request_id, requested_at FROM payments_judged WHERE outcome = 'posted'
    UNION ALL SELECT l.customer_id, 'loan_review', request_id, requested_at
              FROM {distinct_requests("review_loan")} JOIN loan_applications l USING (application_id)
    UNION ALL SELECT customer_id, 'login_failed', login_id, login_timestamp AT TIME ZONE 'UTC'
              FROM {LOGINS} WHERE {is_code("login_status", "Failed")})
SELECT cust_id, row_number() OVER (PARTITION BY cust_id ORDER BY occurred_at NULLS LAST, kind, source_id) AS seq,
       kind, source_id, occurred_at
FROM audited WHERE cust_id IN (SELECT cust_id FROM customers)
"""

REFUSAL_SUMMARY_SQL = f"""
WITH RECURSIVE {PAYMENT_CTES}, {posting_ctes("true")},
judged AS (
    SELECT requested_at AS arrived, 'pay_card' AS kind, outcome FROM payments_judged
    UNION ALL SELECT recorded_at, channel, outcome FROM cash_judged)
SELECT (arrived AT TIME ZONE 'UTC')::DATE AS day, kind, outcome AS reason, false AS is_recorded, count(*) AS refusals
FROM judged WHERE outcome <> 'posted' GROUP BY ALL
"""
