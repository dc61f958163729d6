"""DuckDB reference queries for the tests: each posting stream's expected output once its feed is fully processed."""

from ledgerloom.functions.fragments_sql import CASH, distinct_requests
from ledgerloom.jobs.cards_sql import CARD_UPDATE_CTES
from ledgerloom.jobs.cash_sql import posting_ctes
from ledgerloom.jobs.customers_sql import ONBOARDED_CUSTOMERS_SQL
from ledgerloom.jobs.guards_sql import DELETION_CTES, OPENING_CTES
from ledgerloom.jobs.loans_sql import SCORING_CTES
from ledgerloom.jobs.logins_sql import FAILED_LOGIN_AUDIT_SQL
from ledgerloom.jobs.payments_sql import CARD_PAYMENTS_SQL

AUDITED_LOGINS_SQL = f"SELECT login_id, table_name, action_type, action_description FROM ({FAILED_LOGIN_AUDIT_SQL})"

ADDED_CUSTOMERS_SQL = f"""
SELECT request_id, cust_id AS customer_id, customer_fn, customer_ln, email, phone
FROM ({ONBOARDED_CUSTOMERS_SQL}) WHERE outcome = 'added'
"""

CARD_BLOCKS_SQL = f"""
WITH RECURSIVE {CARD_UPDATE_CTES}
SELECT request_id, card_id, customer_id, requested_at AS blocked_on, reason FROM card_steps WHERE reason IS NOT NULL
"""

GUARDED_CHANGES_SQL = f"""
WITH RECURSIVE {OPENING_CTES}, {DELETION_CTES},
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) AS n
    FROM (SELECT * FROM openings UNION ALL BY NAME SELECT * FROM deletions)),
steps(request_id, request_type, customer_id, outcome, n, so_far) AS (
    SELECT request_id, request_type, customer_id, outcome, n, [outcome] FROM queue WHERE n = 1
    UNION ALL
    SELECT q.request_id, q.request_type, q.customer_id,
           CASE WHEN q.outcome IN ('opened', 'deleted') AND list_contains(so_far, 'deleted') THEN 'unknown_customer'
                WHEN q.outcome = 'deleted' AND list_contains(so_far, 'opened') THEN 'still_referenced'
                ELSE q.outcome END AS verdict,
           q.n, list_distinct(list_append(so_far, verdict))
    FROM steps s JOIN queue q ON q.customer_id IS NOT DISTINCT FROM s.customer_id AND q.n = s.n + 1)
SELECT request_id, request_type, customer_id, outcome FROM steps
"""

PAYMENT_OUTCOMES_SQL = f"SELECT * EXCLUDE (card_blocked) FROM ({CARD_PAYMENTS_SQL})"

REQUESTED_REVIEWS_SQL = f"""
WITH {SCORING_CTES}
SELECT request_id, application_id, la_score, coalesce(decision, 'unknown_application') AS decision
FROM {distinct_requests("review_loan")} LEFT JOIN scored USING (application_id)
"""

_WITHIN_ALLOWED_LATENESS = (
    "epoch_us(recorded_at) - epoch_us(service_date) <= 86400000000"
)

VAULT_OUTCOMES_SQL = f"""
WITH RECURSIVE {posting_ctes(_WITHIN_ALLOWED_LATENESS)}
SELECT channel, transaction_id, branch_id, outcome, holdings_amount FROM cash_judged
UNION ALL SELECT channel, transaction_id, branch_id, 'late', NULL FROM {CASH} WHERE ({_WITHIN_ALLOWED_LATENESS}) IS NOT TRUE
"""
