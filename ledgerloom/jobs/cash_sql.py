"""Reference DuckDB SQL for the cash jobs. It processes events sequentially to give the tests expected results."""

from ledgerloom.functions.fragments_sql import CASH, is_code


def posting_ctes(predicate: str) -> str:
    """Build recursive CTEs ending in ``cash_judged``: the events matching ``predicate``, posted in order."""
    return f"""
    lone_vaults AS (
        SELECT branch_id, any_value(v.vault_id) AS vault_id, any_value(v.holdings_amount) AS opening
        FROM (SELECT branch_id, unnest(vaults) AS v FROM branches)
        GROUP BY 1 HAVING count(v) = 1 AND opening IS NOT NULL),
    cash_taken AS MATERIALIZED (
        SELECT *, CASE WHEN {is_code("service_type", "Deposit")} THEN 1
                       WHEN {is_code("service_type", "Withdrawal")} THEN -1 END AS direction
        FROM {CASH} LEFT JOIN lone_vaults USING (branch_id) WHERE {predicate}),
    cash_queue AS MATERIALIZED (
        SELECT branch_id, channel, transaction_id, direction * amount AS change,
               row_number() OVER (PARTITION BY branch_id ORDER BY service_date NULLS LAST, channel, transaction_id) AS n
        FROM cash_taken WHERE direction IS NOT NULL AND opening IS NOT NULL),
    cash_steps(branch_id, n, channel, transaction_id, met, held) AS (
        SELECT branch_id, 0::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::DECIMAL(38,2), opening::DECIMAL(38,2)
        FROM lone_vaults
        UNION ALL
        SELECT q.branch_id, q.n, q.channel, q.transaction_id, held,
               CASE WHEN held + change >= 10000 AND abs(change) < 10000 THEN held + change ELSE held END
        FROM cash_steps s JOIN cash_queue q ON q.branch_id = s.branch_id AND q.n = s.n + 1),
    cash_judged AS (
        SELECT t.*, n, met, held,
               CASE WHEN direction IS NULL THEN 'unsupported_type'
                    WHEN opening IS NULL THEN 'no_single_vault'
                    WHEN met + direction * amount < 10000 THEN 'below_floor'
                    WHEN abs(amount) < 10000 THEN 'posted'
                    ELSE 'amount_out_of_range' END AS outcome,
               CASE WHEN outcome = 'posted' THEN held END AS holdings_amount
        FROM cash_taken t LEFT JOIN cash_steps USING (channel, transaction_id))"""


ATM_POSTINGS_SQL = f"""
WITH RECURSIVE {posting_ctes("channel = 'ATM'")}
SELECT transaction_id, branch_id, outcome, holdings_amount FROM cash_judged
"""

COUNTER_POSTINGS_SQL = f"""
WITH RECURSIVE {posting_ctes("channel = 'In-Store'")}
SELECT branch_id, vault_id, opening AS opening_amount, arg_max(held, n) AS holdings_amount,
       count(*) FILTER (outcome = 'posted') AS posted_events, count(*) FILTER (outcome <> 'posted') AS refused_events
FROM cash_judged GROUP BY 1, 2, 3 HAVING posted_events > 0
"""

VAULT_DAILY_STATEMENT_SQL = f"""
WITH RECURSIVE {posting_ctes("true")}
SELECT branch_id, (service_date AT TIME ZONE 'UTC')::DATE AS service_day, arg_min(met, n) AS opening_amount,
       coalesce(sum(amount) FILTER (outcome = 'posted' AND direction = 1), 0) AS deposited,
       coalesce(sum(amount) FILTER (outcome = 'posted' AND direction = -1), 0) AS withdrawn,
       count(*) FILTER (outcome <> 'posted') AS refused_events, arg_max(held, n) AS closing_amount
FROM cash_judged WHERE n IS NOT NULL GROUP BY 1, 2
"""

VAULT_SHORTFALLS_SQL = f"""
WITH RECURSIVE {posting_ctes("abs(amount) < 10000")},
unrefused AS (
    SELECT t.*, n, opening + sum(change) OVER (PARTITION BY t.branch_id ORDER BY n) AS held
    FROM cash_queue JOIN cash_taken t USING (channel, transaction_id))
SELECT branch_id, vault_id, held AS lowest_amount, service_date AS lowest_at, greatest(10000 - held, 0) AS shortfall
FROM unrefused QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY held, n) = 1
"""
