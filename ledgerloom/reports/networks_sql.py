"""Recursive DuckDB reference SQL for the network reports, used in tests."""

from ledgerloom.functions.fragments_sql import fold_case_and_accents, is_code

_PAYEE_LINKS = """
    links AS MATERIALIZED (
        SELECT DISTINCT cust_id, trim(beneficiary_account_number, ' ') AS token
        FROM account_beneficiaries JOIN accounts USING (account_id) JOIN customers ON cust_id = customer_id
        WHERE token <> '')"""

# Minimum label propagation: IDs propagate along edges to customers with a higher ID.
_CONNECTED_COMPONENT_CTES = """
    spread(cust_id, label) AS (
        SELECT cust_id, cust_id FROM customers
        UNION
        SELECT far.cust_id, label
        FROM (SELECT token, min(label) AS label FROM spread JOIN links USING (cust_id) GROUP BY 1)
        JOIN links far USING (token) WHERE label < far.cust_id),
    lowest AS (SELECT cust_id, min(label) AS label FROM spread GROUP BY 1)"""

DUPLICATE_CUSTOMER_CLUSTERS_SQL = f"""
WITH RECURSIVE
links AS MATERIALIZED (
    SELECT cust_id, 'email ' || {fold_case_and_accents("cust_email")} AS token FROM customers WHERE cust_email <> ''
    UNION ALL SELECT cust_id, 'phone ' || {fold_case_and_accents("cust_phone")} FROM customers WHERE cust_phone <> ''
    UNION ALL SELECT cust_id, 'ssn ' || hex(cust_ssn) FROM customers WHERE octet_length(cust_ssn) > 0),
{_CONNECTED_COMPONENT_CTES}
SELECT cust_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM lowest
"""

SHARED_PAYEE_GROUPS_SQL = f"""
WITH RECURSIVE {_PAYEE_LINKS}, {_CONNECTED_COMPONENT_CTES}
SELECT cust_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size,
       coalesce(sum(held) OVER (PARTITION BY label), 0) AS group_balance
FROM lowest
LEFT JOIN (SELECT customer_id, sum(account_balance) AS held FROM accounts GROUP BY 1) ON customer_id = cust_id
"""

FROZEN_ACCOUNT_PROXIMITY_SQL = f"""
WITH RECURSIVE {_PAYEE_LINKS},
reached(cust_id, hops, nearest_source) USING KEY (cust_id) AS (
    SELECT DISTINCT cust_id, 0, cust_id FROM accounts JOIN customers ON cust_id = customer_id
    WHERE {is_code("status", "Account Frozen")}
    UNION ALL
    SELECT far.cust_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links USING (cust_id) JOIN links far USING (token)
    WHERE far.cust_id NOT IN (SELECT cust_id FROM recurring.reached) GROUP BY 1)
SELECT * FROM reached
"""
