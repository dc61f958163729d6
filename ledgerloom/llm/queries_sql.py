"""Naive DuckDB SQL reference implementations of selected corpus queries, used by the tests."""

from itertools import permutations

_FILTER_ORDERS = ["".join(order) for order in permutations("ABCDE")]

FILTER_INTERACTIONS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failures AS MATERIALIZED (
    SELECT part, quality, toxic,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS gone
    FROM failures, unnest({_FILTER_ORDERS}) AS orders(filter_order), unnest([1, 2, 3, 4, 5]) AS steps(step))
SELECT part, filter_order, step,
       count(*) FILTER (NOT gone AND NOT fails) AS kept,
       count(*) FILTER (NOT gone AND fails) AS removed,
       count(*) FILTER (gone AND fails) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
       count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
