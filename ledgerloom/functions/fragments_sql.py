"""DuckDB SQL fragments for the independent reference queries that define each query's expected result."""

from __future__ import annotations

from collections.abc import Iterable

FULL_NAME = "cust_first_name || ' ' || cust_last_name"
AS_OF_DATE = "DATE '2025-04-15'"
CASH = "(SELECT DISTINCT * FROM cash_transactions)"
LOGINS = "(SELECT DISTINCT * FROM online_banking_logins)"


def is_code(column: str, *codes: str) -> str:
    return (
        f"upper(trim({column}, ' ')) IN ("
        + ", ".join(f"'{code.upper()}'" for code in codes)
        + ")"
    )


def code(column: str, codes: Iterable[str]) -> str:
    cases = " ".join(
        f"WHEN '{canonical.upper()}' THEN '{canonical}'" for canonical in codes
    )
    return f"(CASE upper(trim({column}, ' ')) {cases} END)"


def fold_case_and_accents(column: str) -> str:
    return f"upper(strip_accents({column}))"


def to_cents(amount: str) -> str:
    return f"CAST(CAST({amount} AS DECIMAL(30,2)) * 100 AS HUGEINT)"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero."""
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"


def distinct_requests(request_type: str) -> str:
    """Build a subquery of one type's distinct requests. ``j`` is ``new_values`` if a JSON object, else null."""
    return f"""(
        SELECT *, CASE WHEN json_valid(new_values) AND regexp_matches(new_values, '^\\s*[{{]') THEN new_values END AS j
        FROM (SELECT DISTINCT * FROM change_requests WHERE request_type = '{request_type}'))"""


def has_json_key(key: str) -> str:
    return f"list_contains(json_keys(j), '{key}')"


def value(key: str, default: str | None = None) -> str:
    text = f"json_extract_string(j, '{key}')"
    return (
        text
        if default is None
        else f"(CASE WHEN {has_json_key(key)} THEN {text} ELSE '{default}' END)"
    )


def parse_money(text: str, precision: int) -> str:
    well_formed = f"regexp_full_match({text}, '-?\\d+(\\.\\d\\d?)?')"
    return (
        f"(CASE WHEN {well_formed} THEN TRY_CAST({text} AS DECIMAL({precision},2)) END)"
    )


def parse_integer(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '-?\\d+') THEN TRY_CAST({text} AS INTEGER) END)"


def day(text: str) -> str:
    well_formed = (
        f"regexp_full_match({text}, '\\d{{4}}-\\d\\d-\\d\\d') AND {text} >= '0001'"
    )
    return f"(CASE WHEN {well_formed} THEN TRY_CAST({text} AS DATE) END)"


def first_come_first_served_ctes(name: str, candidates: str) -> str:
    """Build recursive CTEs ending in ``name``: the candidates that share no key with an earlier accepted one.

    ``candidates`` must have ``turn``, a sequence number, and ``wants``, a list of string keys to claim.
    """
    return f"""
    {name}_rivals AS MATERIALIZED (
        SELECT turn, wants, row_number() OVER (ORDER BY turn) AS n FROM {candidates}
        WHERE turn IN (
            SELECT turn FROM (SELECT turn, unnest(wants) AS want FROM {candidates})
            WHERE want IS NOT NULL QUALIFY count(*) OVER (PARTITION BY want) > 1)),
    {name}_steps(n, turn, lost, taken) AS (
        SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
        UNION ALL
        SELECT r.n, r.turn, list_has_any(taken, wants),
               CASE WHEN list_has_any(taken, wants) THEN taken ELSE list_concat(taken, wants) END
        FROM {name}_steps s JOIN {name}_rivals r ON r.n = s.n + 1),
    {name} AS MATERIALIZED (
        SELECT * FROM {candidates} WHERE turn NOT IN (SELECT turn FROM {name}_steps WHERE lost))"""
