"""DuckDB reference SQL for request values quarantined during type conversion, used in tests."""

from ledgerloom import schema
from ledgerloom.functions.fragments_sql import day, is_code, distinct_requests, value


def _text(max_length: int) -> str:
    return f"CASE WHEN length(raw_value) > {max_length} THEN 'too_long' END"


def _code_check_sql(codes: tuple[str, ...]) -> str:
    return f"CASE WHEN NOT {is_code('raw_value', *codes)} THEN 'unknown_code' END"


def _number_check_sql(sql_type: str) -> str:
    pattern = r"-?\d+(\.\d\d?)?" if "DECIMAL" in sql_type else r"-?\d+"
    return f"""CASE WHEN NOT regexp_full_match(raw_value, '{pattern}') THEN 'malformed'
                    WHEN TRY_CAST(raw_value AS {sql_type}) IS NULL THEN 'overflow' END"""


_DATE_CHECK_SQL = f"CASE WHEN {day('raw_value')} IS NULL THEN 'malformed' END"
_ACCOUNT_CHECKS = {
    "account_balance": _number_check_sql("DECIMAL(12,2)"),
    "status": _code_check_sql(schema.ACCOUNT_STATUSES),
}
_CARD_CHECKS = {
    "credit_limit": _number_check_sql("DECIMAL(10,2)"),
    "outstanding_balance": _number_check_sql("DECIMAL(10,2)"),
    "status": _code_check_sql(schema.CARD_STATUSES),
}
_NEW_CARD_CHECKS = {
    "card_type": _code_check_sql(schema.CARD_TYPES),
    "card_number": _text(16),
    "expiry_date": _DATE_CHECK_SQL,
    "cvv": _number_check_sql("INT"),
}
_CUSTOMER_CHECKS = {
    "cust_first_name": _text(100),
    "cust_last_name": _text(100),
    "cust_email": _text(100),
    "cust_phone": _text(20),
    "cust_birth_date": _DATE_CHECK_SQL,
    "credit_score": _number_check_sql("SMALLINT"),
    "cust_address": _text(500),
    "cust_status": _code_check_sql(schema.CUSTOMER_STATUSES),
    "branch_id": _text(10),
}


def _conversion_errors_sql(
    request_type: str, table: str, column_checks: dict[str, str]
) -> str:
    union_clauses = "".join(
        f"""UNION ALL SELECT request_id, '{column}', {value(column)} AS raw_value, {check_sql} AS reason
            FROM checked WHERE is_object AND raw_value IS NOT NULL AND reason IS NOT NULL """
        for column, check_sql in column_checks.items()
    )
    return f"""(
        WITH checked AS MATERIALIZED (
            SELECT *, coalesce(list_has_all(['VARCHAR', 'NULL'], json_type(j, '$.*')), false) AS is_object
            FROM {distinct_requests(request_type)})
        SELECT request_id, '{table}' AS table_name, column_name, raw_value, reason FROM (
            SELECT request_id, NULL::VARCHAR AS column_name, NULL::VARCHAR AS raw_value, 'no_object' AS reason
            FROM checked WHERE NOT is_object {union_clauses}))"""


UNFIT_VALUES_SQL = " UNION ALL ".join(
    [
        _conversion_errors_sql("add_customer", "customers", _CUSTOMER_CHECKS),
        _conversion_errors_sql(
            "open_account",
            "accounts",
            {"account_type": _code_check_sql(schema.ACCOUNT_TYPES), **_ACCOUNT_CHECKS},
        ),
        _conversion_errors_sql("update_account", "accounts", _ACCOUNT_CHECKS),
        _conversion_errors_sql(
            "issue_card", "credit_cards", _NEW_CARD_CHECKS | _CARD_CHECKS
        ),
        _conversion_errors_sql("update_card", "credit_cards", _CARD_CHECKS),
    ]
)

UNFIT_VALUE_COUNTS_SQL = f"""
SELECT table_name, column_name, reason, count(*) AS requests, min(raw_value) AS example
FROM ({UNFIT_VALUES_SQL}) GROUP BY ALL
"""
