"""DuckDB reference queries that the tests compare with the results of the data quality checks.

The constraints are intentionally duplicated here so that tests catch mistakes in the declared schema.
"""

from ledgerloom.functions.fragments_sql import fold_case_and_accents, is_code

_NESTED_TABLE_SQL = {
    "vaults": """(SELECT DISTINCT branch_id, v.*
        FROM (SELECT branch_id, unnest(vaults) AS v FROM branches) WHERE v IS NOT NULL)""",
    "employees": """(SELECT DISTINCT branch_id, e.*
        FROM (SELECT branch_id, unnest(employees) AS e FROM branches) WHERE e IS NOT NULL)""",
    "interest_schedule": """(SELECT DISTINCT fixeddeposits_id, s.*
        FROM (SELECT fixeddeposits_id, unnest(interest_schedule) AS s FROM fixed_deposits) WHERE s IS NOT NULL)""",
    "feedback": "(SELECT ticket_id, feedback.* FROM service_tickets WHERE feedback IS NOT NULL)",
}

# The first column of each table is its primary key.
REQUIRED_COLUMNS = {
    "branches": "branch_id branch_name address phone",
    "vaults": "vault_id holdings_amount",
    "employees": "employee_id first_name last_name job_title email phone salary",
    "customers": """cust_id cust_first_name cust_last_name cust_email cust_phone cust_birth_date cust_ssn
        credit_score cust_address cust_status branch_id""",
    "accounts": "account_id customer_id account_type account_balance status",
    "account_beneficiaries": "beneficiary_id account_id beneficiary_name beneficiary_account_number",
    "credit_cards": "card_id customer_id card_type card_number expiry_date cvv credit_limit",
    "fixed_deposits": "fixeddeposits_id customer_id amount interest_rate maturity_date status",
    "interest_schedule": "schedule_id",
    "loan_applications": "application_id customer_id application_date loan_type amount_requested",
    "service_tickets": "ticket_id account_id created_date issue_category",
    "feedback": "feedback_id",
    "online_banking_logins": "login_id customer_id login_status ip_address",
    "cash_transactions": "transaction_id channel branch_id service_type recorded_at",
}
MAX_LENGTHS = {
    "branches": {"branch_id": 10, "branch_name": 100, "address": 500, "phone": 20},
    "employees": {
        "first_name": 10,
        "last_name": 10,
        "job_title": 20,
        "email": 50,
        "phone": 20,
    },
    "customers": {
        "cust_first_name": 100,
        "cust_last_name": 100,
        "cust_email": 100,
        "cust_phone": 20,
        "cust_address": 500,
        "branch_id": 10,
    },
    "account_beneficiaries": {
        "beneficiary_name": 255,
        "beneficiary_account_number": 255,
    },
    "credit_cards": {"card_number": 16},
    "service_tickets": {"issue_category": 100},
    "feedback": {"comments": 300},
    "online_banking_logins": {"ip_address": 45},
    "cash_transactions": {"branch_id": 10},
}
ALLOWED_CODES = {
    "customers": {"cust_status": "active,suspended,closed"},
    "accounts": {
        "account_type": "savings,checking,business,investment",
        "status": "active,inactive,closed,account frozen",
    },
    "account_beneficiaries": {"status": "active,inactive"},
    "credit_cards": {
        "card_type": "visa,mastercard,amex,rupay",
        "status": "active,blocked,expired",
    },
    "fixed_deposits": {"status": "active,closed"},
    "interest_schedule": {"status": "scheduled,paid"},
    "loan_applications": {"loan_type": "personal,home,auto,education,business"},
    "service_tickets": {"status": "open,in progress,resolved,closed"},
    "online_banking_logins": {"login_status": "success,failed"},
    "cash_transactions": {
        "service_type": "withdrawal,deposit,balance inquiry,transfer"
    },
}
RANGE_CHECKS = {
    "vaults": {"holdings_amount": ">= 10000"},
    "customers": {"credit_score": "BETWEEN 300 AND 850"},
    "feedback": {"rating": "BETWEEN 1 AND 5"},
}
UNIQUE_COLUMNS = {
    "branches": "phone",
    "employees": "email phone",
    "customers": "cust_email cust_phone",
    "credit_cards": "card_number",
}
FOREIGN_KEYS = {
    "customers": ("branch_id", "branches"),
    "accounts": ("customer_id", "customers"),
    "account_beneficiaries": ("account_id", "accounts"),
    "credit_cards": ("customer_id", "customers"),
    "fixed_deposits": ("customer_id", "customers"),
    "loan_applications": ("customer_id", "customers"),
    "service_tickets": ("account_id", "accounts"),
    "online_banking_logins": ("customer_id", "customers"),
    "cash_transactions": ("branch_id", "branches"),
}


def primary_key_column(table: str) -> str:
    return REQUIRED_COLUMNS.get(table, "request_id").split()[0]


def distinct_rows_sql(table: str) -> str:
    return _NESTED_TABLE_SQL.get(table, f"(SELECT DISTINCT * FROM {table})")


def _violation_select_sql(table: str, rule: str, column: str) -> str:
    key = (
        "channel || ':' || transaction_id"
        if table == "cash_transactions"
        else f"{primary_key_column(table)}::VARCHAR"
    )
    return f"SELECT '{table}' AS table_name, {key} AS row_key, '{rule}' AS rule, '{column}' AS column_name"


_union_all = "\nUNION ALL ".join

MISSING_VALUES_SQL = _union_all(
    f"{_violation_select_sql(table, 'not_null', column)} FROM {distinct_rows_sql(table)} WHERE {column} IS NULL"
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns.split()
)

VALUES_OUT_OF_RANGE_SQL = _union_all(
    f"""{_violation_select_sql(table, "check", column)}, {column}::VARCHAR AS bad_value
    FROM {distinct_rows_sql(table)} WHERE NOT {column} {bounds}"""
    for table, columns in RANGE_CHECKS.items()
    for column, bounds in columns.items()
)

UNKNOWN_CODES_SQL = _union_all(
    f"""{_violation_select_sql(table, "enum", column)}, {column} AS bad_value
    FROM {distinct_rows_sql(table)} WHERE NOT {is_code(column, *codes.split(","))}"""
    for table, columns in ALLOWED_CODES.items()
    for column, codes in columns.items()
)

OVERSIZED_VALUES_SQL = _union_all(
    [
        *(
            f"""{_violation_select_sql(table, "too_long", column)}, length({column})::INTEGER AS actual_length
            FROM {distinct_rows_sql(table)} WHERE length({column}) > {max_length}"""
            for table, columns in MAX_LENGTHS.items()
            for column, max_length in columns.items()
        ),
        *(
            f"{_violation_select_sql(table, 'overflow', 'amount')}, NULL FROM {distinct_rows_sql(table)} WHERE abs(amount) >= 10000"
            for table in ("cash_transactions", "payment_requests")
        ),
    ]
)

REPEATED_VALUES_SQL = _union_all(
    [
        *(
            f"""{_violation_select_sql(table, "primary_key", primary_key_column(table))}, count(*) AS occurrences
            FROM {table} GROUP BY ALL HAVING count(*) > 1"""
            for table in ("online_banking_logins", "cash_transactions")
        ),
        *(
            f"""{_violation_select_sql(table, "unique", column)}, count(*) OVER (PARTITION BY {fold_case_and_accents(column)}) AS sharers
            FROM {distinct_rows_sql(table).replace("DISTINCT", "")} WHERE {column} IS NOT NULL QUALIFY sharers > 1"""
            for table, columns in UNIQUE_COLUMNS.items()
            for column in columns.split()
        ),
    ]
)

ORPHANS_SQL = _union_all(
    f"""{_violation_select_sql(table, "foreign_key", column)}, {column}::VARCHAR AS bad_value FROM {distinct_rows_sql(table)}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {primary_key_column(parent)} FROM {parent})"""
    for table, (column, parent) in FOREIGN_KEYS.items()
)

_VIOLATIONS = _union_all(
    f"SELECT table_name, rule, column_name FROM ({sql})"
    for sql in (
        MISSING_VALUES_SQL,
        VALUES_OUT_OF_RANGE_SQL,
        UNKNOWN_CODES_SQL,
        OVERSIZED_VALUES_SQL,
        REPEATED_VALUES_SQL,
        ORPHANS_SQL,
    )
)

DATA_QUALITY_SUMMARY_SQL = (
    f"SELECT *, count(*) AS violations FROM ({_VIOLATIONS}) GROUP BY ALL"
)
