"""The bank's tables: types, keys, defaults and rules, declared once for reading, checking and writing."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from ledgerloom.policy import (
    CASH_MOVEMENTS,
    CREDIT_SCORE_RANGE,
    RATING_RANGE,
    VAULT_FLOOR,
)

# The code sets, in their declared spelling.
CUSTOMER_STATUSES = ("Active", "Suspended", "Closed")
ACCOUNT_TYPES = ("Savings", "Checking", "Business", "Investment")
ACCOUNT_STATUSES = ("Active", "Inactive", "Closed", "Account Frozen")
SERVICE_TYPES = ("Withdrawal", "Deposit", "Balance Inquiry", "Transfer")
TICKET_STATUSES = ("Open", "In Progress", "Resolved", "Closed")
LOAN_TYPES = ("Personal", "Home", "Auto", "Education", "Business")
CARD_TYPES = ("Visa", "MasterCard", "Amex", "RuPay")
CARD_STATUSES = ("Active", "Blocked", "Expired")
LOGIN_STATUSES = ("Success", "Failed")
DEPOSIT_STATUSES = ("Active", "Closed")
SCHEDULE_STATUSES = ("Scheduled", "Paid")
BENEFICIARY_STATUSES = ("Active", "Inactive")
ATM, COUNTER = "ATM", "In-Store"

# As a default, this stands for the time of the insert.
NOW = "now"


@dataclass(frozen=True)
class Field:
    """A column and the rules that its values must keep."""

    name: str
    type: str = "string"
    optional: bool = False
    length: int | None = None
    codes: tuple[str, ...] = ()
    bounds: tuple[int | Decimal, int | None] | None = None
    unique: bool = False
    parent: str | None = None
    cascade: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A table. Its key is its first column unless ``keyed_by`` says otherwise.

    A *feed* is delivered at least once, so rows with equal keys are copies. A table that is
    ``nested_in`` another one travels in that table's extract, as a list or as a ``single`` struct;
    stored on its own, it ends with the key of the enclosing row.
    """

    name: str
    fields: tuple[Field, ...]
    keyed_by: tuple[str, ...] = ()
    feed: bool = False
    nested_in: str | None = None
    single: bool = False

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return list(self.keyed_by) or self.columns[:1]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def nested_type(self) -> str:
        """The type of the column that carries this table inside its parent."""
        entry = (
            "struct<"
            + ", ".join(f"{field.name}: {field.type}" for field in self.fields[:-1])
            + ">"
        )
        return entry if self.single else f"array<{entry}>"

    @property
    def extract_ddl(self) -> str:
        """The columns of the raw extract: the table's own, then the tables nested in it."""
        nested = [table for table in BANK_TABLES if table.nested_in == self.name]
        return ", ".join(
            [self.ddl, *(f"{table.name} {table.nested_type}" for table in nested)]
        )


# Parents come before their children.
BANK_TABLES = (
    Table(
        "branches",
        (
            Field("branch_id", length=10),
            Field("branch_name", length=100, default=""),
            Field("address", length=500, default=""),
            Field("phone", length=20, unique=True),
        ),
    ),
    Table(
        "vaults",
        (
            Field("vault_id", "bigint"),
            Field("holdings_amount", "decimal(12,2)", bounds=(VAULT_FLOOR, None)),
            Field("branch_id", parent="branches"),
        ),
        nested_in="branches",
    ),
    Table(
        "employees",
        (
            Field("employee_id", "bigint"),
            Field("first_name", length=10, default=""),
            Field("last_name", length=10, default=""),
            Field("job_title", length=20, default=""),
            Field("email", length=50, unique=True),
            Field("phone", length=20, unique=True),
            Field("salary", "decimal(10,2)"),
            Field("branch_id", parent="branches"),
        ),
        nested_in="branches",
    ),
    Table(
        "customers",
        (
            Field("cust_id", "bigint"),
            Field("cust_first_name", length=100, default=""),
            Field("cust_last_name", length=100, default=""),
            Field("cust_email", length=100, unique=True),
            Field("cust_phone", length=20, unique=True),
            Field("cust_birth_date", "date"),
            Field("cust_ssn", "binary"),
            Field("credit_score", "smallint", bounds=CREDIT_SCORE_RANGE),
            Field("cust_address", length=500, default=""),
            Field("cust_status", codes=CUSTOMER_STATUSES, default="Active"),
            Field("branch_id", length=10, parent="branches"),
        ),
    ),
    Table(
        "accounts",
        (
            Field("account_id", "bigint"),
            Field("customer_id", "bigint", parent="customers"),
            Field("account_type", codes=ACCOUNT_TYPES),
            Field("account_balance", "decimal(12,2)", default="0.00"),
            Field("status", codes=ACCOUNT_STATUSES, default="Active"),
        ),
    ),
    Table(
        "account_beneficiaries",
        (
            Field("beneficiary_id", "bigint"),
            Field("account_id", "bigint", parent="accounts"),
            Field("beneficiary_name", length=255),
            Field("beneficiary_account_number", length=255),
            Field("added_at", "timestamp_ntz", optional=True),
            Field("status", optional=True, codes=BENEFICIARY_STATUSES),
        ),
    ),
    Table(
        "credit_cards",
        (
            Field("card_id", "bigint"),
            Field("customer_id", "bigint", parent="customers", cascade=True),
            Field("card_type", codes=CARD_TYPES),
            Field("card_number", length=16, unique=True),
            Field("expiry_date", "date"),
            Field("cvv", "int"),
            Field("credit_limit", "decimal(10,2)"),
            Field(
                "outstanding_balance", "decimal(10,2)", optional=True, default="0.00"
            ),
            Field("status", optional=True, codes=CARD_STATUSES, default="Active"),
        ),
    ),
    Table(
        "fixed_deposits",
        (
            Field("fixeddeposits_id", "bigint"),
            Field("customer_id", "bigint", parent="customers"),
            Field("amount", "decimal(15,2)"),
            Field("interest_rate", "decimal(5,2)"),
            Field("maturity_date", "date"),
            Field("status", codes=DEPOSIT_STATUSES),
        ),
    ),
    Table(
        "interest_schedule",
        (
            Field("schedule_id", "bigint"),
            Field("interest_amount", "decimal(10,2)", optional=True),
            Field("scheduled_date", "date", optional=True),
            Field(
                "status", optional=True, codes=SCHEDULE_STATUSES, default="Scheduled"
            ),
            Field("fixeddeposits_id", "bigint", parent="fixed_deposits"),
        ),
        nested_in="fixed_deposits",
    ),
    Table(
        "loan_applications",
        (
            Field("application_id", "bigint"),
            Field("customer_id", "bigint", parent="customers"),
            Field("application_date", "date"),
            Field("loan_type", codes=LOAN_TYPES),
            Field("amount_requested", "decimal(12,2)"),
        ),
    ),
    Table(
        "service_tickets",
        (
            Field("ticket_id", "bigint"),
            Field("account_id", "bigint", parent="accounts"),
            Field("created_date", "timestamp", default=NOW),
            Field("issue_category", length=100),
            Field("description", optional=True),
            Field("status", optional=True, codes=TICKET_STATUSES, default="Open"),
            Field("resolution_notes", optional=True),
        ),
    ),
    Table(
        "feedback",
        (
            Field("feedback_id", "bigint"),
            Field("rating", "int", optional=True, bounds=RATING_RANGE),
            Field("comments", optional=True, length=300),
            Field("submitted_at", "timestamp", optional=True, default=NOW),
            Field("ticket_id", "bigint", unique=True, parent="service_tickets"),
        ),
        nested_in="service_tickets",
        single=True,
    ),
    Table(
        "online_banking_logins",
        (
            Field("login_id", "bigint"),
            Field("customer_id", "bigint", parent="customers"),
            Field("login_timestamp", "timestamp_ntz", optional=True, default=NOW),
            Field("login_status", codes=LOGIN_STATUSES),
            Field("ip_address", length=45),
        ),
        feed=True,
    ),
    Table(
        "cash_transactions",
        (
            Field("transaction_id", "bigint"),
            Field("channel"),
            Field("branch_id", length=10, parent="branches"),
            Field("service_type", codes=SERVICE_TYPES),
            Field("service_date", "timestamp", optional=True, default=NOW),
            Field("amount", "decimal(12,2)", optional=True, default="0.00"),
            Field("recorded_at", "timestamp", default=NOW),
        ),
        keyed_by=("channel", "transaction_id"),
        feed=True,
    ),
)

REQUEST_TABLES = (
    Table(
        "payment_requests",
        (
            Field("request_id", "bigint"),
            Field("requested_at", "timestamp"),
            Field("customer_id", "bigint"),
            Field("account_id", "bigint"),
            Field("card_id", "bigint"),
            Field("amount", "decimal(12,2)"),
        ),
        feed=True,
    ),
    Table(
        "change_requests",
        (
            Field("request_id", "bigint"),
            Field("requested_at", "timestamp"),
            Field("request_type"),
            Field("customer_id", "bigint", optional=True),
            Field("account_id", "bigint", optional=True),
            Field("card_id", "bigint", optional=True),
            Field("application_id", "bigint", optional=True),
            Field("new_values", optional=True),
        ),
        feed=True,
    ),
)

# The audits of scores, money and logins are numbered. The others are keyed by their request or customer.
AUDIT_TABLES = (
    Table(
        "loan_score_audit",
        (
            Field("score_id", "bigint"),
            Field("request_id", "bigint", optional=True),
            Field("application_id", "bigint", parent="loan_applications"),
            Field("la_score", "decimal(24,4)", optional=True),
            Field("decision"),
            Field("reviewed_at", "timestamp_ntz"),
        ),
    ),
    Table(
        "card_payment_audit",
        (
            Field("transaction_id", "bigint"),
            Field("request_id", "bigint"),
            Field("customer_id", "bigint"),
            Field("payment_amount", "decimal(6,2)"),
            Field("account_id", "bigint"),
            Field("card_id", "bigint", parent="credit_cards"),
            Field("posted_at", "timestamp_ntz"),
        ),
    ),
    Table(
        "branch_transaction_audit",
        (
            Field("branch_transactions", "bigint"),
            Field("method"),
            Field("transaction_id", "bigint"),
            Field("service_type", codes=CASH_MOVEMENTS),
            Field("branch_id", parent="branches"),
            Field("payment_amount", "decimal(6,2)"),
            Field("posted_at", "timestamp_ntz"),
        ),
    ),
    Table(
        "new_customer_audit",
        (
            Field("customer_id", "bigint", parent="customers"),
            Field("request_id", "bigint", optional=True),
            Field("customer_fn"),
            Field("customer_ln"),
            Field("email"),
            Field("phone"),
            Field("created_at", "timestamp_ntz"),
        ),
    ),
    Table(
        "failed_login_audit",
        (
            Field("audit_id", "bigint"),
            Field("table_name"),
            Field("action_type"),
            Field("action_description", optional=True),
            Field("login_id", "bigint", parent="online_banking_logins"),
            Field("action_timestamp", "timestamp_ntz"),
        ),
    ),
    Table(
        "blocked_card_audit",
        (
            Field("request_type"),
            Field("request_id", "bigint"),
            Field("card_id", "bigint", parent="credit_cards"),
            Field("customer_id", "bigint", optional=True),
            Field("blocked_on", "timestamp"),
            Field("reason"),
            Field("old_status"),
            Field("new_status"),
        ),
        keyed_by=("request_type", "request_id"),
    ),
    Table(
        "minimum_balance_audit",
        (
            Field("request_id", "bigint", optional=True),
            # Attempts are logged whoever makes them, so this is not a foreign key.
            Field("customer_id", "bigint", optional=True),
            Field("amount_recorded", "bigint"),
            Field("action_description"),
        ),
    ),
    # A row of one of the audits above that a late request has overturned, as JSON.
    Table(
        "audit_corrections",
        (
            Field("audit_table"),
            Field("request_type"),
            Field("request_id", "bigint"),
            Field("run", "bigint"),
            Field("overturned_row"),
            Field("corrected_at", "timestamp_ntz"),
        ),
        keyed_by=("audit_table", "request_type", "request_id", "run"),
    ),
)

TABLES = {table.name: table for table in (*BANK_TABLES, *REQUEST_TABLES, *AUDIT_TABLES)}

# Cash events that came in text files. They are part of ``cash_transactions`` for every job and report.
CASH_LEDGER = "cash_ledger"
# Written by the first load. From then on the stored feeds hold no copies.
LOAD_SUMMARY = "load_summary"

EXTRACTS = tuple(
    table.name for table in (*BANK_TABLES, *REQUEST_TABLES) if not table.nested_in
)
