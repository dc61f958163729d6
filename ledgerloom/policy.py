"""The bank's thresholds, labels and messages. Jobs take most of them as default arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

# Jobs take the date and time as arguments instead of reading the system clock, so reruns are deterministic.
# The defaults are the day after the sample feeds end. The CLI passes the current date.
BUSINESS_DATE = date(2025, 4, 15)
BUSINESS_TIME = datetime(2025, 4, 15)

# Placeholder key for demos. It is not used as a fallback for a bank with a warehouse.
DEMO_SSN_KEY = "demo-only-key"

# Allowed lateness: the maximum arrival delay for a cash event to still be posted. Requests have no such limit.
CASH_LATENESS_THRESHOLD = timedelta(hours=24)

# The live bank cannot know which ids later requests will supply, so it generates its own in a separate range.
FIRST_LIVE_ID = 10**15

VAULT_FLOOR = Decimal("10000.00")
MAX_POSTING = Decimal("9999.99")
MINIMUM_OPENING_BALANCE = Decimal("5000.00")
HIGH_CARD_DEBT = Decimal("5000.00")
RISK_LIMIT = Decimal("1000.00")
LOAN_PASS_SCORE = Decimal("0.6")
CREDIT_SCORE_RANGE = (300, 850)
RATING_RANGE = (1, 5)

EVERYDAY_ACCOUNT_TYPES = ("Savings", "Checking")
RISKY_ACCOUNT_TYPES = ("Business", "Investment")
OPEN_TICKET_STATUSES = ("Open", "In Progress")
CASH_MOVEMENTS = ("Deposit", "Withdrawal")

# Recommended products by inclusive upper age bound, and the default for all other customers.
PRODUCTS_BY_AGE = (
    (17, "Youth Savings/Checkings - Parental Approval Required"),
    (25, "Student Checking and/or High-Yield Savings"),
    (59, "Standard Checking and High-Yield Savings and Fixed Deposits"),
)
SENIOR_PRODUCT = "Senior Benefits Account"

# Every rejection outcome for a request or event, mapped to the message stored with it.
# The first four use the bank's established wording, including the $200, which is not the actual threshold.
REJECTION_MESSAGES = {
    "insufficient_funds": "Insufficient funds in Checkings account.",
    "overpayment": "Payment Amount is more than the Credit Card Outstanding Balance",
    "below_minimum": "Initial deposit must be at least $200 per account.",
    "has_obligations": "Can not delete customer with active loans or fixed deposits.",
    "amount_out_of_range": "The amount is missing or outside the range that can be posted.",
    "below_floor": "The vault would be left below its floor.",
    "duplicate": "A key or a unique value is already taken.",
    "invalid": "The values are missing, unreadable or break a rule of the table.",
    "late": "It has no time, or reached the bank too late to be applied in order.",
    "no_account": "The owner has no active Savings or Checking account to be paid into.",
    "no_single_vault": "The branch does not have exactly one vault with known holdings.",
    "not_owner": "The customer does not own both the account and the card.",
    "overflow": "The account cannot hold its balance together with the payouts.",
    "still_referenced": "Other records still refer to the customer or to one of their cards.",
    "unknown_account": "There is no such account.",
    "unknown_application": "There is no such loan application.",
    "unknown_branch": "There is no such branch.",
    "unknown_card": "There is no such card.",
    "unknown_customer": "There is no such customer.",
    "unsupported_type": "Only deposits and withdrawals move vault cash.",
}


@dataclass(frozen=True)
class Limits:
    """Thresholds used to evaluate requests. They are set on a ``Bank`` so that all jobs and streams share them.

    If ``state_true_minimum`` is set, the rejection message for an account opening reports
    ``minimum_opening_balance`` instead of the established $200.
    """

    vault_floor: Decimal = VAULT_FLOOR
    minimum_opening_balance: Decimal = MINIMUM_OPENING_BALANCE
    loan_pass_score: Decimal = LOAN_PASS_SCORE
    state_true_minimum: bool = False

    @property
    def below_minimum_message(self) -> str:
        if self.state_true_minimum:
            return f"Initial deposit must be at least ${self.minimum_opening_balance:,.2f} per account."
        return REJECTION_MESSAGES["below_minimum"]


STANDARD_LIMITS = Limits()
