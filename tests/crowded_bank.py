"""Generate a random bank dataset with many edge cases and such low cardinality that most requests conflict.

All data, including the malformed JSON, is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from random import Random

from ledgerloom import schema
from tests import rows

CUSTOMERS = 60
ACCOUNTS = 30
CARDS = 60
APPLICATIONS = 25
# Customers above this id hold at most cards, so that they can be deleted.
ACCOUNT_HOLDERS = 14

_MALFORMED_NUMBERS = (
    "",
    "n/a",
    "1e3",
    " 5",
    "5.",
    ".5",
    "1.005",
    "+4",
    "1,000",
    "7\n",
    "99999999999",
)


class _RandomDataGenerator(Random):
    def often(self, default, *edge_cases, odds: float = 0.12):
        return self.choice(edge_cases or [None]) if self.random() < odds else default

    def id(self, max_id: int) -> int | None:
        """Return a random id, skewed so that about a third of the values are 1."""
        return self.often(
            1 if self.random() < 1 / 3 else self.randint(1, max_id),
            None,
            999,
            odds=0.06,
        )

    def code(self, codes: tuple[str, ...]) -> str | None:
        valid_code = self.choice(codes)
        return self.often(
            self.often(
                valid_code, f" {valid_code.upper()}", f"{valid_code.lower()} ", odds=0.3
            ),
            None,
            "",
            "Other",
            odds=0.06,
        )

    def amount(self, max_amount: int, *edge_cases: str) -> Decimal | None:
        typical_amount = (
            Decimal(self.randint(1, max_amount * 100)) / 100
            if self.random() < 0.5
            else max_amount // self.choice((2, 4, 5))
        )
        return rows.money(
            self.often(typical_amount, None, "0", "-0.50", "-40", *edge_cases)
        )

    def written(self, max_amount: int, *edge_cases: str) -> str | None:
        amount = self.amount(max_amount, *edge_cases)
        return self.often(
            amount if amount is None else str(amount), *_MALFORMED_NUMBERS, odds=0.06
        )

    def email(self) -> str | None:
        name = self.choice(("rene", "René", "RENÉ", "rené", "rene ", "ΟΔΟΣ", "οδός"))
        return self.often(
            f"{name}{self.randint(1, 50)}@bank.test", None, "x" * 101, odds=0.04
        )

    def phone(self) -> str | None:
        return self.often(f"phone-{self.randint(1, 150)}", None, "", odds=0.04)

    def some(self, fields: dict, keep_probability: float) -> str | None:
        payload = json.dumps(
            {
                name: value
                for name, value in fields.items()
                if self.random() < keep_probability
            }
        )
        malformed_payloads = (
            None,
            "",
            payload[:-3],
            f"[{payload}]",
            f"{payload} x",
            f"{payload},{payload}",
            "null",
            payload.replace('"', "'") + " '",
        )
        return self.often(payload, *malformed_payloads, odds=0.06)

    def entries(self, make_entry, max_entries: int) -> list | None:
        return self.often(
            [
                self.often(make_entry(), odds=0.05)
                for _ in range(self.randint(0, max_entries))
            ]
        )

    def redelivered(self, records: list[dict]) -> list[dict]:
        return records + self.choices(records, k=len(records) // 8) + [records[0]] * 5


def _random_branches(rng: _RandomDataGenerator) -> list[dict]:
    employee_ids = iter(range(1, 1000))

    def make_employee() -> dict:
        return {
            "employee_id": rng.often(next(employee_ids), odds=0.05),
            "first_name": rng.often("Cy", None, "Elevenchars"),
            "last_name": "Dee",
            "job_title": "Teller",
            "email": f"e{rng.randint(1, 14)}@bank.test",
            "phone": f"p{rng.randint(1, 14)}",
            "salary": rng.amount(50000),
        }

    vault_balances = {
        "B1": ["10500"],
        "B2": ["9000"],
        "B3": ["12000", "30000"],
        "B4": [],
        "B5": [None],
        "B6": ["9000000"],
        "B7": [],
    }
    branches = [
        rows.branch(branch_id, *balances, employees=rng.entries(make_employee, 9))
        for branch_id, balances in vault_balances.items()
    ]
    branches[3] |= {"branch_name": None, "vaults": None}
    branches[4] |= {"phone": "b1"}
    branches[5] |= {"employees": 2 * [make_employee()]}
    return branches


def _random_change_request(rng: _RandomDataGenerator, request_id: int) -> dict:
    customer_id = rng.often(rng.randint(1, CUSTOMERS), None, 999, 1, 1)
    request_type = rng.choice(
        ["update_card"] * 5
        + ["issue_card", "add_customer", "update_account"] * 2
        + ["other"] * 4
    )
    if request_type == "update_card":
        payload = {
            "outstanding_balance": rng.written(900),
            "credit_limit": rng.written(900),
            "note": "ignored",
        }
        payload["status"] = rng.code(schema.CARD_STATUSES)
        return rows.request(
            request_id,
            request_type,
            rng.some(payload, 0.55),
            card_id=rng.id(CARDS + 15),
        )
    if request_type == "issue_card":
        payload = rows.new_card(
            rng.often(
                f"{rng.choice(['card', 'CARD'])}-{rng.randint(20, 160)}",
                None,
                "x" * 17,
                odds=0.04,
            ),
            expiry_date=rng.often(
                "2030-01-31", "2030-02-30", "2030-1-1", "0000-01-01", odds=0.05
            ),
            outstanding_balance=rng.written(900),
            status=rng.code(schema.CARD_STATUSES),
        )
        card_id = rng.often(rng.randint(30, CARDS + 15), odds=0.4)
        return rows.request(
            request_id,
            request_type,
            rng.some(payload, 0.98),
            customer_id=customer_id,
            card_id=card_id,
        )
    if request_type == "add_customer":
        payload = rows.new_customer(
            rng.email(),
            rng.phone(),
            cust_first_name=rng.often("Éva", odds=0.03),
            credit_score=rng.often("700", "299", "300", "850", "851", "700.0", "99999"),
            branch_id=rng.often("B1", "b1", "B99", odds=0.06),
        )
        return rows.request(request_id, request_type, rng.some(payload, 0.98))
    payload = {
        "account_balance": rng.written(900),
        "status": rng.code(schema.ACCOUNT_STATUSES),
    }
    if request_type == "update_account":
        return rows.request(
            request_id,
            request_type,
            rng.some(payload, 0.7),
            account_id=rng.id(ACCOUNTS),
        )
    payload |= {
        "account_type": rng.code(schema.ACCOUNT_TYPES),
        "account_balance": rng.written(9000, "5000", "4999.99"),
    }
    return rng.choice(
        [
            rows.request(
                request_id,
                "open_account",
                rng.some(payload, 0.85),
                customer_id=customer_id,
            ),
            rows.request(request_id, "delete_customer", customer_id=customer_id),
            rows.request(request_id, "delete_customer", customer_id=customer_id),
            rows.request(
                request_id, "review_loan", application_id=rng.id(APPLICATIONS)
            ),
        ]
    )


def _random_cash_event(rng: _RandomDataGenerator, sequence_number: int) -> dict:
    recorded_time = 30 * (sequence_number // 3)
    event_time = rng.often(
        recorded_time - 30 * rng.randint(0, 6),
        None,
        recorded_time + 5,
        recorded_time - 1440,
        recorded_time - 1441,
    )
    return rows.event(
        sequence_number // 2,
        rng.code((*schema.SERVICE_TYPES, *("Withdrawal", "Deposit") * 3, "Withdrawal")),
        rng.amount(1000, "9999.99", "10000", "-10000"),
        channel=("ATM", "In-Store")[sequence_number % 2],
        branch_id=rng.often(f"B{rng.id(6)}", odds=0.03),
        service_date=rows.timestamp_at(event_time),
        recorded_at=rows.timestamp_at(recorded_time),
    )


def generate_dense_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    dates = (
        None,
        date(2025, 4, 14),
        date(2025, 4, 15),
        date(2025, 4, 16),
        date(2025, 7, 1),
        date(2026, 2, 28),
    )
    birth_dates = (
        None,
        date(2007, 4, 15),
        date(2007, 4, 16),
        date(1999, 4, 15),
        date(1965, 4, 16),
        date(2030, 1, 1),
    )

    def id_range(count: int) -> range:
        return range(1, count + 1)

    def make_schedule_entry() -> dict:
        amount = rng.amount(100)
        status = rng.code(schema.SCHEDULE_STATUSES)
        return {
            "schedule_id": rng.id(40),
            "interest_amount": amount,
            "scheduled_date": rng.choice(dates),
            "status": status,
        }

    def add_request_time(row: dict) -> dict:
        return row | {"requested_at": rows.timestamp_at(10 * rng.randint(0, 150))}

    accounts = [
        rows.account(
            n,
            1 if n == 1 else rng.id(ACCOUNT_HOLDERS),
            rng.amount(1500, "1000", "9999999999.99"),
            account_type=rng.code(schema.ACCOUNT_TYPES),
            status=rng.code((*schema.ACCOUNT_STATUSES, "Active", "Active", "Active")),
        )
        for n in id_range(ACCOUNTS)
    ]
    cards = [
        rows.card(
            n,
            (
                1
                if n == 1
                else rng.id(ACCOUNT_HOLDERS) if n < 30 else rng.randint(1, CUSTOMERS)
            ),
            rng.amount(1500, "5000", "5000.01", "99999999.99"),
            rng.amount(1500, "0.01"),
            card_type=rng.code(schema.CARD_TYPES),
            card_number=rng.often(f"card-{n}", None, "CARD-40"),
            status=rng.code(schema.CARD_STATUSES),
        )
        for n in id_range(CARDS)
    ]

    def make_payment(request_id: int) -> dict:
        customer_id = rng.id(ACCOUNT_HOLDERS)
        account_id = rng.choice(
            [row["account_id"] for row in accounts if row["customer_id"] == customer_id]
            or [None]
        )
        card_id = rng.choice(
            [row["card_id"] for row in cards if row["customer_id"] == customer_id]
            or [None]
        )
        card_id = rng.often(
            card_id,
            rng.randint(1, CARDS + 15),
            rng.randint(CARDS, CARDS + 15),
            odds=0.2,
        )
        return add_request_time(
            rows.payment(
                request_id,
                customer_id,
                account_id,
                card_id,
                rng.amount(300, "9999.99", "10000"),
            )
        )

    return {
        "branches": _random_branches(rng),
        "customers": [
            rows.customer(
                n,
                cust_first_name=rng.often("Ana", None, "", odds=0.06),
                cust_email=rng.email(),
                cust_phone=rng.phone(),
                cust_birth_date=rng.often(date(1980, 2, 29), *birth_dates, odds=0.4),
                cust_ssn=rng.often(bytes([n]), None, b"", bytes([7])),
                credit_score=rng.often(rng.randint(300, 850), None, 299, 851, -5),
                branch_id=rng.often(f"B{rng.id(6)}", odds=0.03),
            )
            for n in id_range(CUSTOMERS)
        ],
        "accounts": accounts,
        "account_beneficiaries": [
            rows.payee(
                n,
                rng.id(ACCOUNTS),
                rng.often(f"out-{rng.randint(1, 90)}", None, " ", " out-1"),
                rng.choice(["José", "JOSE", "Jose ", "Ann", None, "x" * 256]),
            )
            for n in id_range(60)
        ],
        "credit_cards": cards,
        "fixed_deposits": [
            rows.deposit(
                n,
                rng.id(ACCOUNT_HOLDERS + 6),
                rng.amount(9000, "9999999999999.99"),
                rng.choice(["4.49", "4.50", "-0.50", "3.33", None]),
                maturity_date=rng.choice(dates),
                status=rng.code(("Active", *schema.DEPOSIT_STATUSES)),
                interest_schedule=rng.entries(make_schedule_entry, 4),
            )
            for n in id_range(30)
        ],
        "loan_applications": [
            rows.application(
                n,
                rng.id(ACCOUNT_HOLDERS + 8),
                rng.amount(9000, "0.01"),
                application_date=rng.choice(dates[:3]),
                loan_type=rng.code(schema.LOAN_TYPES[:2]),
            )
            for n in id_range(APPLICATIONS)
        ],
        "service_tickets": [
            rows.ticket(
                n,
                rng.id(ACCOUNTS),
                issue_category=rng.code(("Fees", "Cards")),
                description=rng.choice(
                    [None, "", "the fee is wrong", "My CARD is gone 🙂"]
                ),
                status=rng.code(schema.TICKET_STATUSES),
                feedback=rng.often(
                    {
                        "feedback_id": rng.often(n, None, 1),
                        "rating": rng.often(rng.randint(0, 6)),
                        "comments": rng.often(
                            "fine", None, "🙂" * 300, "x" * 301, odds=0.3
                        ),
                    }
                ),
            )
            for n in id_range(40)
        ],
        "online_banking_logins": rng.redelivered(
            [
                rows.login(
                    n,
                    rng.id(4),
                    rng.often(5 * rng.randint(0, 200), odds=0.04),
                    rng.code(("Failed", "Failed", *schema.LOGIN_STATUSES)),
                    rng.choice(
                        ["2001:DB8::A", "2001:db8::a", "192.0.2.1", "junk " * 10, None]
                    ),
                )
                for n in id_range(400)
            ]
        ),
        "cash_transactions": rng.redelivered(
            [_random_cash_event(rng, n) for n in id_range(450)]
        ),
        "payment_requests": rng.redelivered([make_payment(n) for n in id_range(300)]),
        "change_requests": rng.redelivered(
            [add_request_time(_random_change_request(rng, n)) for n in id_range(750)]
        ),
    }
