"""A sequential, in-memory reference implementation of the bank, used as a test oracle for the replay."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

from ledgerloom.policy import BUSINESS_DATE
from ledgerloom.schema import TABLES, Field


class RequestRejectedError(Exception):
    pass


def fold_case_and_accents(text: str | None) -> str | None:
    return text and "".join(
        c
        for c in unicodedata.normalize("NFD", text.casefold())
        if not unicodedata.combining(c)
    )


def normalize_code(text: str | None, codes: tuple[str, ...]) -> str | None:
    return next(
        (
            code
            for code in codes
            if text is not None and code.lower() == text.strip(" ").lower()
        ),
        text,
    )


def _require(condition: object, outcome: str = "invalid") -> None:
    if not condition:
        raise RequestRejectedError(outcome)


def _parse_value(text: str | None, field: Field) -> object:
    if text is None:
        _require(field.optional)
        return None
    if field.type.startswith("decimal"):
        _require(
            re.fullmatch(r"-?[0-9]+(\.[0-9][0-9]?)?", text)
            and abs(Decimal(text)) < 10 ** (int(field.type[8:10]) - 2)
        )
        return Decimal(text)
    if field.type.endswith("int"):
        low, high = field.bounds or (-(2**31), 2**31 - 1)
        _require(re.fullmatch("-?[0-9]+", text) and low <= int(text) <= high)
        return int(text)
    if field.type == "date":
        _require(len(text) == 10)
        return date.fromisoformat(text)
    _require(
        len(text) <= (field.length or len(text))
        and (not field.codes or normalize_code(text, field.codes) in field.codes)
    )
    return normalize_code(text, field.codes)


def _parse_payload(
    request: dict, table: str, columns: list[str], inserting: bool
) -> dict:
    try:
        payload = json.loads(request["new_values"] or "")
        _require(isinstance(payload, dict))
        fields = [
            TABLES[table][name] for name in columns if inserting or name in payload
        ]
        return {
            field.name: _parse_value(payload.get(field.name, field.default), field)
            for field in fields
        }
    except ValueError:
        raise RequestRejectedError("invalid") from None


class SequentialBank:
    def __init__(self, tables: dict[str, list[dict]], first_id: int = 1):
        self.tables = tables
        self.customers = {row["cust_id"]: dict(row) for row in tables["customers"]}
        self.accounts = {row["account_id"]: dict(row) for row in tables["accounts"]}
        self.cards = {row["card_id"]: dict(row) for row in tables["credit_cards"]}
        self.outcomes = {}
        self.scores = {}
        self.blocks = set()
        self.audited_cards = set()
        self.taken = Counter()
        self.payments = Counter()
        self.added_by = {}
        for row in (*self.customers.values(), *self.cards.values()):
            self.taken.update(self._unique_values(row))

        changes = {
            (row["requested_at"], 0, row["request_id"]): row
            for row in tables["change_requests"]
        }
        payments = {
            (row["requested_at"], 1, row["request_id"]): row
            for row in tables["payment_requests"]
        }
        requests = [row for _, row in sorted((changes | payments).items())]
        self.last_ids = {
            name: max(
                [first_id - 1, *existing, *(row.get(name) or 0 for row in requests)]
            )
            for name, existing in (
                ("customer_id", self.customers),
                ("account_id", self.accounts),
                ("card_id", self.cards),
            )
        }
        for request in requests:
            request_type = request.get("request_type", "pay_card")
            try:
                outcome = getattr(self, request_type)(request)
            except RequestRejectedError as error:
                outcome = error.args[0]
            self.outcomes[request_type, request["request_id"]] = outcome

    def standings(self) -> Counter:
        """Return a Counter of per-customer summary tuples.

        Each tuple holds the customer ID (or the ID of the request that added the customer), account and
        card counts, total account and card balances, and payment and card block counts.
        """
        block_counts = Counter(
            self.cards[card_id]["customer_id"] for _, _, card_id, _ in self.blocks
        )
        account_balances = defaultdict(list)
        card_balances = defaultdict(list)
        for row in self.accounts.values():
            account_balances[row["customer_id"]].append(row["account_balance"] or 0)
        for row in self.cards.values():
            card_balances[row["customer_id"]].append(row["outstanding_balance"] or 0)

        def summarize_customer(key: int) -> tuple:
            identifiers = (
                (None, self.added_by[key]) if key in self.added_by else (key, None)
            )
            return (
                *identifiers,
                len(account_balances[key]),
                len(card_balances[key]),
                sum(account_balances[key]),
                sum(card_balances[key]),
                self.payments[key],
                block_counts[key],
            )

        return Counter(map(summarize_customer, self.customers))

    @staticmethod
    def _unique_values(row: dict) -> list[tuple]:
        return [
            (name, fold_case_and_accents(row[name]))
            for name in ("cust_email", "cust_phone", "card_number")
            if name in row
        ]

    def _take(self, row: dict) -> None:
        _require(
            not any(self.taken[value] for value in self._unique_values(row)),
            "duplicate",
        )
        self.taken.update(self._unique_values(row))

    def _next_id(self, id_column: str) -> int:
        self.last_ids[id_column] += 1
        return self.last_ids[id_column]

    def add_customer(self, request: dict) -> str:
        row = _parse_payload(
            request, "customers", TABLES["customers"].columns[1:], inserting=True
        )
        _require(
            any(
                row["branch_id"] == branch["branch_id"]
                for branch in self.tables["branches"]
            ),
            "unknown_branch",
        )
        self._take(row)
        row["cust_id"] = self._next_id("customer_id")
        self.customers[row["cust_id"]] = row
        self.added_by[row["cust_id"]] = request["request_id"]
        return "added"

    def delete_customer(self, request: dict) -> str:
        def filter_by_customer(rows) -> list[dict]:
            return [row for row in rows if row["customer_id"] == request["customer_id"]]

        def is_active_deposit(deposit: dict) -> bool:
            return (
                normalize_code(deposit["status"], ("Active",)) == "Active"
                and (deposit["maturity_date"] or date.min) > BUSINESS_DATE
            )

        _require(request["customer_id"] in self.customers, "unknown_customer")
        deposits = filter_by_customer(self.tables["fixed_deposits"])
        cards = filter_by_customer(self.cards.values())
        _require(
            not filter_by_customer(self.tables["loan_applications"])
            and not any(map(is_active_deposit, deposits)),
            "has_obligations",
        )
        _require(
            not (
                deposits
                or filter_by_customer(self.accounts.values())
                or filter_by_customer(self.tables["online_banking_logins"])
            ),
            "still_referenced",
        )
        _require(
            not any(card["card_id"] in self.audited_cards for card in cards),
            "still_referenced",
        )
        for row in (
            self.customers.pop(request["customer_id"]),
            *(self.cards.pop(card["card_id"]) for card in cards),
        ):
            self.taken.subtract(self._unique_values(row))
        return "deleted"

    def open_account(self, request: dict) -> str:
        row = _parse_payload(
            request,
            "accounts",
            ["account_type", "account_balance", "status"],
            inserting=True,
        )
        _require(
            row["account_balance"] >= 5000
            or row["account_type"] in ("Business", "Investment"),
            "below_minimum",
        )
        _require(request["customer_id"] in self.customers, "unknown_customer")
        row |= {
            "account_id": self._next_id("account_id"),
            "customer_id": request["customer_id"],
        }
        self.accounts[row["account_id"]] = row
        return "opened"

    def update_account(self, request: dict) -> str:
        updates = _parse_payload(
            request, "accounts", ["account_balance", "status"], inserting=False
        )
        _require(request["account_id"] in self.accounts, "unknown_account")
        self.accounts[request["account_id"]] |= updates
        return "updated"

    def issue_card(self, request: dict) -> str:
        row = _parse_payload(
            request, "credit_cards", TABLES["credit_cards"].columns[2:], inserting=True
        )
        _require(request["customer_id"] in self.customers, "unknown_customer")
        _require(request["card_id"] not in self.cards, "duplicate")
        self._take(row)
        row |= {
            "card_id": request["card_id"] or self._next_id("card_id"),
            "customer_id": request["customer_id"],
        }
        self.cards[row["card_id"]] = row
        return "issued"

    def _change_card(self, request_type: str, request: dict, updates: dict) -> bool:
        card = self.cards[request["card_id"]]
        card["status"] = previous_status = normalize_code(
            card["status"], TABLES["credit_cards"]["status"].codes
        )
        card |= updates
        balance = card["outstanding_balance"]
        limit = card["credit_limit"]
        if (
            None in (balance, limit, previous_status)
            or balance <= limit
            or previous_status == "Blocked"
        ):
            return False
        card["status"] = "Blocked"
        self.blocks.add(
            (request_type, request["request_id"], card["card_id"], previous_status)
        )
        self.audited_cards.add(card["card_id"])
        return True

    def update_card(self, request: dict) -> str:
        updates = _parse_payload(
            request,
            "credit_cards",
            ["outstanding_balance", "credit_limit", "status"],
            inserting=False,
        )
        _require(request["card_id"] in self.cards, "unknown_card")
        return (
            "blocked"
            if self._change_card("update_card", request, updates)
            else "updated"
        )

    def pay_card(self, request: dict) -> str:
        amount = request["amount"]
        customer_id = request["customer_id"]
        account = self.accounts.get(request["account_id"])
        card = self.cards.get(request["card_id"])
        _require(amount is not None and 0 <= amount < 10000, "amount_out_of_range")
        _require(customer_id in self.customers and account and card, "not_owner")
        _require(
            account["customer_id"] == customer_id == card["customer_id"], "not_owner"
        )
        _require((account["account_balance"] or 0) >= amount, "insufficient_funds")
        _require((card["outstanding_balance"] or 0) >= amount, "overpayment")
        if amount:
            account["account_balance"] -= amount
        self._change_card(
            "pay_card",
            request,
            (
                {"outstanding_balance": card["outstanding_balance"] - amount}
                if amount
                else {}
            ),
        )
        self.payments[customer_id] += 1
        return "posted"

    def review_loan(self, request: dict) -> str:
        matches = [
            row
            for row in self.tables["loan_applications"]
            if row["application_id"] == request["application_id"]
        ]
        _require(matches, "unknown_application")
        applicant = self.customers.get(matches[0]["customer_id"])
        amount_requested = matches[0]["amount_requested"]
        balances = [
            row["account_balance"]
            for row in self.accounts.values()
            if row["customer_id"] == matches[0]["customer_id"]
        ]
        non_null_balances = [balance for balance in balances if balance is not None]
        score = None
        if applicant and balances and amount_requested == 0:
            score = Decimal(0)
        elif (
            applicant
            and non_null_balances
            and amount_requested
            and applicant["credit_score"] is not None
        ):
            exact_score = (
                Fraction(applicant["credit_score"], 850)
                + Fraction(sum(non_null_balances)) / Fraction(amount_requested)
            ) / 2
            score = (
                Decimal(
                    int(exact_score * 10000 + Fraction(1 if exact_score > 0 else -1, 2))
                )
                / 10000
            )
        self.scores[request["request_id"]] = score
        return (
            "Accepted" if score is not None and score >= Decimal("0.6") else "Declined"
        )
