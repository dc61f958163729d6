"""Replay all change and payment requests in a single chronological order, enforcing every validation and rule.

The result is equivalent to applying the requests sequentially, but they are evaluated in two set-based
phases, in dependency order:

1. Entity lifecycles. Deleting a customer releases their email, phone, card ids and card numbers, and a
   blocked card's audit record prevents its owner's deletion. This phase does not depend on account balances.
2. Balances. Each customer's payments and balance updates share one timeline, which determines the card
   blocks and the point-in-time balances for each loan review.

Generated ids are greater than every id referenced by a request, because no caller could have known them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from ledgerloom.functions.money import from_cents, coalesce_zero, to_cents, total
from ledgerloom.jobs import accounts, cards, customers, guards, loans, payments
from ledgerloom.jobs.requests import (
    ADD_CUSTOMER,
    ARGUMENTS,
    DELETE_CUSTOMER,
    ISSUE_CARD,
    OPEN_ACCOUNT,
    PAY_CARD,
    REVIEW_LOAN,
    UPDATE_ACCOUNT,
    UPDATE_CARD,
    log_outcomes,
    outcome_log_name,
)
from ledgerloom.operators.card_states import CARD_VALUES
from ledgerloom.operators.intake import current_feed
from ledgerloom.operators.joins import (
    fits_broadcast,
    flag_matches,
    is_bulk,
    lookup_join,
    prefilter_by_batch_keys,
    with_shuffle_hint,
    union_tables,
)
from ledgerloom.operators.maintenance import id_high_water_mark
from ledgerloom.operators.numbering import add_positions
from ledgerloom.operators.paired_balances import (
    balance_after,
    is_covered,
    paired_balances,
)
from ledgerloom.operators.timeline import Timeline
from ledgerloom.policy import BUSINESS_DATE
from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Bank, Source, build_range_filter, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize, materialize_if_any
from ledgerloom.sources.warehouse import empty_dataframe

# A card id can be reissued after its owner is deleted, so a card is keyed by its id and the turn it was created.
CARD = ["card_id", "since"]
_BEFORE_ALL_TURNS = -1
_BEYOND_ALL_POSITIONS = 1 << 62

LOG_ORDER = ("requested_at", "is_payment", "request_id")

# Common schema for all request types. ``given_id`` is the id assigned by an earlier evaluation and must be reused.
_NEW_CUSTOMER = {field.name: field.type for field in customers.CUSTOMERS.fields[1:]} | {
    "valid": "boolean"
}
_REQUEST = f"""
    request_type string, request_id bigint, requested_at timestamp, customer_id bigint, account_id bigint,
    card_id bigint, application_id bigint, amount decimal(12,2), new_values string, given_id bigint,
    new_customer struct<{", ".join(map(": ".join, _NEW_CUSTOMER.items()))}>"""

# The column in each outcome log that identifies the row a request created or targeted.
_SUBJECTS = {
    ADD_CUSTOMER: "cust_id",
    DELETE_CUSTOMER: "customer_id",
    OPEN_ACCOUNT: "account_id",
    UPDATE_ACCOUNT: "account_id",
    ISSUE_CARD: "new_card_id",
    UPDATE_CARD: "card_id",
    REVIEW_LOAN: "application_id",
    PAY_CARD: "card_id",
}


def _exclude_processed(
    bank: Bank, feed: DataFrame, kinds: Collection[str]
) -> DataFrame:
    """Return the rows of ``feed`` not found in any outcome log. Each log scan is pruned to its feed's id range."""
    is_payment_by_kind = {
        kind: kind == PAY_CARD for kind in kinds if bank.stores(outcome_log_name(kind))
    }
    if not is_payment_by_kind:
        return feed
    keys = materialize(feed.select("request_type", "request_id"))
    is_payment = col("request_type") == PAY_CARD
    range_filters = {
        payment_flag: build_range_filter(
            keys.filter(is_payment == payment_flag), "request_id"
        )
        for payment_flag in set(is_payment_by_kind.values())
    }
    logs = union_tables(
        bank[outcome_log_name(kind)]
        .filter(range_filters[payment_flag])
        .selectExpr(f"'{kind}' AS request_type", "request_id")
        for kind, payment_flag in is_payment_by_kind.items()
    )
    processed_keys = materialize_if_any(keys.join(logs, keys.columns).distinct())
    return (
        feed
        if processed_keys is None
        else feed.join(processed_keys, keys.columns, "left_anti")
    )


def get_pending_requests(
    bank: Bank,
    feed: DataFrame,
    kinds: Collection[str],
    ssn_key: str | None,
    *carried: Column,
) -> DataFrame:
    """Return deduplicated, unprocessed requests of the given ``kinds``, aggregating ``carried`` over duplicates.

    ``feed`` has ``request_type`` and the columns of one or both feeds. The result is materialized, with a single
    ``turn`` sequence across both. New customer values are parsed into ``new_customer`` first, with the SSN encrypted.
    """

    def mask_unused_argument(name: str) -> Column:
        applicable_kinds = [kind for kind, names in ARGUMENTS.items() if name in names]
        return when(col("request_type").isin(applicable_kinds), col(name)).alias(name)

    empty_requests = empty_dataframe(bank.spark, _REQUEST)
    feed = _exclude_processed(
        bank,
        union_tables([empty_requests, feed.filter(col("request_type").isin(*kinds))]),
        kinds,
    )
    arguments = map(
        mask_unused_argument,
        dict.fromkeys(name for names in ARGUMENTS.values() for name in names),
    )
    is_payment = (col("request_type") == PAY_CARD).alias("is_payment")
    requests = feed.groupBy(
        "request_type", "request_id", "requested_at", *arguments
    ).agg(is_payment, *carried)
    is_new_customer = col("request_type") == ADD_CUSTOMER
    request_dfs = [empty_requests, requests.filter(~is_new_customer)]
    if ADD_CUSTOMER in kinds:
        parsed_customers = customers.parse_new_customers(
            requests.filter(is_new_customer), ssn_key
        )
        request_dfs.append(
            materialize(parsed_customers)
            .withColumn("new_customer", struct(*_NEW_CUSTOMER))
            .drop(*_NEW_CUSTOMER)
        )
    return add_positions(union_tables(request_dfs), LOG_ORDER, "turn")


def interleave_requests(
    requests: DataFrame, other_requests: DataFrame, latest: Column
) -> DataFrame:
    """Merge ``other_requests``, none later than ``latest``, into sequenced ``requests``, re-sorting only the overlap."""
    in_overlap = coalesce(col("requested_at") <= latest, lit(False))
    resequenced = add_positions(
        requests.filter(in_overlap).union(other_requests.select(*requests.columns)),
        LOG_ORDER,
        "turn",
    )
    return resequenced.union(
        requests.filter(~in_overlap).withColumn(
            "turn", col("turn") + _BEYOND_ALL_POSITIONS
        )
    )


class RequestLog:
    """The requests of one replay, sequenced by ``turn`` across both feeds. Types not in ``kinds`` are skipped."""

    def __init__(self, requests: DataFrame, kinds: Collection[str], first_id: int = 1):
        self.rows = requests
        self._kinds = frozenset(kinds)
        self._first_id = first_id

    @classmethod
    def of_feeds(cls, bank: Bank, ssn_key: str) -> RequestLog:
        """Build a log of all unprocessed requests in the change and payment feeds."""
        changes = bank["change_requests"].filter(col("request_type") != PAY_CARD)
        feed = union_tables(
            [
                changes,
                bank["payment_requests"].withColumn("request_type", lit(PAY_CARD)),
            ]
        )
        return cls(get_pending_requests(bank, feed, ARGUMENTS, ssn_key), ARGUMENTS)

    def has(self, *kinds: str) -> bool:
        return not self._kinds.isdisjoint(kinds)

    def __getitem__(self, kind: str) -> DataFrame:
        rows = (
            self.rows.filter(col("request_type") == kind)
            if self.has(kind)
            else self.rows.limit(0)
        )
        if kind == ISSUE_CARD:
            rows = rows.withColumn("card_id", coalesce("card_id", "given_id"))
        id_columns = ["given_id"] if kind in (ADD_CUSTOMER, OPEN_ACCOUNT) else []
        value_columns = ["new_customer.*"] if kind == ADD_CUSTOMER else ARGUMENTS[kind]
        return rows.select(
            "request_id", "requested_at", "turn", *id_columns, *value_columns
        )

    def last_id(self, bank: Bank, table: str) -> int:
        """Return the highest id that exists in ``table`` or is referenced by a request."""
        id_column = {
            "customers": "customer_id",
            "accounts": "account_id",
            "credit_cards": "card_id",
        }[table]
        return max(
            id_high_water_mark(bank, table, self.rows.select(id_column)),
            self._first_id - 1,
        )

    def stored(self, rows: DataFrame, *kinds: str) -> DataFrame:
        """Materialize ``rows`` derived from requests of the given ``kinds``, or return no rows if the log has none."""
        return materialize(rows) if self.has(*kinds) else rows.limit(0)


class _CardLifecycle(NamedTuple):
    deletions: DataFrame | None
    issues: DataFrame | None
    cards: DataFrame


class Replay(NamedTuple):
    """The evaluated requests of each type, and the running balances at each payment and update (``walked``).

    Deletions and the three kinds of insert are ``None`` if ``log`` does not include their request type.
    """

    log: RequestLog
    existence: _CardLifecycle
    added: DataFrame | None
    openings: DataFrame | None
    account_updates: DataFrame
    card_changes: DataFrame
    payments: DataFrame
    walked: DataFrame


def _stored_cards(bank: Bank) -> DataFrame:
    return bank["credit_cards"].withColumn("since", lit(_BEFORE_ALL_TURNS))


def _issue_cards(
    bank: Bank, log: RequestLog, deletions: DataFrame | None
) -> _CardLifecycle:
    """Evaluate issuance and give every card a validity interval, from turn ``since`` to ``until`` (null if not deleted)."""
    deleted_customers = (
        None if deletions is None else guards.get_deleted_customers(deletions)
    )
    issuances, all_cards = None, _stored_cards(bank)
    if log.has(ISSUE_CARD):
        issuances = cards.evaluate_card_issuance(
            bank, log[ISSUE_CARD], log.last_id(bank, "credit_cards"), deleted_customers
        )
        issued_cards = issuances.filter("outcome = 'issued'").selectExpr(
            *cards.CARDS.columns, "turn AS since"
        )
        all_cards = union_tables([all_cards, issued_cards])
    if deleted_customers is None:
        return _CardLifecycle(
            None, issuances, all_cards.withColumn("until", lit(None).cast("bigint"))
        )
    return _CardLifecycle(
        deletions, issuances, lookup_join(all_cards, deleted_customers, "customer_id")
    )


def _find_customers_with_blocked_cards(
    card_updates: DataFrame, candidate_cards: DataFrame, customers_to_delete: DataFrame
) -> DataFrame | None:
    """Return the customers who have a candidate card blocked before their deletion, or ``None`` if there are none."""
    owned_cards = cards.get_card_opening_state(
        lookup_join(candidate_cards, customers_to_delete, "customer_id", "inner"),
        "customer_id",
        "since",
        "until",
    )
    updates_in_interval = card_updates.join(owned_cards, "card_id").filter(
        "since < turn AND turn < until"
    )
    valid_updates = materialize_if_any(
        cards.parse_card_updates(updates_in_interval).filter("valid")
    )
    if valid_updates is None:
        return None
    return materialize_if_any(
        cards.compute_card_update_outcomes(valid_updates, CARD, ["turn"])
        .filter("blocked")
        .select("customer_id")
        .distinct()
    )


def _reject_held_deletions(deletions: DataFrame, held: DataFrame | None) -> DataFrame:
    if held is None:
        return deletions
    outcome = expr("if(is_held, 'still_referenced', outcome)")
    return materialize(
        flag_matches(deletions, held, "is_held")
        .withColumn("outcome", outcome)
        .drop("is_held")
    )


def _have_same_customers(left: DataFrame | None, right: DataFrame | None) -> bool:
    if left is None or right is None:
        return left is right
    return (
        left.union(right).groupBy("customer_id").count().filter("count = 1").isEmpty()
    )


def _resolve_card_lifecycle(
    bank: Bank, log: RequestLog, openings: DataFrame, as_of: date
) -> _CardLifecycle:
    """Resolve customer deletions and card issuance by fixed-point iteration.

    Deletions determine which cards are issued, and a block on an issued card prevents a later deletion.
    Every decision depends only on earlier ones, so each iteration corrects the earliest wrong decision;
    a second iteration is rarely needed.
    """
    if not log.has(DELETE_CUSTOMER):
        return _issue_cards(bank, log, None)
    tentative_deletions = materialize(
        guards.evaluate_deletions(bank, log[DELETE_CUSTOMER], as_of, openings)
    )
    if not log.has(UPDATE_CARD):
        return _issue_cards(bank, log, tentative_deletions)
    card_updates = log[UPDATE_CARD]
    tentative_deletions = _reject_held_deletions(
        tentative_deletions,
        _find_customers_with_blocked_cards(
            card_updates,
            _stored_cards(bank),
            guards.get_deleted_customers(tentative_deletions),
        ),
    )
    held_customers = None
    while True:
        lifecycle = _issue_cards(
            bank, log, _reject_held_deletions(tentative_deletions, held_customers)
        )
        issued_cards = lifecycle.cards.filter(col("since") > _BEFORE_ALL_TURNS).drop(
            "until"
        )
        previous_held_customers = held_customers
        held_customers = _find_customers_with_blocked_cards(
            card_updates,
            issued_cards,
            guards.get_deleted_customers(tentative_deletions),
        )
        if _have_same_customers(previous_held_customers, held_customers):
            return lifecycle


def _with_stored_cards(
    bank: Bank, log: RequestLog, lifecycle: _CardLifecycle
) -> _CardLifecycle:
    """Materialize the cards for bulk batches so the join to deleted customers runs once. Most later steps read them."""
    if not (log.has(DELETE_CUSTOMER) and is_bulk(log.rows, bank["credit_cards"])):
        return lifecycle
    materialized = materialize(lifecycle.cards)
    return lifecycle._replace(
        cards=(
            materialized
            if fits_broadcast(materialized)
            else with_shuffle_hint(materialized)
        )
    )


def _match_updates_to_cards(card_updates: DataFrame, all_cards: DataFrame) -> DataFrame:
    """Add the card's owner and ``opening`` state to each update, using a point-in-time join on card id and turn."""
    referenced_cards = prefilter_by_batch_keys(card_updates, all_cards, "card_id")
    opening_states = cards.get_card_opening_state(
        referenced_cards, "customer_id", "since", "until"
    ).withColumnRenamed("card_id", "id")
    join_condition = expr(
        "card_id = id AND since < turn AND (until IS NULL OR turn < until)"
    )
    return lookup_join(card_updates, opening_states, join_condition).drop("id", "until")


def _match_payments_to_cards(
    bank: Bank, requests: DataFrame, all_cards: DataFrame
) -> DataFrame:
    """Add opening balances to payments and require each payment to follow its card's issuance.

    A customer with an account is never deleted, so ``until`` does not need to be checked.
    """
    enriched_payments = payments.with_opening_balances(
        bank, requests, all_cards, "since"
    )
    return enriched_payments.withColumn("eligible", expr("eligible AND since < turn"))


def _compute_running_balances(
    requests: DataFrame, account_updates: DataFrame, card_updates: DataFrame
) -> DataFrame:
    """Return payments and balance updates with the running account and card balances at each one."""
    account_resets = account_updates.filter(
        "outcome = 'updated' AND sets_account_balance"
    ).select(
        "customer_id",
        "turn",
        "requested_at",
        "account_id",
        to_cents(coalesce_zero("opening_balance")).alias("account_opening"),
        to_cents(col("account_balance")).alias("account_reset"),
    )
    card_resets = card_updates.filter("valid AND sets_outstanding_balance").select(
        "customer_id",
        "turn",
        "card_id",
        to_cents(coalesce_zero("opening.outstanding_balance")).alias("card_opening"),
        to_cents(coalesce_zero("outstanding_balance")).alias("card_reset"),
    )
    movements = union_tables(
        [requests.filter("eligible"), account_resets, card_resets]
    ).filter("customer_id IS NOT NULL")
    return paired_balances(Timeline.of(movements, ["customer_id"], ["turn"]))


def _evaluate_card_updates(
    card_updates: DataFrame, running_balances: DataFrame, all_cards: DataFrame
) -> DataFrame:
    """Evaluate card updates, treating each posted payment as a card update subject to the same rules."""
    payment_updates = running_balances.filter(is_covered()).select(
        "request_id",
        "requested_at",
        "turn",
        *CARD,
        from_cents(balance_after("card"), "decimal(10,2)").alias("outstanding_balance"),
        *(
            expr(f"{name == 'outstanding_balance'} AND cents > 0 AS sets_{name}")
            for name in CARD_VALUES
        ),
        lit(True).alias("valid"),
        lit(True).alias("is_payment"),
    )
    enriched_payments = lookup_join(
        payment_updates,
        cards.get_card_opening_state(all_cards, "customer_id", "since"),
        CARD,
        "inner",
    )
    outcomes = cards.compute_card_update_outcomes(
        union_tables([card_updates, enriched_payments]),
        CARD,
        ["turn"],
        union_tables([card_updates, payment_updates]),
    )
    request_columns = ("request_id", "requested_at", "turn", "is_payment")
    value_columns = (
        f"{prefix}_{name}" for prefix in ("old", "new") for name in CARD_VALUES
    )
    return outcomes.select(
        *request_columns, *CARD, "customer_id", "outcome", "blocked", *value_columns
    )


def _record_cards(bank: Bank, change: ChangeSet, replay: Replay) -> None:
    outcomes = replay.card_changes
    remaining_cards = replay.existence.cards.filter("until IS NULL")
    if replay.log.has(ISSUE_CARD):
        cards.log_card_issuance(change, replay.existence.issues)
        change.append(
            "credit_cards",
            remaining_cards.filter(col("since") > _BEFORE_ALL_TURNS).select(
                *cards.CARDS.columns
            ),
        )
    if replay.log.has(UPDATE_CARD):
        cards.record_card_updates(change, outcomes.filter("is_payment IS NULL"))
    if replay.log.has(UPDATE_CARD, PAY_CARD):
        payment_blocks = outcomes.filter("is_payment AND blocked")
        cards.audit_blocks(
            change,
            PAY_CARD,
            payment_blocks,
            "new_outstanding_balance",
            "new_credit_limit",
        )
        cards.snapshot_original_cards(
            bank, change, remaining_cards, outcomes.filter("blocked IS NOT NULL")
        )
        change.upsert(
            "credit_cards",
            cards.get_updated_cards(remaining_cards, outcomes, CARD, ["turn"]),
            "card_id",
        )


def account_writes(replay: Replay) -> DataFrame:
    """Return the accepted account updates, plus a balance update for each posted non-zero payment."""
    payment_updates = replay.walked.filter(is_covered() & (col("cents") > 0)).select(
        "account_id",
        "turn",
        from_cents(balance_after("account"), "decimal(12,2)").alias("account_balance"),
        lit(True).alias("sets_account_balance"),
        lit("updated").alias("outcome"),
    )
    return union_tables(
        [replay.account_updates.filter("outcome = 'updated'"), payment_updates]
    )


def _record_accounts(bank: Bank, change: ChangeSet, replay: Replay) -> None:
    if replay.log.has(OPEN_ACCOUNT):
        guards.record_openings(bank, change, replay.openings)
    if replay.log.has(UPDATE_ACCOUNT):
        log_outcomes(change, UPDATE_ACCOUNT, replay.account_updates, "account_id")
    if replay.log.has(UPDATE_ACCOUNT, PAY_CARD):
        merged_accounts = accounts.merge_account_updates(
            bank["accounts"], accounts.get_latest_values(account_writes(replay))
        )
        change.upsert(
            "accounts",
            merged_accounts.filter("changed").select(*accounts.ACCOUNTS.columns),
            "account_id",
        )


def account_movements(running_balances: DataFrame) -> DataFrame:
    """Return the account balance delta (``moved``) of each posted payment and balance update."""
    balance_delta = from_cents(balance_after("account") - col("account_before")).alias(
        "moved"
    )
    movements = running_balances.filter(
        isnotnull("account_reset") | (is_covered() & (col("cents") > 0))
    )
    return movements.select("customer_id", "turn", "requested_at", balance_delta)


def _account_history(bank: Bank, replay: Replay) -> DataFrame:
    """Return accounts ``opened`` and balance deltas (``moved``, null if no balance was set) by customer and turn."""
    accounts_by_customer = bank["accounts"].groupBy(
        "customer_id", lit(_BEFORE_ALL_TURNS).alias("turn")
    )
    initial_totals = accounts_by_customer.agg(
        count("*").alias("opened"), total("account_balance").alias("moved")
    )
    history = [initial_totals, account_movements(replay.walked).drop("requested_at")]
    if replay.log.has(OPEN_ACCOUNT):
        opened_accounts = replay.openings.filter("outcome = 'opened'")
        history.append(
            opened_accounts.selectExpr(
                "customer_id", "turn", "1 AS opened", "account_balance AS moved"
            )
        )
    return union_tables(history)


def _record_reviews(
    bank: Bank, change: ChangeSet, replay: Replay, now: datetime
) -> None:
    """Evaluate and record each loan review using the applicant's accounts as of the review's turn."""
    requests = loans.join_applications(bank, replay.log[REVIEW_LOAN])
    history = _account_history(bank, replay)
    scores = bank["customers"].selectExpr(
        "cust_id AS customer_id", "credit_score", "true AS has_applicant"
    )
    if bank.stores(loans.AUDIT):
        # Incremental runs are usually small, but Spark only knows their size once they are materialized.
        requests = materialize(requests)
    reviews = materialize(
        lookup_join(
            requests,
            prefilter_by_batch_keys(requests, scores, "customer_id"),
            "customer_id",
        )
    )
    history = lookup_join(
        history, reviews.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    timeline = Timeline.of(
        materialize(union_tables([reviews.filter("has_applicant"), history])),
        ["customer_id"],
        ["turn"],
    )
    sum_columns = {
        "accounts": coalesce_zero("opened"),
        "held": coalesce_zero("moved"),
        "balances": isnotnull("moved").cast("int"),
    }
    running_totals = timeline.running(sum_columns).rows.withColumn(
        "account_total", expr("if(balances > 0, held, NULL)")
    )
    reviews = union_tables(
        [
            running_totals.filter("has_applicant"),
            reviews.filter("has_applicant IS NULL"),
        ]
    )
    decision_columns = (
        "request_id",
        "requested_at",
        "application_id",
        "is_known",
        "la_score",
        "decision",
    )
    # Materialize because row numbering scans its input twice.
    decisions = materialize(
        loans.add_loan_decisions(reviews, bank.limits.loan_pass_score).select(
            *decision_columns
        )
    )
    loans.record_reviews(bank, change, decisions, now)


def _with_given_ids(outcomes: DataFrame, key: str) -> DataFrame:
    return outcomes.withColumn(key, when(isnotnull(key), coalesce("given_id", key)))


def _run_steps_by_request_type(
    bank: Bank, log: RequestLog, steps: dict[str, Callable[[], DataFrame | None]]
) -> list[DataFrame | None]:
    """Run the steps for the log's request types concurrently, returning ``None`` for each skipped step."""
    active_kinds = [kind for kind in steps if log.has(kind)]
    results = dict(
        zip(active_kinds, side_by_side(bank.spark, map(steps.get, active_kinds)))
    )
    return list(map(results.get, steps))


def evaluate_request_log(bank: Bank, log: RequestLog, as_of: date) -> Replay:
    """Evaluate the log's requests against the bank's tables without committing anything."""
    validated_openings = log.stored(
        guards.validate_openings(log[OPEN_ACCOUNT], bank.limits), OPEN_ACCOUNT
    )
    card_requests = cards.parse_card_updates(log[UPDATE_CARD])
    lifecycle = _with_stored_cards(
        bank,
        log,
        _resolve_card_lifecycle(
            bank, log, validated_openings.filter("outcome = 'opened'"), as_of
        ),
    )
    deleted_customers = (
        guards.get_deleted_customers(lifecycle.deletions)
        if log.has(DELETE_CUSTOMER)
        else None
    )

    def add_customers() -> DataFrame:
        outcomes = customers.evaluate_new_customers(
            bank, log[ADD_CUSTOMER], log.last_id(bank, "customers"), deleted_customers
        )
        return _with_given_ids(outcomes, "cust_id")

    def open_accounts() -> DataFrame:
        return _with_given_ids(
            guards.evaluate_openings(
                bank,
                validated_openings,
                log.last_id(bank, "accounts"),
                deleted_customers,
            ),
            "account_id",
        )

    def evaluate_updates_and_payments() -> list[DataFrame]:
        account_updates, card_updates, payment_requests = side_by_side(
            bank.spark,
            [
                lambda: log.stored(
                    accounts.evaluate_account_updates(bank, log[UPDATE_ACCOUNT]),
                    UPDATE_ACCOUNT,
                ),
                lambda: log.stored(
                    _match_updates_to_cards(card_requests, lifecycle.cards), UPDATE_CARD
                ),
                lambda: log.stored(
                    _match_payments_to_cards(bank, log[PAY_CARD], lifecycle.cards),
                    PAY_CARD,
                ),
            ],
        )
        # Without payments, a card's balance is set directly by its updates, so those alone need no running balances.
        running_balances = log.stored(
            _compute_running_balances(payment_requests, account_updates, card_updates),
            PAY_CARD,
            UPDATE_ACCOUNT,
        )
        payment_outcomes = payments.compute_payment_outcomes(
            running_balances.filter("eligible"), payment_requests.filter("NOT eligible")
        )
        card_changes = log.stored(
            _evaluate_card_updates(card_updates, running_balances, lifecycle.cards),
            UPDATE_CARD,
            PAY_CARD,
        )
        return [account_updates, card_changes, payment_outcomes, running_balances]

    evaluate_inserts = partial(
        _run_steps_by_request_type,
        bank,
        log,
        {ADD_CUSTOMER: add_customers, OPEN_ACCOUNT: open_accounts},
    )
    insert_results, update_results = side_by_side(
        bank.spark, [evaluate_inserts, evaluate_updates_and_payments]
    )
    return Replay(log, lifecycle, *insert_results, *update_results)


def record_replay(bank: Bank, change: ChangeSet, replay: Replay, now: datetime) -> None:
    """Write a replay's table changes, logs and audit records. ``bank`` must be the one it was evaluated against."""
    # Apply deletions first, because a deleted card's id may have been reissued.
    if replay.log.has(DELETE_CUSTOMER):
        guards.record_deletions(
            bank, change, replay.existence.deletions, replay.existence.cards
        )
    if replay.log.has(ADD_CUSTOMER):
        customers.record_new_customers(change, replay.added, now)
    _record_accounts(bank, change, replay)
    audit_steps = {
        PAY_CARD: partial(payments.record_payments, bank, change, replay.payments, now),
        REVIEW_LOAN: partial(_record_reviews, bank, change, replay, now),
    }
    side_by_side(
        bank.spark,
        [
            partial(_record_cards, bank, change, replay),
            partial(_run_steps_by_request_type, bank, replay.log, audit_steps),
        ],
    )


def replay_request_log(
    spark: SparkSession,
    source: Source,
    as_of: date = BUSINESS_DATE,
    ssn_key: str | None = None,
) -> DataFrame:
    """Apply all unprocessed requests, and commit all tables and audit records together.

    On timestamp ties, changes are applied before payments. Returns one row per request: its type, id, timestamp,
    outcome and ``subject_id``, the customer, account, card or application that it created or targeted.
    """
    bank = open_bank(spark, source)
    current_feed(bank, guards.LOGINS)
    with bank.change() as change:
        replay = evaluate_request_log(
            bank, RequestLog.of_feeds(bank, bank.key_or_demo(ssn_key)), as_of
        )
        record_replay(bank, change, replay, datetime.combine(as_of, time()))
    return union_tables(
        bank[outcome_log_name(kind)].selectExpr(
            f"'{kind}' AS request_type",
            "request_id",
            "requested_at",
            "outcome",
            f"{subject_column} AS subject_id",
        )
        for kind, subject_column in _SUBJECTS.items()
    )
