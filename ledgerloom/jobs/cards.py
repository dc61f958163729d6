"""Card jobs: issue cards, apply updates with over-limit blocking, and maintain card history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from ledgerloom.functions.payloads import parse_inserts, parse_updates
from ledgerloom.functions.text import canonicalize_code
from ledgerloom.jobs.requests import (
    ISSUE_CARD,
    REQUEST_ORDER,
    UPDATE_CARD,
    first_matching_outcome,
    with_request_order,
    log_outcomes,
    read_outcome_log,
    columns_for_outcome,
    outcome_log_name,
    get_pending_requests,
    log_rejections,
    get_distinct_requests,
)
from ledgerloom.operators.card_states import CARD_VALUES, block_reason, card_states
from ledgerloom.operators.claims import find_rejected_turns, unique_values
from ledgerloom.operators.joins import (
    flag_matches,
    lookup_join,
    prefilter_by_batch_keys,
)
from ledgerloom.operators.maintenance import (
    assign_ids,
    id_high_water_mark,
    select_distinct_keys,
)
from ledgerloom.operators.timeline import Timeline
from ledgerloom.schema import CARD_STATUSES, TABLES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

CARDS = TABLES["credit_cards"]
HISTORY = "card_history"
HISTORY_LOG = "card_history_requests"
ORIGINALS = "card_originals"

_OFFENDING = ("new_outstanding_balance", "new_credit_limit")


def evaluate_card_issuance(
    bank: Bank,
    requests_df: DataFrame,
    last_id: int,
    deletions_df: DataFrame | None = None,
) -> DataFrame:
    """Return each request with its ``outcome`` and card values. Generated card ids start after ``last_id``.

    ``deletions_df`` lists customers deleted in the same run: ``customer_id`` and ``until``, the deletion's
    position in request order. After that, the customer is unknown and their card ids and numbers can be reused.
    """

    def with_deletions(df: DataFrame) -> DataFrame:
        null_until = lit(None).cast(requests_df.schema["turn"].dataType)
        return (
            df.withColumn("until", null_until)
            if deletions_df is None
            else lookup_join(df, deletions_df, "customer_id")
        )

    requests_df = parse_inserts(with_request_order(requests_df), CARDS.fields[2:])
    flagged_df = flag_matches(
        with_deletions(requests_df),
        select_distinct_keys(bank, "customers", "customer_id"),
        "has_owner",
    )
    outcome = first_matching_outcome(
        "issued", invalid="NOT valid", unknown_customer="NOT has_owner OR until < turn"
    )
    validated_df = materialize(flagged_df.withColumn("outcome", outcome))

    unique_keys = unique_values([CARDS["card_id"], CARDS["card_number"]])
    claims_df = validated_df.filter("outcome = 'issued'").select(
        "turn", "until", unique_keys
    )
    duplicates_df = find_rejected_turns(
        claims_df,
        held=with_deletions(bank["credit_cards"]).select("until", unique_keys),
    )
    evaluated_df = flag_matches(validated_df, duplicates_df, "is_duplicate")
    evaluated_df = evaluated_df.withColumn(
        "outcome", expr("if(is_duplicate, 'duplicate', outcome)")
    )
    return assign_ids(
        evaluated_df,
        "card_id",
        expr("outcome = 'issued' AND card_id IS NULL"),
        REQUEST_ORDER,
        last_id,
    )


def log_card_issuance(change: ChangeSet, evaluated_df: DataFrame) -> None:
    detail_columns = columns_for_outcome(
        "issued",
        new_card_id="card_id",
        outstanding_balance="outstanding_balance",
        status="status",
    )
    log_outcomes(change, ISSUE_CARD, evaluated_df, *detail_columns)


def issue_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Insert requested cards with defaults applied, rejecting invalid requests, unknown owners and duplicates.

    Returns each request's outcome, with the id, balance and status of an issued card.
    """
    bank = open_bank(spark, source)
    feed = bank["change_requests"]
    last_id = id_high_water_mark(bank, "credit_cards", feed.select("card_id"))
    with bank.change() as change:
        evaluated_df = evaluate_card_issuance(
            bank, get_pending_requests(bank, feed, ISSUE_CARD), last_id
        )
        log_card_issuance(change, evaluated_df)
        change.append(
            "credit_cards",
            evaluated_df.filter("outcome = 'issued'").select(*CARDS.columns),
        )
    return read_outcome_log(bank, ISSUE_CARD).withColumnRenamed(
        "new_card_id", "card_id"
    )


def parse_card_updates(requests_df: DataFrame) -> DataFrame:
    return parse_updates(requests_df, [CARDS[name] for name in CARD_VALUES])


def get_card_opening_state(cards: DataFrame, *columns: str) -> DataFrame:
    """Select ``card_id``, ``columns`` and an ``opening`` struct holding the card's state before updates."""
    canonical_df = cards.withColumn(
        "status", canonicalize_code("status", CARD_STATUSES)
    )
    return canonical_df.select(
        "card_id", *columns, struct(*CARD_VALUES).alias("opening")
    )


def compute_card_update_outcomes(
    updates_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply parsed updates to their ``opening`` state, adding ``outcome`` and the old and new values.

    If provided, ``census`` is used to detect hot keys, as in ``Timeline.of``.
    """
    is_applicable = expr("valid AND opening IS NOT NULL")
    applied_df = card_states(
        Timeline.of(updates_df.filter(is_applicable), key, order_by, census)
    ).rows
    outcome = first_matching_outcome(
        "updated",
        invalid="NOT valid",
        unknown_card="opening IS NULL",
        blocked="blocked",
    )
    return applied_df.unionByName(
        updates_df.filter(~is_applicable), allowMissingColumns=True
    ).withColumn("outcome", outcome)


def evaluate_card_updates(bank: Bank, requests_df: DataFrame) -> DataFrame:
    opening_state_df = get_card_opening_state(
        prefilter_by_batch_keys(requests_df, bank["credit_cards"], "card_id"),
        "customer_id",
    )
    updates_df = lookup_join(
        parse_card_updates(requests_df), opening_state_df, "card_id"
    )
    return compute_card_update_outcomes(
        materialize(updates_df), ["card_id"], REQUEST_ORDER
    )


def _build_block_audit_rows(
    request_type: str, blocked_df: DataFrame, balance: str, limit: str
) -> DataFrame:
    return blocked_df.select(
        lit(request_type).alias("request_type"),
        "request_id",
        "card_id",
        "customer_id",
        col("requested_at").alias("blocked_on"),
        block_reason(balance, limit).alias("reason"),
        "old_status",
        lit("Blocked").alias("new_status"),
    )


def audit_blocks(
    change: ChangeSet,
    request_type: str,
    blocked_df: DataFrame,
    balance: str,
    limit: str,
) -> None:
    """Audit automatic blocks. ``balance`` and ``limit`` name the columns whose values triggered the block."""
    change.append(
        "blocked_card_audit",
        _build_block_audit_rows(request_type, blocked_df, balance, limit),
    )


def get_update_block_audit_rows(bank: Bank, feed: DataFrame) -> DataFrame:
    """Return audit rows for updates that blocked a card and for pending updates in ``feed`` that would."""
    pending_df = evaluate_card_updates(
        bank, get_pending_requests(bank, feed, UPDATE_CARD)
    ).filter("blocked")
    recorded_df = bank["blocked_card_audit"].filter(col("request_type") == UPDATE_CARD)
    return recorded_df.unionByName(
        _build_block_audit_rows(UPDATE_CARD, pending_df, *_OFFENDING)
    )


def record_card_updates(change: ChangeSet, evaluated_df: DataFrame) -> DataFrame:
    """Log evaluated updates with their resulting values, then derive rejections and blocks from the written log."""
    detail_columns = (
        "card_id",
        "customer_id",
        "blocked",
        "old_status",
        *(f"new_{name}" for name in CARD_VALUES),
    )
    log_df = change.record(
        outcome_log_name(UPDATE_CARD),
        evaluated_df.select("request_id", "requested_at", "outcome", *detail_columns),
    )
    log_rejections(change, UPDATE_CARD, log_df)
    audit_blocks(change, UPDATE_CARD, log_df.filter("blocked"), *_OFFENDING)
    return log_df


def _is_same_card(cards: DataFrame, originals_df: DataFrame) -> Column:
    """Build a join condition on card id and owner, since a deleted id can be reissued only to another owner."""
    return (cards["card_id"] == originals_df["card_id"]) & cards[
        "customer_id"
    ].eqNullSafe(originals_df["customer_id"])


def snapshot_original_cards(
    bank: Bank, change: ChangeSet, cards: DataFrame, updates_df: DataFrame
) -> None:
    """Snapshot the ``cards`` that ``updates_df`` modifies for the first time, to seed their history."""
    cards = cards.join(updates_df.select("card_id").distinct(), "card_id", "left_semi")
    if (originals_df := bank.get(ORIGINALS)) is not None:
        cards = cards.join(
            originals_df, _is_same_card(cards, originals_df), "left_anti"
        )
    change.append(ORIGINALS, get_card_opening_state(cards, "customer_id"))


def _get_original_cards(bank: Bank) -> DataFrame:
    """Return ``card_id`` and the values of every card before any job changed it."""
    cards_df = get_card_opening_state(bank["credit_cards"], "customer_id")
    if (originals_df := bank.get(ORIGINALS)) is not None:
        opening = coalesce(originals_df["opening"], cards_df["opening"]).alias(
            "opening"
        )
        cards_df = cards_df.join(
            originals_df, _is_same_card(cards_df, originals_df), "left"
        ).select(cards_df["card_id"], opening)
    return cards_df.select("card_id", "opening.*")


def get_updated_cards(
    cards: DataFrame,
    evaluated_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each updated card with its values after the latest applied update."""
    new_values = struct(*(col(f"new_{name}").alias(name) for name in CARD_VALUES))
    latest_df = (
        evaluated_df.filter("blocked IS NOT NULL")
        .groupBy(*key)
        .agg(max_by(new_values, struct(*order_by)).alias("last"))
    )
    return (
        cards.drop(*CARD_VALUES)
        .join(latest_df.select(*key, "last.*"), list(key))
        .select(*CARDS.columns)
    )


def update_cards(bank: Bank, change: ChangeSet, feed: DataFrame) -> None:
    """Apply the pending card updates in ``feed``."""
    evaluated_df = record_card_updates(
        change,
        evaluate_card_updates(bank, get_pending_requests(bank, feed, UPDATE_CARD)),
    )
    snapshot_original_cards(
        bank, change, bank["credit_cards"], evaluated_df.filter("blocked IS NOT NULL")
    )
    change.upsert(
        "credit_cards",
        get_updated_cards(
            bank["credit_cards"], evaluated_df, ["card_id"], REQUEST_ORDER
        ),
        "card_id",
    )


def block_overlimit_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Apply card updates in request order, blocking any card that an update leaves over its limit.

    A card that is already Blocked is not checked, so it can be reactivated above its limit.
    Returns each request's outcome with the old and new card status.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        update_cards(bank, change, bank["change_requests"])
    reason = when(col("blocked"), block_reason(*_OFFENDING)).alias("reason")
    return read_outcome_log(bank, UPDATE_CARD).select(
        "request_id", "outcome", "old_status", "new_status", reason
    )


def extend_card_history(bank: Bank, change: ChangeSet, feed: DataFrame) -> None:
    """Insert version 0 for new cards, then add a version for each new update in ``feed`` that changes a card."""
    null_timestamp = lit(None).cast("timestamp")
    columns = ["card_id", "version", "valid_from", "valid_to", *CARD_VALUES]
    initial_values = {
        "version": lit(0).cast("bigint"),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    current_df = initial_df = (
        _get_original_cards(bank).withColumns(initial_values).select(*columns)
    )
    if bank.stores(HISTORY):
        stored_df = bank[HISTORY].filter("valid_to IS NULL")
        initial_df = initial_df.join(stored_df, "card_id", "left_anti")
        current_df = stored_df.unionByName(initial_df)

    requests_df = bank.unseen(
        get_distinct_requests(feed, UPDATE_CARD),
        HISTORY_LOG,
        ["request_id"],
        "request_id",
    )
    updates_df = materialize(
        lookup_join(
            parse_card_updates(requests_df),
            get_card_opening_state(current_df, "version"),
            "card_id",
        )
    )
    has_changed = expr(
        " OR ".join(f"NOT old_{name} <=> new_{name}" for name in CARD_VALUES)
    )
    timeline = card_states(
        Timeline.of(
            updates_df.filter("valid AND opening IS NOT NULL"),
            ["card_id"],
            REQUEST_ORDER,
        )
    )
    new_versions_df = materialize(
        timeline.running(sums={"changes": has_changed.cast("int")})
        .rows.filter(has_changed)
        .selectExpr(
            "card_id",
            "version + changes AS version",
            "requested_at AS valid_from",
            *(f"new_{name} AS {name}" for name in CARD_VALUES),
        )
    )
    end_times_df = new_versions_df.selectExpr(
        "card_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    closed_df = current_df.drop("valid_to").join(end_times_df, ["card_id", "version"])
    versions_df = closed_df.unionByName(
        new_versions_df.join(end_times_df, ["card_id", "version"], "left")
    )

    change.append(HISTORY_LOG, updates_df.select("request_id"))
    change.append(HISTORY, initial_df)
    change.upsert(HISTORY, versions_df.select(*columns), "card_id", "version")


def card_history(spark: SparkSession, source: Source) -> DataFrame:
    """Update and return the SCD Type 2 history of each card's balance, limit and status.

    The history is built by replaying update requests from each card's original values, so it is the same
    whether or not a job has applied those requests to the cards table. The cards table is not modified.
    """
    bank = open_bank(spark, source)
    with bank.change() as change:
        extend_card_history(bank, change, bank["change_requests"])
    return bank[HISTORY]
