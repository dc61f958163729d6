"""Journal the decisions made by the request streams, and find those that a late request may invalidate.

The journal is append-only. A request has one row for each ``run`` that evaluated it; the latest is authoritative.

Two requests can affect each other only through a shared *entity* (a "subject" in ``closed_subjects``): a
customer, account, card id, card number, email or phone. A late request therefore triggers a replay of the later
requests linked to it by entities, directly or transitively. These usually belong to a single customer. Earlier
requests are ignored, as are new requests dated after every evaluated one, which cannot affect existing decisions.

When another job, such as deposit settlement, changes a customer, account or card, it relies on the decisions
made so far. This *closes* the row's entities: those decisions, and any linked to them, become final. A late
request is then evaluated after the finalized decisions. All other entities stay open.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerloom.functions.payloads import parse_inserts
from ledgerloom.jobs.requests import (
    ADD_CUSTOMER,
    DELETE_CUSTOMER,
    ISSUE_CARD,
    OPEN_ACCOUNT,
    PAY_CARD,
    UPDATE_CARD,
)
from ledgerloom.operators.claims import unique_values
from ledgerloom.operators.graph import components
from ledgerloom.operators.joins import (
    lookup_join,
    prefilter_by_batch_keys,
    union_tables,
)
from ledgerloom.plans.replay import LOG_ORDER, Replay
from ledgerloom.plans.undo import REQUEST_TYPES_BY_TABLE, current_and_historical_rows
from ledgerloom.schema import TABLES, Field
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize, materialize_if_any

JOURNAL = "request_journal"
CLOSED = "closed_subjects"
REQUEST_KEY = ["request_type", "request_id"]

_IDS = ("customer_id", "account_id", "card_id", "application_id")
_SUBJECTS = (*_IDS, "card_number", "cust_email", "cust_phone")
_MADE = ("made_type", "made_by", "made_turn", "made_id")


class ReplayScope(NamedTuple):
    """The journal ``rows`` to re-evaluate, their request types, and bounds on their runs, ids and timestamps."""

    rows: DataFrame
    kinds: frozenset[str]
    first_run: int
    first_request: int
    latest: Column


def _explode_entity_tokens(rows: DataFrame, *kept: str) -> DataFrame:
    """Explode each row into one ``token`` row per populated entity column, retaining the ``kept`` columns."""
    tokens = unique_values([Field(name) for name in _SUBJECTS if name in rows.columns])
    return rows.select(*kept, tokens).withColumnRenamed("value", "token")


def _link_requests_to_entities(
    bank: Bank, requests: DataFrame, first_run: int
) -> DataFrame:
    """Link each request (``member``) to every entity (``token``) it may read or write in any evaluation order.

    A payment only needs a link to its customer, because it is rejected unless they own the account and the card.
    """

    def filter_by_type(request_type: str) -> DataFrame:
        return requests.filter(col("request_type") == request_type)

    def lookup_entities(
        rows: DataFrame, table: DataFrame, join_key: str, *columns: str
    ) -> DataFrame:
        """Join one representative request per key, since requests that share a key are already linked by it."""
        representatives = rows.groupBy(join_key).agg(F.min("member").alias("member"))
        return lookup_join(
            prefilter_by_batch_keys(rows, table.select(join_key, *columns), join_key),
            representatives,
            join_key,
            "inner",
        ).distinct()

    change_requests = requests.filter(col("request_type") != PAY_CARD)
    cards = current_and_historical_rows(bank, "credit_cards", first_run)
    customers = current_and_historical_rows(
        bank, "customers", first_run
    ).withColumnRenamed("cust_id", "customer_id")
    entity_refs = [
        filter_by_type(PAY_CARD).select("member", "customer_id"),
        change_requests.select(
            "member", *_IDS, "new_customer.cust_email", "new_customer.cust_phone"
        ),
        parse_inserts(
            filter_by_type(ISSUE_CARD).select("member", "new_values"),
            [TABLES["credit_cards"]["card_number"]],
        ),
        lookup_entities(change_requests, bank["accounts"], "account_id", "customer_id"),
        lookup_entities(
            change_requests, bank["loan_applications"], "application_id", "customer_id"
        ),
        lookup_entities(filter_by_type(UPDATE_CARD), cards, "card_id", "customer_id"),
        lookup_entities(
            filter_by_type(DELETE_CUSTOMER),
            cards,
            "customer_id",
            "card_id",
            "card_number",
        ),
        lookup_entities(
            filter_by_type(DELETE_CUSTOMER),
            customers,
            "customer_id",
            "cust_email",
            "cust_phone",
        ),
    ]
    return materialize(
        union_tables(_explode_entity_tokens(df, "member") for df in entity_refs)
    )


def closed_subjects(
    bank: Bank, change: ChangeSet, snapshot: Bank, last_run: int
) -> DataFrame | None:
    """Return each closed ``token`` and the ``closed_run`` through which its decisions are final, or ``None``.

    Also closes the entities of every row that has changed since the last run's ``snapshot``.
    """
    closed_dfs = [bank[CLOSED]] if bank.stores(CLOSED) else []
    for name in REQUEST_TYPES_BY_TABLE:
        if bank.warehouse.folders(name) != snapshot.warehouse.folders(name):
            versions = (
                snapshot[name]
                .unionByName(bank[name])
                .withColumnRenamed("cust_id", "customer_id")
            )
            tokens = _explode_entity_tokens(
                versions.groupBy(*versions.columns).count().filter("count = 1")
            ).distinct()
            closed_dfs.append(
                change.record(
                    CLOSED, tokens.selectExpr("token", f"{last_run}L AS closed_run")
                )
            )
    return union_tables(closed_dfs) if closed_dfs else None


def _filter_unfinalized_decisions(
    change: ChangeSet, decisions: DataFrame, edges: DataFrame, closed: DataFrame
) -> DataFrame:
    """Return the ``decisions`` made after the latest closure of any entity in their connected component.

    New decisions will depend on the excluded ones, so their entities are closed too, regardless of future links.
    """
    entities = edges.select("component", "token").distinct()
    closed = (
        prefilter_by_batch_keys(edges, closed, "token")
        .groupBy("token")
        .agg(F.max("closed_run").alias("closed_run"))
    )
    closures = (
        entities.join(closed, "token")
        .groupBy("component")
        .agg(F.max("closed_run").alias("closed_run"))
    )
    if (closures := materialize_if_any(closures)) is None:
        return decisions
    propagated_closures = lookup_join(entities, closures, "component", "inner").select(
        *closed.columns
    )
    change.append(CLOSED, propagated_closures.join(closed, closed.columns, "left_anti"))
    return lookup_join(decisions, closures, "component").filter(
        "closed_run IS NULL OR run > closed_run"
    )


def _get_latest_decisions(decisions: DataFrame) -> DataFrame:
    last_run = F.max("run").over(Window.partitionBy(*REQUEST_KEY))
    return (
        decisions.withColumn("last_run", last_run)
        .filter("run = last_run")
        .drop("last_run")
    )


def _exclude_referenced_inserts(
    candidates: DataFrame, requests: DataFrame, min_assigned_id: int | None
) -> DataFrame:
    """Exclude customer and account inserts from the replay if any of the ``requests`` references their assigned id."""
    referenced_ids = requests.selectExpr(
        f"stack(2, '{ADD_CUSTOMER}', customer_id, '{OPEN_ACCOUNT}', account_id)"
    )
    referenced_ids = (
        referenced_ids.toDF("request_type", "given_id")
        .filter(col("given_id") >= lit(min_assigned_id))
        .distinct()
    )
    unreferenced_inserts = candidates.filter("given_id IS NOT NULL").join(
        referenced_ids, referenced_ids.columns, "left_anti"
    )
    return candidates.filter("given_id IS NULL").unionByName(unreferenced_inserts)


def find_replay_scope(
    bank: Bank,
    change: ChangeSet,
    new: DataFrame,
    min_requested_at: Column,
    closed: DataFrame | None,
) -> ReplayScope | None:
    """Find the unfinalized decisions that the ``new`` requests, dated ``min_requested_at`` or later, may overturn."""
    journal_tail = bank[JOURNAL].filter(col("requested_at") >= min_requested_at)
    max_requested_micros = unix_micros(F.max("requested_at"))
    assigned_id = when(
        col("request_type").isin(ADD_CUSTOMER, OPEN_ACCOUNT), col("given_id")
    )
    first_run, evaluated_until, min_assigned_id = journal_tail.agg(
        F.min("run"), max_requested_micros, F.min(assigned_id)
    ).first()
    if first_run is None:
        return None
    late_requests = new.filter(
        col("requested_at") <= timestamp_micros(lit(evaluated_until))
    )
    requests = materialize(
        union_tables([_get_latest_decisions(journal_tail), late_requests]).withColumn(
            "member", monotonically_increasing_id()
        )
    )
    edges = _link_requests_to_entities(bank, requests, first_run)
    membership = components(edges)
    linked_requests = requests.join(membership, "member").withColumn(
        "place", struct(*LOG_ORDER)
    )
    cutoffs = (
        linked_requests.filter("run IS NULL")
        .groupBy("component")
        .agg(F.min("place").alias("cut"))
    )
    candidates = lookup_join(
        linked_requests.filter("run IS NOT NULL"), cutoffs, "component", "inner"
    ).filter("place > cut")
    if closed is not None:
        candidates = _filter_unfinalized_decisions(
            change, candidates, materialize(edges.join(membership, "member")), closed
        )
    rows = materialize_if_any(
        _exclude_referenced_inserts(
            candidates.select(*journal_tail.columns),
            union_tables([journal_tail, new]),
            min_assigned_id,
        )
    )
    if rows is None:
        return None
    request_types, *lower_bounds, latest_micros = rows.agg(
        collect_set("request_type"),
        F.min("run"),
        F.min("request_id"),
        max_requested_micros,
    ).first()
    return ReplayScope(
        rows,
        frozenset(request_types),
        *lower_bounds,
        timestamp_micros(lit(latest_micros)),
    )


def write_journal(
    change: ChangeSet, replay: Replay, outcomes: DataFrame, run: int, judged_at: Column
) -> None:
    """Append a run's requests to the journal, with their ``outcomes`` and assigned ids."""
    inserts = (
        decisions.filter(col("outcome") == outcome)
        .select(lit(request_type), "request_id", "turn", id_column)
        .toDF(*_MADE)
        for request_type, decisions, outcome, id_column in (
            (ADD_CUSTOMER, replay.added, "added", "cust_id"),
            (OPEN_ACCOUNT, replay.openings, "opened", "account_id"),
            (ISSUE_CARD, replay.existence.issues, "issued", "card_id"),
        )
        if decisions is not None
    )
    rows = replay.log.rows
    assigned_ids = union_tables(
        [rows.select(*REQUEST_KEY, "turn", "given_id").toDF(*_MADE).limit(0), *inserts]
    )
    # Compare ``turn`` by subtraction to keep it out of the join keys, so both joins share one shuffle of the requests.
    join_condition = expr(
        "made_type = request_type AND made_by = request_id AND made_turn - turn = 0"
    )
    rows = rows.join(outcomes, REQUEST_KEY).join(assigned_ids, join_condition, "left")
    journal_columns = {
        "given_id": coalesce("made_id", "given_id"),
        "run": lit(run).cast("bigint"),
        "judged_at": judged_at,
    }
    change.record(JOURNAL, rows.withColumns(journal_columns).drop(*_MADE))
