"""Roll back processed requests.

Every accepted request stores a *before-image* of each customer, account and card that it wrote: the row's prior
state, or just the key for an inserted row. To roll back the latest requests on a set of rows, each row is restored
from the earliest of those requests' images. The cost scales with the rollback, not with the rows' full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, min_by, struct, when

from ledgerloom.jobs.accounts import UPDATABLE
from ledgerloom.jobs.requests import (
    ADD_CUSTOMER,
    DELETE_CUSTOMER,
    ISSUE_CARD,
    OPEN_ACCOUNT,
    PAY_CARD,
    UPDATE_ACCOUNT,
    UPDATE_CARD,
)
from ledgerloom.operators.card_states import CARD_VALUES
from ledgerloom.operators.joins import lookup_join, union_tables
from ledgerloom.operators.maintenance import retire_keys
from ledgerloom.operators.timeline import Timeline
from ledgerloom.plans.replay import CARD, Replay, account_writes
from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize_if_any
from ledgerloom.sources.warehouse import empty_dataframe

# The tables that requests modify, mapped to the request types that write to them.
REQUEST_TYPES_BY_TABLE = {
    "customers": (ADD_CUSTOMER, DELETE_CUSTOMER),
    "accounts": (OPEN_ACCOUNT, UPDATE_ACCOUNT, PAY_CARD),
    "credit_cards": (ISSUE_CARD, UPDATE_CARD, PAY_CARD, DELETE_CUSTOMER),
}

# Uniquely identifies a decision and gives the order in which decisions were applied.
DECISION_KEY = ["run", "turn"]


def before_images_table_name(name: str) -> str:
    return f"{name}_before_images"


def _insert_images(outcomes: DataFrame, success_outcome: str, key: str) -> DataFrame:
    return outcomes.filter(col("outcome") == success_outcome).select(
        "turn", key, lit(True).alias("is_new")
    )


def _customer_images(bank: Bank, replay: Replay) -> Iterator[DataFrame]:
    if replay.log.has(ADD_CUSTOMER):
        yield _insert_images(replay.added, "added", "cust_id")
    if replay.log.has(DELETE_CUSTOMER):
        deleted_customers = replay.existence.deletions.filter(
            "outcome = 'deleted'"
        ).selectExpr("turn", "customer_id AS cust_id")
        yield deleted_customers.join(bank["customers"], "cust_id")


def _account_images(bank: Bank, replay: Replay) -> Iterator[DataFrame]:
    if replay.log.has(OPEN_ACCOUNT):
        yield _insert_images(replay.openings, "opened", "account_id")
    if replay.log.has(UPDATE_ACCOUNT, PAY_CARD):
        # Requests cannot set these columns to null, so null means that no earlier request has set the value.
        previous_values = {
            f"old_{name}": when(col(f"sets_{name}"), col(name)) for name in UPDATABLE
        }
        writes = (
            Timeline.of(account_writes(replay), ["account_id"], ["turn"])
            .running(previous=previous_values)
            .rows
        )
        enriched_writes = lookup_join(
            writes.select("turn", "account_id", *previous_values),
            bank["accounts"],
            "account_id",
            "inner",
        )
        yield enriched_writes.withColumns(
            {name: coalesce(f"old_{name}", name) for name in UPDATABLE}
        )


def _card_images(bank: Bank, replay: Replay) -> Iterator[DataFrame]:
    changes = replay.card_changes.filter("blocked IS NOT NULL")
    cards = replay.existence.cards
    if replay.log.has(ISSUE_CARD):
        yield _insert_images(replay.existence.issues, "issued", "card_id")
    if replay.log.has(UPDATE_CARD, PAY_CARD):
        # The first change's image keeps the status as stored. Later images use the schema's canonical spelling.
        changed_cards = cards.join(
            changes.groupBy(*CARD).agg(F.min("turn").alias("first_turn")), CARD
        )
        enriched_changes = lookup_join(
            changes.select("turn", *CARD, *(f"old_{name}" for name in CARD_VALUES)),
            changed_cards,
            CARD,
            "inner",
        )
        yield enriched_changes.withColumns(
            {
                name: expr(f"if(turn = first_turn, {name}, old_{name})")
                for name in CARD_VALUES
            }
        )
    if replay.log.has(DELETE_CUSTOMER):
        latest_values = max_by(
            struct(*(f"new_{name}" for name in CARD_VALUES)), "turn"
        ).alias("last")
        deleted_cards = cards.filter("until IS NOT NULL").join(
            changes.groupBy(*CARD).agg(latest_values), CARD, "left"
        )
        values_at_deletion = {
            name: expr(f"if(last IS NULL, {name}, last.new_{name})")
            for name in CARD_VALUES
        }
        yield deleted_cards.withColumns(values_at_deletion | {"turn": col("until")})


_IMAGE_BUILDERS: dict[str, Callable[[Bank, Replay], Iterator[DataFrame]]] = {
    "customers": _customer_images,
    "accounts": _account_images,
    "credit_cards": _card_images,
}


def keep_before_images(
    bank: Bank, change: ChangeSet, name: str, replay: Replay, run: int
) -> None:
    """Store before-images of a replay's writes to one table. ``bank`` must be the one it was evaluated against."""
    if replay.log.has(*REQUEST_TYPES_BY_TABLE[name]):
        images = union_tables(
            [
                empty_dataframe(bank.spark, f"is_new boolean, {TABLES[name].ddl}"),
                *_IMAGE_BUILDERS[name](bank, replay),
            ]
        )
        columns = [
            f"{run}L AS run",
            "turn",
            "is_new IS NOT NULL AS is_new",
            *TABLES[name].columns,
        ]
        change.record(before_images_table_name(name), images.selectExpr(*columns))


def current_and_historical_rows(bank: Bank, name: str, first_run: int) -> DataFrame:
    """Return a table's current rows and all row versions since the start of ``first_run``. Keys may repeat."""
    if not bank.stores(before_images_table_name(name)):
        return bank[name]
    historical_rows = bank[before_images_table_name(name)].filter(
        f"run >= {first_run} AND NOT is_new"
    )
    return bank[name].unionByName(historical_rows.select(*TABLES[name].columns))


def roll_back_decisions(
    bank: Bank, change: ChangeSet, name: str, decisions: DataFrame, first_run: int
) -> DataFrame:
    """Roll back ``decisions``, none earlier than ``first_run``, on one table and return the restored table.

    If a decision that wrote a row is included, all later decisions that wrote that row must be included too.
    """
    if not bank.stores(before_images_table_name(name)):
        return bank[name]
    table = TABLES[name]
    images = lookup_join(
        bank[before_images_table_name(name)].filter(col("run") >= first_run),
        decisions,
        DECISION_KEY,
        "left_semi",
    )
    earliest_image = min_by(
        struct("is_new", *table.columns), struct(*DECISION_KEY)
    ).alias("image")
    images = materialize_if_any(
        images.groupBy(*table.key).agg(earliest_image).select("image.*")
    )
    if images is None:
        return bank[name]
    restored_rows = images.filter("NOT is_new").drop("is_new")
    retire_keys(change, name, images.filter("is_new").select(*table.key))
    change.upsert(name, restored_rows, *table.key)
    return bank[name].join(images, table.key, "left_anti").unionByName(restored_rows)
