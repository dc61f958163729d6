"""Reconcile log and audit tables when a run replays requests that were already evaluated.

A row that the replay reproduces is left unchanged, with its original ID and timestamp. A row that it does
not reproduce is retracted from its table. For audit tables, ``audit_corrections`` records the retracted
row and the time of the correction, so every removed audit row stays traceable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, to_json

from ledgerloom.jobs.requests import (
    ADD_CUSTOMER,
    ARGUMENTS,
    OPEN_ACCOUNT,
    PAY_CARD,
    REVIEW_LOAN,
    UPDATE_CARD,
    outcome_log_name,
)
from ledgerloom.operators.joins import union_tables
from ledgerloom.operators.maintenance import retire_keys, with_audit_ids
from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize_if_any
from ledgerloom.streaming.journal import REQUEST_KEY, ReplayScope

CORRECTIONS = "audit_corrections"

# Maps each log or audit table to the request types it records.
_REQUEST_TYPES_BY_TABLE = {
    **{outcome_log_name(request_type): (request_type,) for request_type in ARGUMENTS},
    "rejected_requests": tuple(ARGUMENTS),
    "new_customer_audit": (ADD_CUSTOMER,),
    "minimum_balance_audit": (OPEN_ACCOUNT,),
    "blocked_card_audit": (UPDATE_CARD, PAY_CARD),
    "card_payment_audit": (PAY_CARD,),
    "loan_score_audit": (REVIEW_LOAN,),
}

# These columns reflect when a row was written rather than the outcome, so the diff ignores them.
_SEQUENCE_COLUMNS = {
    "card_payment_audit": "transaction_id",
    "loan_score_audit": "score_id",
}
_GENERATED_COLUMNS = {
    "created_at",
    "posted_at",
    "reviewed_at",
    *_SEQUENCE_COLUMNS.values(),
}


def _get_replay_keys(name: str, replay_scope: ReplayScope) -> DataFrame:
    """Return the replayed requests that a table may have rows for, projected to that table's request key."""
    request_types = _REQUEST_TYPES_BY_TABLE[name]
    return replay_scope.rows.filter(col("request_type").isin(*request_types)).select(
        REQUEST_KEY if request_types[1:] else "request_id"
    )


def get_audits_before_replay(
    bank: Bank, replay_scope: ReplayScope
) -> dict[str, DataFrame]:
    """Return the audit tables without the rows of replayed requests, since an audit row blocks a deletion."""
    keys_by_table = {
        name: _get_replay_keys(name, replay_scope)
        for name in _REQUEST_TYPES_BY_TABLE
        if name in TABLES
    }
    return {
        name: bank[name].join(keys_df, keys_df.columns, "left_anti")
        for name, keys_df in keys_by_table.items()
    }


class AmendmentBuffer:
    """A proxy for ``change`` that buffers writes to log and audit tables while a run is recorded."""

    def __init__(
        self,
        bank: Bank,
        change: ChangeSet,
        replay_scope: ReplayScope | None,
        run: int,
        judged_at: Column,
    ):
        self._bank = bank
        self._change = change
        self._overtaken = replay_scope
        self._stamps = {"run": lit(run).cast("bigint"), "corrected_at": judged_at}
        self._held: dict[str, list[DataFrame]] = defaultdict(list)
        self.upsert = change.upsert
        self.delete = change.delete

    def append(self, name: str, df: DataFrame) -> None:
        if name in _REQUEST_TYPES_BY_TABLE:
            self._held[name].append(df)
        else:
            self._change.append(name, df)

    def record(self, name: str, df: DataFrame) -> DataFrame:
        self.append(name, df)
        return df

    def outcomes(self) -> DataFrame:
        """Return ``request_type``, ``request_id`` and ``outcome`` for every request in the run."""
        return union_tables(
            df.selectExpr(f"'{request_type}' AS request_type", "request_id", "outcome")
            for request_type in ARGUMENTS
            for df in self._held.get(outcome_log_name(request_type), ())
        )

    def writes(self) -> list[Callable[[], None]]:
        """Return one callable per buffered log or audit table that flushes its changes to ``change``."""
        return [
            partial(self._amend, name, union_tables(dfs))
            for name, dfs in self._held.items()
        ]

    def _amend(self, name: str, df: DataFrame) -> None:
        existing_df = self._bank.get(name)
        df = df if existing_df is None else df.to(existing_df.schema.toNullable())
        if not self._overtaken or self._overtaken.kinds.isdisjoint(
            _REQUEST_TYPES_BY_TABLE[name]
        ):
            self._change.record(name, df)
            return
        keys_df = _get_replay_keys(name, self._overtaken)
        new_df = df.join(keys_df, keys_df.columns, "left_anti").select(*df.columns)
        diff_df = materialize_if_any(self._differences(existing_df, df, keys_df))
        retracted_df, replacement_df = (
            (
                df.limit(0)
                if diff_df is None
                else diff_df.filter(isnotnull(side)).select(f"{side}.*")
            )
            for side in ("earlier", "again")
        )
        if sequence_column := _SEQUENCE_COLUMNS.get(name):
            # Sequence IDs are never reused, so replacement rows get fresh IDs like any new row.
            new_df = with_audit_ids(
                self._bank, name, new_df.union(replacement_df), [sequence_column]
            )
        self._change.record(name, new_df)
        if diff_df is None:
            return
        if sequence_column:
            retire_keys(self._change, name, retracted_df.select(sequence_column))
        else:
            self._change.delete(name, retracted_df.select(keys_df.columns))
            self._change.append(name, replacement_df)
        if name in TABLES:
            self._change.append(CORRECTIONS, self._corrections(name, retracted_df))

    def _differences(
        self, existing_df: DataFrame, df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Diff the rows for ``keys_df``, returning structs ``earlier`` (existing only) or ``again`` (replay only)."""

        def select_replayed(source_df: DataFrame, side: str) -> DataFrame:
            recent_df = source_df.filter(
                col("request_id") >= self._overtaken.first_request
            )
            return recent_df.join(keys_df, keys_df.columns, "left_semi").select(
                struct(*df.columns).alias(side)
            )

        join_condition = expr(
            " AND ".join(
                f"earlier.{name} <=> again.{name}"
                for name in df.columns
                if name not in _GENERATED_COLUMNS
            )
        )
        joined_df = select_replayed(existing_df, "earlier").join(
            select_replayed(df, "again"), join_condition, "full"
        )
        return joined_df.filter("earlier IS NULL OR again IS NULL")

    def _corrections(self, name: str, retracted_df: DataFrame) -> DataFrame:
        request_type = (
            col("request_type")
            if "request_type" in retracted_df.columns
            else lit(_REQUEST_TYPES_BY_TABLE[name][0])
        )
        details = {
            "audit_table": lit(name),
            "request_type": request_type,
            "overturned_row": to_json(struct("*")),
        }
        return retracted_df.withColumns(details | self._stamps).select(
            *TABLES[CORRECTIONS].columns
        )
