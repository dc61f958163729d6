"""Evaluate requests on arrival, with the same result as evaluating them in event-time order.

Requests are never buffered or rejected for being late. Each micro-batch is one *run*. It rolls back the decisions
that its requests may invalidate (``journal``, ``undo``), replays those requests together with its own, and
corrects any log and audit rows that changed (``amendments``). Neither feed timestamps nor the system clock
determine whether a request is evaluated.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, timestamp_micros, unix_micros

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.jobs.guards import LOGINS, online_customers
from ledgerloom.jobs.requests import DELETE_CUSTOMER, outcome_log_name
from ledgerloom.operators.joins import is_bulk
from ledgerloom.plans.replay import (
    RequestLog,
    interleave_requests,
    evaluate_request_log,
    record_replay,
    get_pending_requests,
)
from ledgerloom.plans.undo import (
    REQUEST_TYPES_BY_TABLE,
    keep_before_images,
    roll_back_decisions,
)
from ledgerloom.policy import BUSINESS_DATE
from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.amendments import AmendmentBuffer, get_audits_before_replay
from ledgerloom.streaming.journal import (
    ReplayScope,
    closed_subjects,
    find_replay_scope,
    write_journal,
)

# Metadata key for the last run's ``number``, its ``as_of`` date and the warehouse ``version`` it committed.
_LAST_RUN = "last_request_run"

_EPOCH = datetime.fromtimestamp(0, UTC)


def _roll_back_decisions(
    bank: Bank, change: ChangeSet, scope: ReplayScope | None, requests: DataFrame
) -> Bank:
    """Stage a rollback of any decisions in ``scope`` to ``change``, and return a view of the bank without them.

    Evaluation reads each table many times, so for a bulk batch of ``requests`` its edits are merged once up front.
    """

    def restore_table(name: str) -> DataFrame:
        df = (
            roll_back_decisions(bank, change, name, scope.rows, scope.first_run)
            if scope
            else bank[name]
        )
        has_edits = scope or bank.warehouse.has_edits(name)
        return materialize(df) if has_edits and is_bulk(requests, df) else df

    table_names = list(filter(bank.stores, REQUEST_TYPES_BY_TABLE))
    tables = dict(
        zip(
            table_names,
            side_by_side(
                bank.spark, [partial(restore_table, name) for name in table_names]
            ),
        )
    )
    return bank.viewing(
        tables | (get_audits_before_replay(bank, scope) if scope else {})
    )


def process_request_batch(
    bank: Bank,
    change: ChangeSet,
    batch: DataFrame,
    request_types: Collection[str],
    as_of: date | None = None,
    ssn_key: str | None = None,
    first_id: int = 1,
) -> None:
    """Evaluate the new requests of the given ``request_types`` in ``batch`` and write the results to ``change``.

    The batch has the columns of one or both feeds, plus ``request_type`` and ``arrived_at``. Audit rows are
    stamped with its latest arrival time. Generated ids are at least ``first_id``, and a re-evaluated request
    keeps its assigned id. Deletions are evaluated against ``as_of``, which defaults to the previous run's
    date. Reprocessing a batch is a no-op.
    """
    requests = get_pending_requests(
        bank, batch, request_types, ssn_key, F.min("arrived_at").alias("arrived_at")
    )
    time_bounds = unix_micros(F.min("requested_at")), unix_micros(F.max("arrived_at"))
    batch_types, min_requested_micros, max_arrival_micros = requests.agg(
        collect_set("request_type"), *time_bounds
    ).first()
    # A type with no requests is evaluated only once, to create its output tables.
    request_types = {
        *batch_types,
        *(
            request_type
            for request_type in request_types
            if not bank.stores(outcome_log_name(request_type))
        ),
    }
    if not request_types:
        return
    last_run = bank.warehouse.notes.get(
        _LAST_RUN, {"number": 0, "as_of": BUSINESS_DATE.isoformat()}
    )
    run = last_run["number"] + 1
    as_of = as_of or date.fromisoformat(last_run["as_of"])
    base_state, scope, batch_time = (
        bank,
        None,
        _EPOCH + timedelta(microseconds=max_arrival_micros or 0),
    )

    if last_run["number"]:
        closed = closed_subjects(
            bank, change, bank.at_version(last_run["version"]), last_run["number"]
        )
        scope = find_replay_scope(
            bank,
            change,
            requests,
            timestamp_micros(lit(min_requested_micros).cast("bigint")),
            closed,
        )
        base_state = _roll_back_decisions(bank, change, scope, requests)
    if scope:
        requests, request_types = (
            interleave_requests(requests, scope.rows, scope.latest),
            request_types | scope.kinds,
        )
    if DELETE_CUSTOMER in request_types:
        base_state = base_state.viewing({LOGINS: online_customers(bank)})

    replay = evaluate_request_log(
        base_state, RequestLog(requests, request_types, first_id), as_of
    )
    amendments = AmendmentBuffer(
        bank, change, scope, run, timestamp_literal(batch_time)
    )
    record_replay(base_state, amendments, replay, batch_time)
    before_image_writes = (
        partial(keep_before_images, base_state, change, name, replay, run)
        for name in REQUEST_TYPES_BY_TABLE
    )
    journal_write = partial(
        write_journal,
        change,
        replay,
        amendments.outcomes(),
        run,
        timestamp_literal(batch_time),
    )
    side_by_side(
        bank.spark, [*amendments.writes(), *before_image_writes, journal_write]
    )
    change.note(
        **{
            _LAST_RUN: {
                "number": run,
                "as_of": as_of.isoformat(),
                "version": bank.warehouse.version + 1,
            }
        }
    )
