"""Running account and card balances for payments that post only if both balances cover them.

A payment links an account to a card, so all of a customer's rows are scanned in a single order.
A long history is split into segments that are scanned in parallel, each from estimated opening
balances. A scan also reports how much error each estimate tolerates before any decision changes. The
estimates are then corrected using the effects of earlier segments, and only segments whose error
exceeds that tolerance are rescanned. One pass is enough if no balance is exhausted, and a few if
balances are exhausted early. Many linked balances exhausted one after another take more, but each pass
finalizes at least one more segment per customer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    first,
    inline,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.operators.numbering import Order, ascending, within_segments
from ledgerloom.operators.timeline import Timeline
from ledgerloom.sources.scratch import materialize

SEGMENTS_PER_CORE = 4

SIDES = ("account", "card")
_SEGMENT = ["customer_id", "segment"]
_INPUTS = [
    "cents",
    *(f"{side}_{suffix}" for suffix in ("id", "opening", "reset") for side in SIDES),
]


def paired_balances(movements: Timeline) -> DataFrame:
    """Add ``account_before`` and ``card_before``, the balances before each row is applied.

    The timeline's key is ``customer_id``, and all amounts are in cents. A row has ``account_id`` or
    ``card_id`` or both, each with its ``<side>_opening``. It either pays ``cents`` from the account to
    the card, or sets one balance to ``<side>_reset``.
    """
    df = movements.short.withColumn("segment", lit(0))
    if movements.long is not None:
        opening_df = _segment_opening_balances(
            movements.long.select(*_SEGMENT, "position", *_INPUTS)
        )
        df = df.unionByName(
            _with_opening_balances(movements.long, opening_df).drop("position")
        )
    return _scan_balances(df, movements.order).drop(
        "segment", "account_opening", "card_opening"
    )


def is_covered() -> Column:
    """Return a predicate that is true for payments covered by both balances."""
    return expr("coalesce(cents <= account_before AND cents <= card_before, false)")


def balance_after(side: str) -> Column:
    paid_cents = when(is_covered(), col("cents")).otherwise(0)
    return coalesce(f"{side}_reset", col(f"{side}_before") - paid_cents)


def _to_int_list(array: pa.Array) -> list[int | None]:
    """Convert to a list like ``to_pylist``, without creating an Arrow scalar for each value."""
    values = array.fill_null(0).to_numpy().astype(object)
    values[array.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def _scan_balance_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = None
    account_balances = {}
    card_balances = {}
    for batch in batches:
        account_before_values, card_before_values = [], []
        group_keys = zip(*(_to_int_list(batch[name]) for name in _SEGMENT))
        rows = zip(group_keys, *(_to_int_list(batch[name]) for name in _INPUTS))
        for (
            group_key,
            cents,
            account_id,
            card_id,
            account_opening,
            card_opening,
            account_reset,
            card_reset,
        ) in rows:
            if group_key != current_key:
                current_key = group_key
                account_balances = {}
                card_balances = {}
            account_before = account_balances.get(account_id, account_opening)
            card_before = card_balances.get(card_id, card_opening)
            account_before_values.append(account_before)
            card_before_values.append(card_before)
            if account_reset is not None:
                account_balances[account_id] = account_reset
            elif card_reset is not None:
                card_balances[card_id] = card_reset
            elif cents <= account_before and cents <= card_before:
                account_balances[account_id], card_balances[card_id] = (
                    account_before - cents,
                    card_before - cents,
                )
        batch = batch.append_column(
            "account_before", pa.array(account_before_values, pa.int64())
        )
        yield batch.append_column(
            "card_before", pa.array(card_before_values, pa.int64())
        )


def _scan_balances(df: DataFrame, order_by: Order) -> DataFrame:
    """Compute running balances over sorted batches rather than per group, since most customers have few rows."""
    schema = (
        StructType(list(df.schema))
        .add("account_before", "long")
        .add("card_before", "long")
    )
    sorted_df = df.repartition(*_SEGMENT).sortWithinPartitions(
        *_SEGMENT, *ascending(order_by)
    )
    return sorted_df.mapInArrow(_scan_balance_batches, schema)


def _with_opening_balances(df: DataFrame, opening_df: DataFrame) -> DataFrame:
    for side in SIDES:
        side_df = opening_df.filter(col("side") == side)
        side_df = side_df.select(
            *_SEGMENT,
            col("id").alias(f"{side}_id"),
            col("start").alias(f"{side}_opening"),
        )
        df = df.drop(f"{side}_opening").join(side_df, [*_SEGMENT, f"{side}_id"], "left")
    return df


def _compute_segment_effects(df: DataFrame) -> DataFrame:
    """Scan the segments and return the assumed opening and closing balance per segment and account or card.

    Decisions stay the same if the opening balance is lower by up to ``spare``, or higher by less than ``lack``.
    """
    side_structs = (
        struct(
            lit(side).alias("side"),
            col(f"{side}_id").alias("id"),
            col(f"{side}_opening").alias("assumed"),
            col(f"{side}_reset").isNotNull().alias("is_reset"),
            expr(f"if(cents > 0, {side}_before - cents, NULL)").alias("margin"),
            balance_after(side).alias("after"),
        )
        for side in SIDES
    )
    return (
        _scan_balances(df, ["position"])
        .select(
            *_SEGMENT,
            "position",
            is_covered().alias("is_covered"),
            inline(F.array(*side_structs)),
        )
        .filter("id IS NOT NULL")
        .groupBy(*_SEGMENT, "side", "id", "assumed")
        .agg(
            max_by("after", "position").alias("end"),
            bool_or("is_reset").alias("is_reset"),
            expr("min(margin) FILTER (WHERE is_covered)").alias("spare"),
            expr("min(-margin) FILTER (WHERE margin < 0)").alias("lack"),
        )
    )


def _propagate_segment_effects(effects_df: DataFrame) -> DataFrame:
    """Add ``start``, the opening balance implied by the effects computed so far for earlier segments."""
    balance_window = Window.partitionBy("customer_id", "side", "id").orderBy("segment")
    preceding_window = balance_window.rowsBetween(Window.unboundedPreceding, -1)
    base_after_reset = last(
        when(col("is_reset"), col("end") - col("moved")), ignorenulls=True
    )
    base_balance = coalesce(
        base_after_reset.over(preceding_window), first("assumed").over(balance_window)
    )
    return (
        effects_df.withColumn("net", expr("if(is_reset, 0, end - assumed)"))
        .withColumn("moved", F.sum("net").over(balance_window))
        .select(
            *effects_df.columns,
            (base_balance + col("moved") - col("net")).alias("start"),
        )
    )


def _segment_opening_balances(df: DataFrame) -> DataFrame:
    """Compute each segment's exact opening balances by iterating until convergence."""
    # Estimates far beyond the first incorrect one rarely hold, so defer those segments to a later pass.
    max_lookahead = SEGMENTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    segment_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("segment")
    )
    effects_df = _compute_segment_effects(df)
    while True:
        opening_df = materialize(_propagate_segment_effects(effects_df))
        stale_df = (
            opening_df.filter("assumed - start > spare OR start - assumed >= lack")
            .select(*_SEGMENT)
            .distinct()
        )
        rescan_keys_df = materialize(
            stale_df.withColumn("place", segment_rank).filter(
                col("place") <= max_lookahead
            )
        )
        first_segment, last_segment = rescan_keys_df.agg(
            F.min("segment"), F.max("segment")
        ).first()
        if first_segment is None:
            return opening_df
        rescan_df = df.filter(within_segments(df, first_segment, last_segment)).join(
            rescan_keys_df, _SEGMENT, "left_semi"
        )
        corrected_df = _compute_segment_effects(
            _with_opening_balances(
                rescan_df, opening_df.join(rescan_keys_df, _SEGMENT, "left_semi")
            )
        )
        effects_df = (
            opening_df.drop("start")
            .join(rescan_keys_df, _SEGMENT, "left_anti")
            .unionByName(corrected_df)
        )
