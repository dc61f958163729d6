"""Compute a running balance, skipping any change that would leave it below a floor.

A cumulative sum is not enough, because skipping one change affects which later changes are skipped. Changes
are scanned in order: short histories in one task, long ones as parallel segments. This requires computing
each segment's opening balance without a full sequential scan.

That balance is the unconstrained cumulative sum plus the total of skipped withdrawals. The skipped total
always covers the largest shortfall so far, so a withdrawal can only be skipped where the cumulative sum
reaches a new minimum below the floor. These running minima are found in parallel with window aggregates, and
only they are scanned sequentially. A growing balance has none, and a random walk of n changes has about
sqrt(n). A persistently underfunded balance has O(n), so minima are processed in batches of bounded size
(``leg``), and each batch's result is materialized before the next starts.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.money import coalesce_zero
from ledgerloom.operators.timeline import Timeline
from ledgerloom.session import max_group_rows
from ledgerloom.sources.scratch import materialize, read_materialized

# Each running minimum is just two numbers, so a task can hold this many times more minima than full rows.
LOWS_PER_ROW = 32


def floored_balances(changes: Timeline, floor: int) -> DataFrame:
    """Add ``before``, the balance before each change, and ``place``, the 1-based row number within its key.

    Input rows must have ``change`` and their key's ``opening`` balance, both in cents and not null. A change is
    applied if ``before + change >= floor``.
    """
    segment = [*changes.key, "segment"]
    sort_keys = [(name, "ascending") for name in changes.order]

    def apply_change(balance: int, change: int) -> int:
        return balance + change if balance + change >= floor else balance

    def scan_segment(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(sort_keys)
        balances = accumulate(
            rows["change"].to_numpy()[:-1].tolist(),
            apply_change,
            initial=rows["opening"][0].as_py(),
        )
        row_numbers = np.arange(1, len(rows) + 1) + rows["passed"][0].as_py()
        return rows.append_column(
            "before", pa.array(balances, pa.int64())
        ).append_column("place", pa.array(row_numbers))

    rows = changes.short.withColumns({"segment": lit(0), "passed": lit(0)})
    if changes.long is not None:
        opening_balances = _segment_opening_balances(
            changes.long, list(changes.key), floor
        )
        rows = rows.unionByName(
            changes.long.drop("opening", "position").join(opening_balances, segment)
        )
    schema = (
        StructType(list(rows.schema))
        .add("before", "long")
        .add("place", "long")
        .toNullable()
    )
    return (
        rows.groupBy(*segment)
        .applyInArrow(scan_segment, schema)
        .drop("segment", "opening", "passed")
    )


def _segment_opening_balances(rows: DataFrame, key: list[str], floor: int) -> DataFrame:
    """Return each segment's opening balance and its row offset within the key (``passed``)."""
    segment = [*key, "segment"]
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_size = LOWS_PER_ROW * max_group_rows(rows.sparkSession)
    summaries = materialize(
        _summarize_segments(_void_leading_skipped_changes(rows, key, floor), segment)
    )
    # ``level`` is the unconstrained balance minus the floor at the start of a segment.
    running_stats = (
        summaries.drop("lows")
        .withColumn(
            "level",
            col("opening") - floor + coalesce_zero(F.sum("net").over(preceding_window)),
        )
        .withColumn(
            "deepest",
            least(F.min(col("level") + col("lowest")).over(preceding_window), lit(0)),
        )
        .withColumn("in_doubt", expr("if(level + lowest < deepest, low_count, 0)"))
        .withColumn(
            "leg",
            F.floor(
                coalesce_zero(F.sum("in_doubt").over(preceding_window)) / batch_size
            ),
        )
    )
    candidates = running_stats.filter("in_doubt > 0").select(*segment, "leg", "level")
    skipped_totals = _cumulative_skipped_withdrawals(
        candidates.join(summaries.select(*segment, "lows"), segment), key
    )
    opening_balance = (
        col("level") + floor + coalesce_zero(F.max("kept").over(preceding_window))
    )
    row_offset = coalesce_zero(F.sum("row_count").over(preceding_window))
    return materialize(
        running_stats.join(skipped_totals, segment, "left").select(
            *segment, opening_balance.alias("opening"), row_offset.alias("passed")
        )
    )


def _void_leading_skipped_changes(
    rows: DataFrame, key: list[str], floor: int
) -> DataFrame:
    """Zero out changes before the first applied one. A balance that opens below the floor can skip deposits too."""
    first_applied = (
        rows.filter(col("opening") + col("change") >= floor)
        .groupBy(*key)
        .agg(F.min("position").alias("first"))
    )
    return rows.join(materialize(first_applied), key, "left").withColumn(
        "change", expr("if(position >= first, change, 0)")
    )


def _summarize_segments(rows: DataFrame, segment: list[str]) -> DataFrame:
    """Return each segment's net change and, in order, the withdrawals that set a new minimum of its running sum."""
    window = Window.partitionBy(*segment).orderBy("position")
    running_sum = F.sum("change").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    previous_min = F.min("dip").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("dip", when(col("change") < 0, running_sum))
        .withColumn("is_low", col("dip") < coalesce(previous_min, col("dip") + 1))
        .groupBy(*segment, "opening")
        .agg(
            count("*").alias("row_count"),
            F.sum("change").alias("net"),
            F.min("dip").alias("lowest"),
            count_if("is_low").alias("low_count"),
            sort_array(
                collect_list(expr("if(is_low, struct(dip, change), NULL)")), asc=False
            ).alias("lows"),
        )
    )


def _cumulative_skipped_withdrawals(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Compute ``kept``, the cumulative total of skipped withdrawals at the end of each candidate segment."""
    # Sort by batch before materializing, so each pass reads only the files that hold its own segments.
    candidates = materialize(candidates.orderBy("leg", *key, "segment"))
    schema = candidates.select(*key, "segment", col("level").alias("kept")).schema
    previous_totals = candidates.select(*key, col("level").alias("kept")).limit(0)
    batch_results = []
    for batch_index in range((candidates.agg(F.max("leg")).first()[0] or 0) + 1):
        batch = candidates.filter(col("leg") == batch_index).join(
            previous_totals, key, "left"
        )
        batch_results.append(
            materialize(batch.groupBy(*key).applyInArrow(_scan_running_minima, schema))
        )
        previous_totals = (
            batch_results[-1].groupBy(*key).agg(F.max("kept").alias("kept"))
        )
    return read_materialized(batch_results)


def _scan_running_minima(leg: pa.Table) -> pa.Table:
    leg = leg.sort_by("segment")
    skipped_total = leg["kept"][0].as_py() or 0
    totals = []
    for headroom, minima in zip(leg["level"].to_pylist(), leg["lows"]):
        running_sums, changes = (
            column.to_numpy().tolist() for column in minima.values.flatten()
        )
        for running_sum, change in zip(running_sums, changes):
            if headroom + running_sum + skipped_total < 0:
                skipped_total -= change
        totals.append(skipped_total)
    return leg.drop_columns(["leg", "level", "lows", "kept"]).append_column(
        "kept", pa.array(totals, pa.int64())
    )
