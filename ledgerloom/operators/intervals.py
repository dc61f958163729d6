"""Sessionization and lookback counts, computed without pairwise joins between events.

Input rows must have a numeric ``time`` and a key. Neither may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from ledgerloom.operators.joins import lookup_join, union_tables
from ledgerloom.operators.timeline import Timeline
from ledgerloom.sources.scratch import materialize


def extend_sessions(
    events: DataFrame,
    key: str,
    gap: int,
    distinct_col: str,
    previous_state: tuple[DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each key's sessions, split on gaps longer than ``gap``, and the first occurrences of their new values.

    A session has ``start``, ``end``, ``events`` and ``distinct_values``, the distinct count of ``distinct_col``.
    There is one first occurrence per session and distinct value. Together, sessions and first occurrences
    summarize all processed events: pass them as ``previous_state`` to continue incrementally.

    Events in the same time bucket of width ``gap`` always share a session, so they are pre-aggregated. The
    per-key sort then grows with the time range covered rather than the number of events.
    """

    def time_bucket(time_col: str) -> Column:
        return expr(f"{time_col} - pmod({time_col}, {gap})").alias("slot")

    def merge_intervals(intervals: GroupedData) -> DataFrame:
        return intervals.agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("events").alias("events"),
        )

    points = [events.selectExpr(key, "time", distinct_col, "1L AS events")]
    previous_sessions = []
    if previous_state:
        previous_sessions = [previous_state[0]]
        points = [*points, previous_state[1].withColumn("events", lit(0))]
    points = union_tables(points)
    intervals = union_tables(
        [
            points.selectExpr(key, "time AS start", "time AS end", "events"),
            *previous_sessions,
        ]
    )
    window = Window.partitionBy(key).orderBy("slot")
    previous_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    buckets = merge_intervals(intervals.groupBy(key, time_bucket("start"))).withColumn(
        "pause", col("start") - previous_end
    )
    buckets = materialize(
        buckets.withColumn("run", count_if(col("pause") > gap).over(window))
    )

    sessionized = lookup_join(
        points.select("*", time_bucket("time")),
        buckets.select(key, "slot", "run"),
        [key, "slot"],
        "inner",
    )
    session_values = sessionized.dropna(subset=distinct_col).groupBy(
        key, "run", distinct_col
    )
    session_values = materialize(
        session_values.agg(
            F.min("time").alias("time"), (F.min("events") > 0).alias("is_new")
        )
    )
    distinct_counts = session_values.groupBy(key, "run").agg(
        count("*").alias("distinct_values")
    )
    sessions = (
        merge_intervals(buckets.groupBy(key, "run"))
        .join(distinct_counts, [key, "run"], "left")
        .fillna({"distinct_values": 0})
    )
    return sessions.drop("run"), session_values.filter("is_new").select(
        key, "time", distinct_col
    )


def count_preceding(
    probes: DataFrame, events: DataFrame, key: str, probe_id_col: str, lookback: int
) -> DataFrame:
    """Return the probe rows that have events with the same key in the inclusive range ``[time - lookback, time]``.

    Adds ``events``, the event count, and ``latest``, the time of the last event. The count is the difference
    between the cumulative event counts just after and just before the range.
    """
    boundaries_expr = f"stack(2, time - {lookback}, -1, time, 1) AS (time, side)"
    counts_by_time = events.groupBy(key, "time").agg(
        lit(0).alias("side"), count("*").alias("weight")
    )
    sweep_points = materialize(
        union_tables(
            [
                probes.selectExpr(key, probe_id_col, boundaries_expr, "0L AS weight"),
                counts_by_time,
            ]
        )
    )
    is_event = col("side") == 0
    running_counts = Timeline.of(
        sweep_points, [key], ["time", "side", probe_id_col]
    ).running(
        sums={"seen": col("weight")}, previous={"latest": when(is_event, col("time"))}
    )
    counts = (
        running_counts.rows.filter(~is_event)
        .groupBy(probe_id_col)
        .agg(
            F.sum(col("side") * col("seen")).alias("events"),
            F.max("latest").alias("latest"),
        )
    )
    return probes.join(counts.filter("events > 0"), probe_id_col)
