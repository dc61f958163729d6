"""Enforce unique constraints on several columns at once, giving priority to earlier rows.

A row is accepted unless an earlier *accepted* row holds one of its values. This differs from deduplicating
on each column: a row rejected for a duplicate phone must leave its email available to a later row.

Only values claimed by multiple rows need ordering. Those rows are split into segments, which are
resolved in parallel wherever they do not depend on earlier segments. All rows that conflict with an
accepted row are then rejected together, and unresolved rows carry over to the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    lit,
)

from ledgerloom.functions.text import match_key
from ledgerloom.operators.joins import lookup_join, prefilter_by_batch_keys
from ledgerloom.operators.numbering import add_segments
from ledgerloom.schema import Field
from ledgerloom.session import max_group_rows
from ledgerloom.sources.scratch import materialize, read_materialized


def unique_values(fields: Sequence[Field]) -> Column:
    """Explode non-null fields into a ``value`` column, normalized for comparison and prefixed with the field name."""
    prefixed_values = (
        concat(lit(f"{field.name}:"), match_key(col(field.name).cast("string")))
        for field in fields
    )
    return explode(array_compact(array(*prefixed_values))).alias("value")


def find_rejected_turns(claims: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Return the ``turn`` of each row rejected for a uniqueness conflict.

    ``claims`` has one row per ``turn`` and claimed ``value``; a turn is any sortable row identifier.
    ``held`` lists each ``value`` that is already in use. If turns are numeric, both inputs may
    include ``until``, the turn at which the value is released.
    """
    claims = _ensure_until_column(claims, claims)
    rejected_dfs = []
    if held is not None:
        held = _ensure_until_column(
            prefilter_by_batch_keys(claims, held, "value"), claims
        )
        rejected_dfs.append(materialize(_find_blocked_turns(claims, held)))
        claims = claims.join(rejected_dfs[0], "turn", "left_anti")
    while True:
        duplicate_values = (
            claims.groupBy("value").count().filter("count > 1").drop("count")
        )
        claims = materialize(
            lookup_join(claims, duplicate_values, "value", "left_semi")
        )
        if claims.count() <= max_group_rows(claims.sparkSession):
            decisions = _resolve_claims(
                claims.withColumns({"segment": lit(0), "wanted_earlier": lit(False)})
            )
            return read_materialized(
                [
                    *rejected_dfs,
                    materialize(decisions.filter("NOT granted").select("turn")),
                ]
            )
        decisions = materialize(_resolve_claims(_segment_claims(claims)))
        accepted = claims.join(decisions.filter("granted"), "turn", "left_semi")
        unresolved = claims.join(
            decisions.filter("granted IS NULL"), "turn", "left_semi"
        )
        rejected_dfs.append(
            materialize(
                decisions.filter("NOT granted")
                .select("turn")
                .union(_find_blocked_turns(unresolved, accepted))
            )
        )
        claims = unresolved.join(rejected_dfs[-1], "turn", "left_anti")


def _ensure_until_column(df: DataFrame, claims: DataFrame) -> DataFrame:
    no_expiry = lit(None).cast(claims.schema["turn"].dataType)
    return df if "until" in df.columns else df.withColumn("until", no_expiry)


def _find_blocked_turns(claims: DataFrame, held: DataFrame) -> DataFrame:
    """Return the turns that claim a value while it is still held."""
    expiries = held.groupBy("value").agg(
        F.max("until").alias("freed"), bool_or(isnull("until")).alias("for_good")
    )
    return (
        lookup_join(claims, expiries, "value", "inner")
        .filter("for_good OR turn < freed")
        .select("turn")
        .distinct()
    )


def _segment_claims(claims: DataFrame) -> DataFrame:
    """Split turns into segments and flag claims whose value also appears in an earlier segment."""
    segments = add_segments(claims.select("turn").distinct(), ["turn"]).drop("position")
    segmented = claims.join(segments, "turn")
    first_segments = segmented.groupBy("value").agg(
        F.min("segment").alias("first_segment")
    )
    return lookup_join(segmented, first_segments, "value").withColumn(
        "wanted_earlier", col("first_segment") < col("segment")
    )


def _resolve_claims(claims: DataFrame) -> DataFrame:
    """Resolve each segment's claims in turn order. ``granted`` is null where it depends on an earlier segment.

    The first segment is always fully resolved, as is any turn that is the first to claim all of its values.
    """
    turns = claims.groupBy("segment", "turn", "until").agg(
        collect_list("value").alias("values"),
        bool_or("wanted_earlier").alias("wanted_earlier"),
    )
    schema = turns.select("turn", lit(None).cast("boolean").alias("granted")).schema
    return (
        turns.repartition("segment")
        .sortWithinPartitions("segment", "turn")
        .mapInArrow(_resolve_claim_batches, schema)
    )


def _resolve_claim_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_segment, held_until, unresolved_values = None, {}, set()
    for batch in batches:
        decisions = []
        columns = (
            batch[name].to_pylist()
            for name in ("segment", "turn", "until", "values", "wanted_earlier")
        )
        for segment, turn, until, values, claimed_earlier in zip(*columns):
            if segment != current_segment:
                current_segment, held_until, unresolved_values = segment, {}, set()
            if any(
                value in held_until
                and (held_until[value] is None or turn < held_until[value])
                for value in values
            ):
                decisions.append(False)
            elif claimed_earlier or not unresolved_values.isdisjoint(values):
                decisions.append(None)
                unresolved_values.update(values)
            else:
                decisions.append(True)
                held_until.update(dict.fromkeys(values, until))
        yield pa.record_batch(
            {"turn": batch["turn"], "granted": pa.array(decisions, pa.bool_())}
        )
