"""Measure how many rows each filter removes under every possible filter order.

The corpus is read once and aggregated into *cells*: document counts per group (``part``) and bitmask of
failed filters. A recursive CTE then extends each prefix of a filter order with every unused filter. It tracks
a bitmask of the filters already applied and combines it with the cells to compute the metrics for each step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from ledgerloom.llm.expressions import let
from ledgerloom.llm.tables import WORD_PATTERN, doc_sort_key, settings, stage_table
from ledgerloom.operators.joins import lookup_join

# The output has one row per step of each permutation, so it grows factorially with the number of filters.
MAX_FILTERS = 8

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOL_PATTERN = "[#$%&*|]"

# Maps each letter used in a filter order to its flag column from ``evaluate_standard_filters``.
STANDARD_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_copy",
}

_REMOVED_AT_STEP = "cell.mask & bit <> 0 AND cell.mask & applied = 0"

# Predicates selecting the cells each metric counts. ``bit`` is the current filter; ``applied`` masks the earlier ones.
_METRIC_CONDITIONS = {
    "kept": "cell.mask & (applied | bit) = 0",
    "removed": _REMOVED_AT_STEP,
    "redundant": "cell.mask & bit <> 0 AND cell.mask & applied <> 0",
    "unique_fails": "cell.mask = bit",
}

_PREFIXES_SQL = """
WITH RECURSIVE prefixes (part, prefix, applied, {names}) AS (
    SELECT part, '', 0, {zeros} FROM {{parts}}
    UNION ALL
    SELECT part, prefix || letter, applied | bit, {figures}
    FROM prefixes JOIN {{parts}} USING (part)
    LATERAL VIEW explode(map({bits})) AS letter, bit
    WHERE applied & bit = 0)
SELECT * EXCEPT (applied) FROM prefixes WHERE applied <> 0
"""


def evaluate_standard_filters(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the ``STANDARD_FILTERS`` flags for each row, evaluated on the full text.

    A null text is treated as empty, so it is flagged only as short and possibly as a duplicate. ``is_copy`` is
    true if a row with a smaller id has the same text SHA-256, so fully identical rows do not flag each other.
    Null ids sort last. Empty input gives an empty result.
    """
    text = coalesce("text", lit(""))

    def build_word_flags(words: Column) -> Column:
        word_count, distinct_count = (
            size(array).cast("bigint") for array in (words, array_distinct(words))
        )
        is_repetitive = 100 * distinct_count < MIN_DISTINCT_PERCENT * word_count
        return struct(
            (word_count < MIN_WORDS).alias("is_short"),
            is_repetitive.alias("is_repetitive"),
        )

    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("bigint")
    flagged_df = stage_table(
        documents.select(
            "doc_id",
            "source",
            doc_sort_key(),
            unhex(sha2(text, 256)).alias("digest"),
            let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_word_flags).alias(
                "by_words"
            ),
            (
                100 * uppercase_count
                > MAX_CAPITALS_PERCENT * length(text).cast("bigint")
            ).alias("is_shouting"),
            text.rlike(SYMBOL_PATTERN).alias("has_symbols"),
        )
    )
    ordinal_ranges_df = flagged_df.groupBy("digest").agg(
        F.min("ordinal").alias("first"), F.max("ordinal").alias("last")
    )
    return lookup_join(
        flagged_df, ordinal_ranges_df.filter("first < last"), "digest"
    ).selectExpr(
        "doc_id",
        "source",
        "by_words.*",
        "is_shouting",
        "has_symbols",
        "coalesce(ordinal > first, false) AS is_copy",
    )


def _count_by_filter_mask(
    df: DataFrame,
    filters: Mapping[str, Column | str],
    group_key: Column,
    loss_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count rows by failed-filter bitmask. Return one row per group, with at most ``2 ** len(filters)`` cells."""
    fail_conditions = (
        col(condition) if isinstance(condition, str) else condition
        for condition in filters.values()
    )
    mask = sum(
        when(condition, 1 << index).otherwise(0)
        for index, condition in enumerate(fail_conditions)
    )
    counts = F.array(count("*"), *map(count_if, loss_conditions.values()))
    group_key = coalesce(group_key.cast("string"), lit(""))
    cells_df = df.groupBy(group_key.alias("part"), mask.alias("mask")).agg(
        counts.alias("counts")
    )
    return cells_df.groupBy("part").agg(
        collect_list(struct("mask", "counts")).alias("cells")
    )


def _compute_prefix_metrics(
    counts_df: DataFrame, letters: list[str], loss_names: list[str]
) -> DataFrame:
    """Compute the metrics for the last step of each filter order prefix, per group."""

    def build_count_expr(condition: str, count_index: int) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.counts[{count_index}], 0L))"

    metrics = {
        name: build_count_expr(condition, 0)
        for name, condition in _METRIC_CONDITIONS.items()
    }
    metrics |= {
        f"`{name}`": build_count_expr(_REMOVED_AT_STEP, index)
        for index, name in enumerate(loss_names, 1)
    }
    query = _PREFIXES_SQL.format(
        names=", ".join(metrics),
        zeros=", ".join("0L" for _ in metrics),
        figures=", ".join(metrics.values()),
        bits=", ".join(
            f"'{letter}', {1 << index}" for index, letter in enumerate(letters)
        ),
    )
    # Recursion terminates once all filters are used, so Spark's row limit would only cap the number of groups.
    with settings(counts_df.sparkSession, {"spark.sql.cteRecursionRowLimit": "-1"}):
        return stage_table(counts_df.sparkSession.sql(query, parts=counts_df))


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column | str],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return row counts, including zeros, per ``part`` (the ``group_key`` value), ``filter_order`` and ``step``.

    ``filters`` maps a letter to a failure condition. ``kept`` counts rows remaining after the step, and
    ``removed`` counts rows dropped by it. ``redundant`` counts rows that fail the step's filter but were dropped
    earlier, and ``unique_fails`` counts rows that fail only that filter. Each entry in ``loss_conditions`` adds
    a named count of the removed rows that match its condition. ``shapley`` is the total removed by the step's
    filter across all orders, i.e. its Shapley value times the number of orders.

    Null conditions are treated as false, and a null group key becomes the empty string. Duplicate rows are
    counted individually, other columns are ignored, and empty input gives an empty result.
    """
    letters = list(filters)
    loss_conditions = loss_conditions or {}
    if not (
        0 < len(letters) <= MAX_FILTERS
        and all(len(letter) == 1 and letter.isalnum() for letter in letters)
    ):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each under one letter or digit."
        )
    prefixes_df = _compute_prefix_metrics(
        stage_table(_count_by_filter_mask(df, filters, group_key, loss_conditions)),
        letters,
        list(loss_conditions),
    )
    orders_df = prefixes_df.filter(length("prefix") == len(letters)).selectExpr(
        "part", "prefix AS filter_order"
    )
    steps_df = orders_df.withColumn(
        "step", explode(sequence(lit(1), length("filter_order")))
    )
    return (
        steps_df.withColumn("prefix", left("filter_order", "step"))
        .join(prefixes_df, ["part", "prefix"])
        .withColumn(
            "shapley", expr("sum(removed) OVER (PARTITION BY part, right(prefix, 1))")
        )
        .drop("prefix")
    )
