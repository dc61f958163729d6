"""Mix sources to target weights by upsampling and downsampling whole documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ledgerloom.llm.tables import WORD_PATTERN, join_facts, doc_sort_key, stage_table
from ledgerloom.operators.joins import lookup_join, union_tables
from ledgerloom.operators.numbering import add_row_numbers

Weights = Mapping[str | None, float] | Sequence[float]

_DOCUMENT_KEY = ["ordinal", "variant"]
_ROWS_PER_BATCH = 10_000


def _document_key_columns() -> list[Column]:
    """Return key columns that identify a document even when ids are duplicated or null."""
    return [
        doc_sort_key(),
        xxhash64("source", isnull("source"), "text").alias("variant"),
    ]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Build a sampling plan that gives the number of copies of each row in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``, plus ``ordinal``
    and ``variant``, the join key for ``apply_mix``.

    Sizes are word counts. The total budget, ``budget`` times the corpus size, is allocated to sources
    by ``weights``: either a mapping, where missing sources have weight 0, or a list that is assigned
    round-robin to the sources in code point order. Each ``target`` is capped at ``max_epochs`` times
    the source's size, and any shortfall is redistributed among the other sources.

    The expected number of copies of a document is ``target / source_size``. The fractional part is
    rounded with the pivotal method (Deville and Tillé 1998), weighted by size: probability is randomly
    transferred between two documents until one reaches 0 or 1, and the other is paired with the next
    document. This runs in nodes of about ``fan_in`` documents, whose residuals are combined by tree
    reduction. Each source's final residual is rounded to the nearest integer, so its word count is
    within half a document of its target. The result depends only on the rows and the ``seed``, not on
    row order or partitioning.

    A null source is treated as its own source and sorts last. Null and empty texts have size 0 and no
    copies. Long texts are never truncated, and empty input returns no rows. Duplicate rows (same id,
    source and text) are all returned and are sampled as one unit. Other columns are ignored.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    # Prefix the source so that null becomes a valid join key that sorts last.
    source_key = coalesce(concat(lit("+"), "source"), lit("-"))
    doc_sizes = stage_table(
        documents.select(
            "doc_id",
            *_document_key_columns(),
            source_key.alias("source"),
            size.alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    targets = _with_epochs(_with_weights(sources, weights), budget, max_epochs)
    rows = lookup_join(doc_sizes, targets, "source", "inner")
    sampling_units = rows.filter("size > 0 AND epochs % 1 > 0").groupBy(
        "source", "members", "epochs", *_DOCUMENT_KEY
    )
    extra_copies = _pivotal_sample(
        sampling_units.agg(F.sum("size").alias("mass")), seed, fan_in
    )
    copies = when(
        col("size") > 0, floor("epochs") + coalesce("extra", lit(0))
    ).otherwise(0)
    return lookup_join(rows, extra_copies, _DOCUMENT_KEY).select(
        "doc_id",
        "size",
        "source_size",
        (col("epochs") * col("source_size")).alias("target"),
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        *_DOCUMENT_KEY,
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` by its number of copies in ``plan``, preserving all columns."""
    copy_counts = stage_table(
        plan.filter("copies > 0").select(*_DOCUMENT_KEY, "copies").distinct()
    )
    rows = join_facts(
        documents.select(struct("*").alias("row"), *_document_key_columns()),
        copy_counts,
        _DOCUMENT_KEY,
    )
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = (
            ("-" if name is None else f"+{name}", float(weight))
            for name, weight in weights.items()
        )
        weight = try_element_at(create_map(*map(lit, chain(*entries))), col("source"))
        return stage_table(sources.withColumn("weight", coalesce(weight, lit(0.0))))
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return add_row_numbers(sources, ["source"], "rank").withColumn(
        "weight", lit([*map(float, weights)])[weight_index]
    )


def _with_epochs(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute epochs per source by water-filling: increase words per unit of weight until the budget is allocated."""
    capacity = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= capacity
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    epochs = when(is_capped, float(max_epochs)).otherwise(
        col("weight") * level / col("source_size")
    )
    return sources.select("source", "source_size", "members", epochs.alias("epochs"))


def _pivotal_sample(sampling_units: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Sample the units that get an ``extra`` copy. ``width`` is a source's node count at the current tree level."""
    width = ceil(col("members") / fan_in)
    pending = sampling_units.select(
        "source",
        pmod(xxhash64(*_DOCUMENT_KEY, lit(seed)), width).alias("node"),
        width.alias("width"),
        *_DOCUMENT_KEY,
        "mass",
        (col("epochs") % 1).alias("chance"),
    )
    selected = []
    for level in count():
        draw = (
            shiftrightunsigned(xxhash64(*_DOCUMENT_KEY, lit(seed), lit(level)), 11)
            / 2.0**53
        )
        # Process large documents first so that the residual is a small one.
        nodes = pending.repartition("source", "node").sortWithinPartitions(
            "source", "node", desc("mass"), *_DOCUMENT_KEY
        )
        rounded = stage_table(
            nodes.withColumn("draw", draw).mapInArrow(_round_nodes, pending.schema)
        )
        selected.append(rounded.filter("chance = 1"))
        pending = rounded.filter("chance > 0 AND chance < 1").withColumns(
            {"node": floor(col("node") / fan_in), "width": ceil(col("width") / fan_in)}
        )
        if pending.isEmpty():
            return union_tables(selected).select(*_DOCUMENT_KEY, lit(1).alias("extra"))


def _round_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for _, node_rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("source", "node"),
    ):
        residual, *others = node_rows = list(node_rows)
        for other in others:
            residual["chance"], other["chance"] = pivotal_step(
                residual["chance"],
                residual["mass"],
                other["chance"],
                other["mass"],
                other["draw"],
            )
            if residual["chance"] in (0, 1):
                residual = other
        if residual["width"] == 1:
            residual["chance"] = float(residual["chance"] >= 0.5)
        buffer += node_rows
        if len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer).drop_columns("draw")
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer).drop_columns("draw")


def pivotal_step(
    prob_a: float, mass_a: int, prob_b: float, mass_b: int, draw: float
) -> tuple[float, float]:
    """Update two inclusion probabilities so that one of them becomes 0 or 1.

    Preserves their mass-weighted sum and, if ``draw`` is uniform, the expected value of each.
    """
    total = prob_a * mass_a + prob_b * mass_b
    favor_a = (
        (1.0, min((total - mass_a) / mass_b, 1.0))
        if total >= mass_a
        else (total / mass_a, 0.0)
    )
    favor_b = (
        (min((total - mass_b) / mass_a, 1.0), 1.0)
        if total >= mass_b
        else (0.0, total / mass_b)
    )
    return (
        favor_a if draw * (favor_a[0] - favor_b[0]) < prob_a - favor_b[0] else favor_b
    )
