"""Repair conversations so that each is an optional system turn followed by user/assistant turn pairs.

Spark sorts the turns, detects faults and applies the edits chosen by ``edit_search``. Conversations are
processed in bounded-size chunks (the ``piece`` column). Most fit in one chunk and need a single shuffle. For
longer ones, the chunks are searched in parallel for every pair of entry and exit states. A hierarchical search
over those results finds each chunk's boundary states on the optimal path, so the edits match those of a single
search over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    isnull,
    lag,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_sum,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.llm import edit_search
from ledgerloom.llm.edit_search import (
    FINISHED,
    START,
    Costs,
    Layer,
    Transition,
    EditPathSearch,
    compose_layers,
    expected_role,
    build_layers,
)
from ledgerloom.llm.tables import stage_table
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.timeline import Timeline

CHUNK_TURNS = 128
DEFAULT_COSTS = Costs()

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("is_numbered", "turn", "role", "text")
_CHUNK_KEY = ["conversation", "piece"]
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint>>"
_REPAIR_SCHEMA = "struct<cost: bigint, audit: string, plan: array<struct<origin: int, role: string>>>"


def _apply_rowwise(
    func: Callable, return_type: str, *columns: Column | str, memoize: bool = False
) -> Column:
    """Apply ``func`` to each row using an Arrow UDF. With ``memoize``, cache results within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        values = (array.to_pylist() for array in arrays)
        return pa.array(
            list(map(cache(func) if memoize else func, *values)), arrow_type
        )

    return arrow_udf(apply, return_type)(*columns)


def _collect_chunks(turns: DataFrame) -> DataFrame:
    """Aggregate turns annotated with ``place``, ``before`` and ``repeated`` into one row per chunk."""
    role_initial = left("role", lit(1))
    previous_initial = left("before.role", lit(1))
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("repeated"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    status = (
        when(isnull("fault"), edit_search.SOUND)
        .when(col("fault") == "truncated", edit_search.TRUNCATED)
        .otherwise(edit_search.WORTHLESS)
    )
    symbol = concat(
        when(role_initial.isin(*"sua"), role_initial).otherwise("?"), status
    ).alias("symbol")
    end_marker = when(col("piece") == col("pieces") - 1, edit_search.END).otherwise("")
    return (
        turns.withColumn("fault", fault)
        .groupBy(*_CHUNK_KEY, "pieces")
        .agg(
            expr(
                "try_cast(sum(greatest(CAST(turn AS decimal(20)) - before.turn - 1, 0)) AS bigint) AS gaps"
            ),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(
                ~concat(previous_initial, role_initial).isin("su", "ua", "au")
            ).alias("illegal"),
            sort_array(collect_list(struct("place", symbol, "role", "text"))).alias(
                "turns"
            ),
        )
        .withColumn("shape", concat(array_join("turns.symbol", ""), end_marker))
    )


def _build_single_chunks(turns: DataFrame) -> DataFrame:
    conversation_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "place"
    )
    indexed = turns.select(
        "*",
        row_number().over(conversation_window).cast("bigint").alias("place"),
        lag(struct("turn", "role")).over(conversation_window).alias("before"),
    )
    indexed = indexed.withColumn("repeated", row_number().over(duplicate_window) > 1)
    return _with_terminal_states(
        _collect_chunks(indexed.selectExpr("*", "0L AS piece", "1L AS pieces"))
    )


def _split_conversations(turns: DataFrame, costs: Costs, chunk_size: int) -> DataFrame:
    timeline = Timeline.of(turns, ["conversation"], _SORT_COLUMNS)
    indexed = timeline.running(
        sums={"place": lit(1)}, previous={"before": struct("turn", "role")}
    ).rows
    indexed = stage_table(indexed.withColumn("digest", unhex(sha2("text", 256))))
    dedup_keys = ["conversation", "role", "digest"]
    indexed = lookup_join(
        indexed,
        indexed.groupBy(*dedup_keys).agg(F.min("place").alias("first_place")),
        dedup_keys,
        "inner",
    )
    indexed = indexed.selectExpr(
        "*", "place > first_place AS repeated", f"(place - 1) div {chunk_size} AS piece"
    )
    chunks = stage_table(_collect_chunks(indexed))

    def compose_transitions(shape: str) -> list[dict]:
        return [
            transition._asdict()
            for transition in compose_layers(build_layers(shape, costs))
        ]

    layers = chunks.select(
        *_CHUNK_KEY,
        "pieces",
        _apply_rowwise(compose_transitions, _TRANSITIONS_SCHEMA, "shape").alias(
            "layer"
        ),
    )
    return chunks.join(_find_boundary_states(layers, chunk_size), _CHUNK_KEY)


def _with_terminal_states(chunks: DataFrame) -> DataFrame:
    return chunks.withColumns({"entry": lit(START), "exit": lit(FINISHED)})


def _find_boundary_states(chunks: DataFrame, fan_in: int) -> DataFrame:
    """Find each chunk's ``entry`` and ``exit`` states on the optimal path, given its ``layer``.

    A task processes at most ``fan_in`` chunks at a time.
    """

    def parse_layers(layers: list[list[dict]]) -> list[Layer]:
        return [[Transition(**transition) for transition in layer] for layer in layers]

    def compose_transitions(layers: list[list[dict]]) -> list[dict]:
        return [
            transition._asdict() for transition in compose_layers(parse_layers(layers))
        ]

    def find_best_path(
        layers: list[list[dict]], entry_state: int, exit_state: int
    ) -> list[dict]:
        return [
            transition._asdict()
            for transition in EditPathSearch(parse_layers(layers), exit_state).cheapest(
                entry_state
            )
        ]

    chunk_groups = stage_table(
        chunks.selectExpr(
            "conversation",
            "struct(piece, layer) AS member",
            f"(pieces - 1) div {fan_in} + 1 AS pieces",
        )
        .groupBy("conversation", expr(f"member.piece div {fan_in} AS piece"), "pieces")
        .agg(sort_array(collect_list("member")).layer.alias("layers"))
    )
    resolved = _with_terminal_states(chunk_groups.where("pieces = 1"))
    unresolved = chunk_groups.where("pieces > 1")
    if not unresolved.isEmpty():
        boundary_states = _find_boundary_states(
            unresolved.withColumn(
                "layer",
                _apply_rowwise(compose_transitions, _TRANSITIONS_SCHEMA, "layers"),
            ),
            fan_in,
        )
        resolved = resolved.unionByName(unresolved.join(boundary_states, _CHUNK_KEY))
    path = _apply_rowwise(
        find_best_path, _TRANSITIONS_SCHEMA, "layers", "entry", "exit"
    )
    transitions = resolved.select(*_CHUNK_KEY, posexplode(path).alias("at", "move"))
    return transitions.selectExpr(
        "conversation", f"piece * {fan_in} + at AS piece", "move.entry", "move.exit"
    )


def _repair_chunks(chunks: DataFrame, costs: Costs) -> DataFrame:
    def plan_repair(shape: str, entry_state: int, exit_state: int) -> dict:
        path = EditPathSearch(build_layers(shape, costs), exit_state).cheapest(
            entry_state
        )
        plan = []
        source_index = 0
        for transition in path:
            if transition.edit in ("I", "K", "R"):
                plan.append(
                    (
                        source_index if transition.advance else None,
                        (
                            None
                            if transition.edit == "K"
                            else expected_role(transition.entry)
                        ),
                    )
                )
            source_index += transition.advance
        return {
            "cost": sum(transition.cost for transition in path),
            "audit": "".join(transition.edit for transition in path),
            "plan": plan,
        }

    def build_repaired_turn(step: Column) -> Column:
        turn = get("turns", step.origin)
        return struct(
            coalesce(step.role, turn.role).alias("role"),
            coalesce(turn.text, lit("")).alias("text"),
        )

    planned_chunks = chunks.withColumn(
        "repair",
        _apply_rowwise(
            plan_repair, _REPAIR_SCHEMA, "shape", "entry", "exit", memoize=True
        ),
    )
    turns = transform("plan", build_repaired_turn).alias("turns")
    return planned_chunks.select("*", "repair.*").select(
        "conversation.conv_id", "piece", "pieces", *COUNT_COLUMNS, "audit", turns
    )


def repair_conversations(
    turns: DataFrame, costs: Costs = DEFAULT_COSTS, piece_turns: int = CHUNK_TURNS
) -> DataFrame:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text`` rows, returning one row per chunk.

    Each chunk covers at most ``piece_turns`` input rows. ``piece`` is its zero-based index and ``pieces`` is the
    conversation's chunk count. A row holds the repaired ``turns``, an ``audit`` string with the initial of each
    edit, the total edit ``cost``, and these counts:

    * ``gaps``: skipped turn numbers, or null if the count overflows a long;
    * ``blank``, ``duplicate`` and ``truncated``: rows that contain only whitespace, repeat an earlier row's role
      and text, or do not end in ``.``, ``!`` or ``?``. Only a row's first matching fault is counted. Blank and
      duplicate rows are always deleted;
    * ``illegal``: adjacent turns whose role initials are not su, ua or au.

    Ties between equal-cost repairs go to the audit string that sorts first in ASCII order. Rows are ordered by
    turn (nulls first), then role and text. A null role or text is treated as empty, rows with a null ``conv_id``
    form one conversation, and a repeated row counts as a duplicate. Long texts are kept in full, other columns
    are ignored, and empty input returns no rows.
    """
    if piece_turns < 2 or costs.insert <= 0 or min(costs) < 0:
        raise ValueError(
            "A piece needs two turns or more, an insertion must cost something, and no cost is negative."
        )
    turns = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NOT NULL AS is_numbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    chunk_counts = turns.groupBy("conversation").agg(
        expr(f"(count(*) - 1) div {piece_turns} + 1 AS pieces")
    )
    long_conversations = stage_table(chunk_counts.where("pieces > 1"))
    if long_conversations.isEmpty():
        return _repair_chunks(_build_single_chunks(turns), costs)
    single_chunk = _build_single_chunks(
        turns.join(long_conversations, "conversation", "left_anti")
    )
    return _repair_chunks(
        single_chunk.unionByName(
            _split_conversations(
                turns.join(long_conversations, "conversation"), costs, piece_turns
            )
        ),
        costs,
    )


def _compute_digests(transcripts: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of each conversation's transcript.

    SHA-256 is sequential, so chunks are streamed through it in order, without holding them all in memory.
    """

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["conversation"], batch["transcript"])
        )
        for conversation, conversation_chunks in groupby(
            chunks, key=lambda chunk: chunk[0]
        ):
            hasher = hashlib.sha256()
            for index, lines in enumerate(
                filter(
                    None, (transcript.as_py() for _, transcript in conversation_chunks)
                )
            ):
                hasher.update(b"\n" + lines if index else lines)
            yield pa.record_batch(
                {
                    "conversation": pa.repeat(conversation, 1),
                    "repaired_sha256": [hasher.hexdigest()],
                }
            )

    sorted_chunks = (
        transcripts.select(*_CHUNK_KEY, "transcript")
        .repartition("conversation")
        .sortWithinPartitions(*_CHUNK_KEY)
    )
    return sorted_chunks.mapInArrow(
        hash_transcripts,
        transcripts.selectExpr(
            "conversation", "string(NULL) AS repaired_sha256"
        ).schema,
    )


def summarize_repairs(chunks: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` into one row per conversation.

    Each row has the counts, the audit string and ``repaired_sha256``, the digest of the repaired turns formatted
    as ``role:text`` and joined by newlines.
    """
    transcript_expr = "binary(array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\\n')) AS transcript"
    chunks = stage_table(
        chunks.selectExpr("*", transcript_expr).selectExpr(
            "struct(conv_id) AS conversation",
            "piece",
            "pieces",
            *COUNT_COLUMNS,
            "audit",
            "if(pieces = 1, sha2(transcript, 256), NULL) AS repaired_sha256",
            "if(pieces = 1, NULL, transcript) AS transcript",
        )
    )
    multi_chunk = chunks.where("pieces > 1")
    audit = array_join(sort_array(collect_list(struct("piece", "audit"))).audit, "")
    totals = multi_chunk.groupBy("conversation").agg(
        *(try_sum(name).alias(name) for name in COUNT_COLUMNS), audit.alias("audit")
    )
    columns = ["conversation.conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"]
    single_chunk = chunks.where("pieces = 1").select(*columns)
    return single_chunk.union(
        totals.join(_compute_digests(multi_chunk), "conversation").select(*columns)
    )
