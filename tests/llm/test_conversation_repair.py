"""Tests for conversation repair. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, translate

from ledgerloom.llm.conversation_repair import repair_conversations, summarize_repairs
from ledgerloom.llm.edit_search import (
    END,
    FINISHED,
    START,
    Costs,
    EditPathSearch,
    build_layers,
)
from tests.llm.dialogues import best_repair, summary

ROLES = ["user", "assistant"] * 4 + ["system", "system", "tool", "User", "", None]
CONFLICTING_COLUMNS = "conversation piece pieces place before fault shape turns cost audit count entry".split()


def create_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return turns_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_turns(conv_id, n_turns):
    rng = Random(conv_id)

    def make_text(index):
        return rng.choice(
            [f"Said {index}."] * 5
            + [f"Cut {index}", f"Why {index}? \n", "Again!", " \t", "", None]
        )

    return [
        (
            conv_id,
            rng.choice([2 * n, 2 * n, 2 * n - 2, None]),
            rng.choice(ROLES),
            make_text(n),
        )
        for n in range(n_turns)
    ]


def assert_matches_brute_force(repaired_df, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    actual = summarize_repairs(repaired_df).toArrow().to_pylist()
    assert len(actual) == len(conversations)
    assert {row.pop("conv_id"): row for row in actual} == {
        key: summary(turns) for key, turns in conversations.items()
    }


@given(st.lists(st.tuples(st.sampled_from("sua?"), st.sampled_from(".~x")), max_size=4))
def test_search_finds_lexicographically_first_min_cost_script(symbols):
    turns = [
        (n, role_code, {".": f"{n}.", "~": f"{n}", "x": ""}[fault_code])
        for n, (role_code, fault_code) in enumerate(symbols)
    ]
    path = EditPathSearch(
        build_layers("".join(map("".join, symbols)) + END, Costs()), FINISHED
    ).cheapest(START)
    actual = sum(step.cost for step in path), "".join(step.edit for step in path)
    assert actual == best_repair(turns, exhaustive=True)[:2]


def test_pruning_failed_states_bounds_search_with_many_ties():
    path = EditPathSearch(build_layers("u." * 400 + END, Costs()), FINISHED).cheapest(
        START
    )
    assert "".join(step.edit for step in path) == "KR" * 200


def test_repairs_match_worked_examples(spark):
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hello?"),
            (1, 1, "user", "Hello?"),
            (1, 4, "user", "Hi."),
        ],
        (2, 0, "assistant", "Unasked."),
        (3, 0, "system", "Alone."),
    ]
    repairs = {
        row.conv_id: row
        for row in repair_conversations(create_turns_df(spark, rows)).collect()
    }
    assert [(repairs[n].audit, repairs[n].cost) for n in (1, 2, 3)] == [
        ("KKDR", 7),
        ("IK", 3),
        ("D", 4),
    ]
    assert repairs[1].turns == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi."),
    ]
    assert (repairs[1].gaps, repairs[1].duplicate, repairs[1].illegal) == (2, 1, 2)
    assert (repairs[2].turns, repairs[3].turns) == (
        [("user", ""), ("assistant", "Unasked.")],
        [],
    )
    assert (
        repair_conversations(create_turns_df(spark, rows[4:5]), Costs(delete=2))
        .first()
        .audit
        == "D"
    )


def test_edge_cases_match_brute_force(spark):
    rows = [
        row for conv_id in range(150) for row in random_turns(conv_id, 1 + conv_id % 9)
    ]
    rows += [
        *rows[:20],
        (None, 0, "user", "No id?"),
        (None, None, None, None),
        (-1, 0, "user", "😀 long " * 200_000),
    ]
    assert_matches_brute_force(repair_conversations(create_turns_df(spark, rows)), rows)


def test_chunking_long_conversations_preserves_repairs(spark, group_rows):
    rows = [
        row for conv_id in range(60) for row in random_turns(conv_id, 1 + conv_id % 20)
    ] + random_turns(99, 60)
    rows += [(None, n, "user", f"No id {n}.") for n in range(9)] + [
        (98, 1, "user", " ")
    ] * 30
    rows += [(97, n, "user", "") for n in range(6)] + [
        (97, 7, "system", "Late."),
        (97, 8, "user", "So?"),
    ]
    with group_rows(25):
        chunks_df = repair_conversations(create_turns_df(spark, rows), piece_turns=4)
        assert chunks_df.agg(F.max(length(translate("audit", "I", "")))).first()[0] == 4
        assert_matches_brute_force(chunks_df, rows)


def test_empty_input_returns_no_rows(spark):
    assert summarize_repairs(repair_conversations(create_turns_df(spark, []))).isEmpty()


def test_rejects_zero_insertion_cost(spark):
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(create_turns_df(spark, []), Costs(insert=0))
