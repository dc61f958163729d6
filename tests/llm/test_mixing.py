from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import apply_mix, pivotal_step, plan_mix
from tests.llm.corpora import (
    collect_by_id,
    document,
    create_documents_df,
    edge_case_documents,
    read_rows,
    split_words,
)

CHANCES = st.floats(0.01, 0.99)
MASSES = st.integers(1, 10_000)


def expected_targets(sizes):
    """Compute targets for cyclic weights 5, 2, 1 and a 150% budget, redistributing any excess over 200% of a source."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_df, rows):
    plan_by_id = collect_by_id(plan_df, rows)
    plan_by_source = defaultdict(list)
    for row in rows:
        plan_by_source[row["source"]].append(planned := plan_by_id[row["doc_id"]])
        assert planned["size"] == len(split_words(row["text"])) and planned[
            "taken"
        ] in (0, planned["size"], 2 * planned["size"])
    sizes = {
        source: sum(row["size"] for row in planned)
        for source, planned in plan_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        planned = plan_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in planned
        )
        assert (
            abs(sum(row["taken"] for row in planned) - target)
            <= max(row["size"] for row in planned) / 2 + 1e-6
        )
    return plan_by_id


@given(CHANCES, MASSES, CHANCES, MASSES)
def test_pivotal_step_resolves_one_item_and_preserves_mass_and_expectations(
    first_prob, first_mass, second_prob, second_mass
):
    outcomes = np.array(
        [
            pivotal_step(first_prob, first_mass, second_prob, second_mass, draw / 500)
            for draw in range(500)
        ]
    )
    assert (
        np.isin(outcomes, (0, 1)).any(axis=1).all()
        and 0 <= outcomes.min()
        and outcomes.max() <= 1
    )
    assert np.allclose(
        outcomes @ [first_mass, second_mass],
        first_prob * first_mass + second_prob * second_mass,
    )
    assert outcomes.mean(axis=0) == pytest.approx([first_prob, second_prob], abs=0.003)


def test_deep_tree_meets_targets_regardless_of_row_order_and_partitioning(spark):
    sources = ["hot", "hot", "hot", "Z", "é", "😀", "￿", None]
    rows = [
        document(n, "w " * (1 + n % 23), source=sources[n % 8]) for n in range(400)
    ] + [document(400, "", source="")]
    plan_by_id = assert_meets_targets(
        plan_mix(create_documents_df(spark, rows), **queries.MIX, fan_in=4), rows
    )
    assert (
        collect_by_id(
            plan_mix(
                create_documents_df(spark, rows[::-1]).repartition(5),
                **queries.MIX,
                fan_in=4,
            ),
            rows,
        )
        == plan_by_id
    )


def test_edge_cases_meet_targets_and_match_planned_copy_counts(spark):
    documents_df = create_documents_df(spark, edge_case_documents())
    plan_df = plan_mix(documents_df, **queries.MIX)
    assert_meets_targets(plan_df, edge_case_documents())
    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    planned_counts = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        document(n, "two words", source=["a", "b", None][n % 3]) for n in range(120)
    ]
    plan_df = plan_mix(create_documents_df(spark, rows), {"a": 3, None: 1}, budget=0.5)
    assert Counter(
        row.source
        for row in apply_mix(create_documents_df(spark, rows), plan_df).collect()
    ) == {"a": 45, None: 15}


def test_source_mix_meets_targets_on_sample_corpus(spark, sample):
    assert_meets_targets(queries.source_mix(spark, sample), read_rows(sample))


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(create_documents_df(spark, []), [1]).isEmpty()
