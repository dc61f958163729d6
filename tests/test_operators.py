"""Test operators against plain Python references, with group size limits so small that every key is a hot key."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, expr, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.money import rounded_quotient
from ledgerloom.operators import floored_balance, graph
from ledgerloom.operators.card_states import CARD_VALUES, card_states
from ledgerloom.operators.claims import find_rejected_turns
from ledgerloom.operators.graph import components, nearest_sources
from ledgerloom.operators.intervals import count_preceding, extend_sessions
from ledgerloom.operators.joins import tiled_join
from ledgerloom.operators.numbering import add_row_numbers
from ledgerloom.operators.paired_balances import paired_balances
from ledgerloom.operators.timeline import Timeline
from tests.rows import values

parametrize_group_limit = pytest.mark.parametrize(
    "limit", [100_000, 12], ids=["whole", "split"]
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def create_shuffled_df(spark, rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    shuffled = Random(0).sample(list(rows), len(rows))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in shuffled], schema)
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(600_000).select(xxhash64("id").alias("value"))
    result = add_row_numbers(df, ["value"], "number", after=7)
    assert len(result.inputFiles()) > 1
    assert result.toArrow().sort_by("value")["number"].to_pylist() == list(
        range(8, 600_008)
    )


def test_timeline_groups_stay_within_row_limit(spark, group_rows):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key", "0 AS time", "id"
    )
    with group_rows(20):
        timeline = Timeline.of(df, ["key"], ["time", "id"])
    assert max(values(timeline.short.groupBy("key").count(), "count")) <= 20
    assert max(values(timeline.long.groupBy("key", "segment").count(), "count")) <= 20
    assert sorted(values(timeline.rows, "id")) == list(range(900))


@parametrize_group_limit
def test_running_sums_and_previous_values(spark, group_rows, limit):
    rng = Random(1)
    rows = [
        (
            n,
            rng.choice("aab") if n % 20 else "c",
            rng.randint(-5, 5),
            n if n % 47 == 9 else None,
        )
        for n in range(200)
    ]
    sums = defaultdict(int)
    last_marks = {}
    expected = []
    for _, key, amount, mark in rows:
        sums[key] += amount
        expected.append((sums[key], last_marks.get(key)))
        last_marks[key] = last_marks.get(key) if mark is None else mark
    with group_rows(limit):
        timeline = Timeline.of(
            create_shuffled_df(spark, rows, "n int, key string, amount int, mark int"),
            ["key"],
            ["n"],
        )
        result = timeline.running(
            sums={"total": col("amount")}, previous={"last_mark": col("mark")}
        ).rows
    assert (
        values(result.select("n", "total", "last_mark"), "total", "last_mark")
        == expected
    )


def reference_floored_balances(rows, floor):
    balances, balances_before = {}, []
    for _, key, opening, change in rows:
        balances_before.append(balances.setdefault(key, opening))
        if balances[key] + change >= floor:
            balances[key] += change
    return balances_before


def spark_floored_balances(spark, rows, floor):
    timeline = Timeline.of(
        create_shuffled_df(spark, rows, "n int, key string, opening long, change long"),
        ["key"],
        ["n"],
    )
    return values(
        floored_balance.floored_balances(timeline, floor).select("n", "before"),
        "before",
    )


@parametrize_group_limit
def test_floored_balances(spark, group_rows, monkeypatch, limit):
    monkeypatch.setattr(floored_balance, "LOWS_PER_ROW", 1)
    rng = Random(2)
    histories = {
        ("at the floor", 100): [rng.randint(-60, 50) for _ in range(110)],
        ("far above", 10**6): [rng.randint(-60, 50) for _ in range(110)],
        ("opens below", 20): [5, -5, 79, 80, 0] * 8,
        ("up and down again", 100): [-1, *[30] * 60, *[-31] * 70, *[30] * 40],
        ("never lifted", 20): [5, -5] * 15,
        ("lifted late", 20): [*[-5, 70] * 15, 90, *[-7, 3] * 15],
        ("always short", 130): [rng.choice([-40, -9, -1, 12]) for _ in range(70)],
        ("short", 100): [-1, 1, -1],
    }
    changes = [
        (*scenario, change)
        for scenario, history in histories.items()
        for change in history
    ]
    rows = [(n, *row) for n, row in enumerate(changes)]
    with group_rows(limit):
        assert spark_floored_balances(spark, rows, 100) == reference_floored_balances(
            rows, 100
        )


@few_examples
@given(opening=st.integers(0, 50), changes=st.lists(st.integers(-50, 50), max_size=30))
def test_balance_never_falls_below_floor(spark, opening, changes):
    rows = [(n, "key", opening, change) for n, change in enumerate([*changes, 0])]
    balances = spark_floored_balances(spark, rows, 0)
    assert min(balances) >= 0 and balances == reference_floored_balances(rows, 0)


@parametrize_group_limit
@pytest.mark.parametrize("resets", [0, 0.1])
def test_paired_balances(spark, group_rows, limit, resets):
    rng = Random(3)
    rows = []
    account_balances = defaultdict(lambda: 300)
    card_balances = defaultdict(lambda: 200)
    expected = []
    for n in range(120):
        customer_id = rng.choice([1, 1, 1, 2]) if n % 30 else 3
        account_id = 10 * customer_id + rng.randrange(2)
        card_id = 10 * customer_id + rng.randrange(3)
        cents = rng.choice([0, 1, 7, 20, 45])
        if rng.random() < resets:
            rows.append(
                (n, customer_id, None, account_id, None, 300, None, cents, None)
            )
            expected.append((account_balances[account_id], None))
            account_balances[account_id] = cents
        elif rng.random() < resets:
            rows.append(
                (n, customer_id, None, None, card_id, None, 200, None, 9 * cents)
            )
            expected.append((None, card_balances[card_id]))
            card_balances[card_id] = 9 * cents
        else:
            rows.append(
                (n, customer_id, cents, account_id, card_id, 300, 200, None, None)
            )
            expected.append((account_balances[account_id], card_balances[card_id]))
            if cents <= min(expected[-1]):
                account_balances[account_id] -= cents
                card_balances[card_id] -= cents
    column_names = "n customer_id cents account_id card_id account_opening card_opening account_reset card_reset"
    movements = create_shuffled_df(
        spark, rows, ", ".join(f"{name} long" for name in column_names.split())
    )
    with group_rows(limit):
        result = paired_balances(Timeline.of(movements, ["customer_id"], ["n"]))
    assert (
        values(
            result.select("n", "account_before", "card_before"),
            "account_before",
            "card_before",
        )
        == expected
    )


def test_card_states_for_every_sequence_of_three_updates(spark):
    statuses = (None, "Active", "Blocked", "Expired")
    balances = (
        {},
        {"outstanding_balance": 5},
        {"outstanding_balance": 6},
        {"outstanding_balance": None},
    )
    updates = [
        balance | status
        for balance in balances
        for status in ({}, *({"status": s} for s in statuses[:3]))
    ]
    rows, expected = [], []
    for card_id, (status, *sequence) in enumerate(
        product(statuses, updates, updates, updates)
    ):
        state = opening = {
            "outstanding_balance": 0,
            "credit_limit": 5,
            "status": status,
        }
        for update in sequence:
            flags_and_values = (
                part
                for name in CARD_VALUES
                for part in (name in update, update.get(name))
            )
            rows.append((len(rows), card_id, opening, *flags_and_values))
            old_status = state["status"]
            state = state | update
            blocked = (state["outstanding_balance"] or 0) > 5 and old_status in (
                "Active",
                "Expired",
            )
            state = state | {"status": "Blocked"} if blocked else state
            expected.append((blocked, old_status, state["status"]))
    types = dict(zip(CARD_VALUES, ("int", "int", "string")))
    ddl = (
        "n int, card_id int, opening struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in types.items())
        + ">, "
    )
    ddl += ", ".join(
        f"sets_{name} boolean, {name} {dtype}" for name, dtype in types.items()
    )
    result = card_states(
        Timeline.of(create_shuffled_df(spark, rows, ddl), ["card_id"], ["n"])
    ).rows
    assert values(result, "blocked", "old_status", "new_status") == expected


@parametrize_group_limit
def test_rejected_claim_does_not_reserve_values(spark, group_rows, limit):
    chained_claims = [
        (turn, value) for turn in range(40) for value in (f"v{turn}", f"v{turn + 1}")
    ]
    hot_key_claims = [(turn, "popular") for turn in range(40, 70)]
    with group_rows(limit):
        rejected = find_rejected_turns(
            create_shuffled_df(
                spark, chained_claims + hot_key_claims, "turn long, value string"
            )
        )
    assert values(rejected, "turn") == [*range(1, 40, 2), *range(41, 70)]


@parametrize_group_limit
def test_released_values_can_be_claimed_again(spark, group_rows, limit):
    rng = Random(4)
    existing_claims = [("a0", None), ("a1", 20), ("a1", 31), ("b0", 5)]
    reserved_until, claims, expected = {"a0": 999, "a1": 31, "b0": 5}, [], []
    for turn in range(0, 120, 2):
        requested_values = (f"a{rng.randrange(8)}", f"b{rng.randrange(8)}")
        until = None if rng.random() < 0.1 else turn + 1 + 2 * rng.randrange(15)
        claims += [(turn, value, until) for value in requested_values]
        if any(turn < reserved_until.get(value, -1) for value in requested_values):
            expected.append(turn)
        else:
            reserved_until |= dict.fromkeys(requested_values, until or 999)
    with group_rows(limit):
        rejected = find_rejected_turns(
            create_shuffled_df(spark, claims, "turn long, value string, until long"),
            create_shuffled_df(spark, existing_claims, "value string, until long"),
        )
    assert values(rejected, "turn") == expected


def mixed_topology_links():
    """Build links for a hub, two long chains (in ID order and random order), a cycle and small random groups."""
    rng = Random(5)
    paths = [range(100, 130), rng.sample(range(200, 230), 30), [*range(300, 310), 300]]
    links = [
        (member, f"{a}-{b}")
        for path in paths
        for a, b in pairwise(path)
        for member in (a, b)
    ]
    links += [(member, "hub") for member in range(-20, 40)] * 2
    return links + [
        (rng.randrange(30, 101), f"t{rng.randrange(50)}") for _ in range(70)
    ]


def distances(links, source):
    hops, frontier = {}, {source}
    for depth in range(len(links)):
        hops |= dict.fromkeys(frontier, depth)
        tokens = {token for member, token in links if member in frontier}
        frontier = {member for member, token in links if token in tokens} - hops.keys()
        if not frontier:
            return hops


@parametrize_group_limit
def test_connected_components(spark, group_rows, limit):
    links = mixed_topology_links()
    with group_rows(limit):
        labels = components(
            create_shuffled_df(spark, links, "member long, token string")
        )
    actual = values(
        labels.groupBy("component").agg(collect_list("member").alias("members")),
        "members",
    )
    expected = {tuple(sorted(distances(links, member))) for member, _ in links}
    assert sorted(map(tuple, map(sorted, actual))) == sorted(
        group for group in expected if len(group) > 1
    )


@pytest.mark.parametrize("limit", [100_000, 44], ids=["whole", "split"])
def test_nearest_sources(spark, group_rows, limit):
    links = mixed_topology_links()
    sources = [3, 7, 129, 215, 300, 304, 999]
    source_distances = defaultdict(list)
    for source in sources:
        for member, hops in distances(links, source).items():
            source_distances[member].append((hops, source))
    with group_rows(limit):
        result = nearest_sources(
            create_shuffled_df(spark, links, "member long, token string"),
            create_shuffled_df(spark, [*zip(sources)], "member long"),
        )
    assert values(result, *result.columns) == sorted(
        (member, *min(candidates)) for member, candidates in source_distances.items()
    )


def test_nearest_sources_needs_far_fewer_passes_than_hops_on_long_chain(
    spark, group_rows, monkeypatch
):
    original_search, passes = graph._search_blocks, []
    monkeypatch.setattr(
        graph,
        "_search_blocks",
        lambda *args: passes.append(1) or original_search(*args),
    )
    chain = Random(7).sample(range(10_000), 120)
    links = [
        (member, str(index + offset))
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    with group_rows(80):
        result = nearest_sources(
            create_shuffled_df(spark, links, "member long, token string"),
            create_shuffled_df(spark, [chain[:1]], "member long"),
        )
    assert dict(values(result, "member", "hops")) == {
        member: index for index, member in enumerate(chain)
    }
    assert len(passes) <= len(chain) // 8


def test_tiled_join_distributes_hot_key_and_matches_inner_join(spark, group_rows):
    left = spark.range(60).selectExpr(
        "nullif(if(id < 50, 0, id), 59) AS key", "id AS a"
    )
    right = spark.range(20, 70).selectExpr(
        "nullif(if(id < 50, 0, id), 59) AS key", "id AS b"
    )
    with group_rows(25):
        joined = tiled_join(left, right, "key", "a", "b")
    assert values(joined, "key", "a", "b") == values(
        left.join(right, "key"), "key", "a", "b"
    )
    assert (
        max(values(joined.groupBy(spark_partition_id().alias("task")).count(), "count"))
        < 1500 / 3
    )


def test_session_gap_threshold_is_inclusive(spark):
    events = [
        (1, -10, "a"),
        (1, 0, "a"),
        (1, 10, "b"),
        (1, 10, None),
        (1, 21, "a"),
        (2, 15, None),
    ]
    result, _ = extend_sessions(
        create_shuffled_df(spark, events, "key int, time long, tag string"),
        "key",
        10,
        "tag",
    )
    assert values(result, *result.columns) == [
        (1, -10, 10, 4, 2),
        (1, 21, 21, 1, 1),
        (2, 15, 15, 1, 0),
    ]


def test_sessions_extend_incrementally_from_previous_state(spark):
    ddl = "key int, time long, tag string"
    previous_state = extend_sessions(
        create_shuffled_df(spark, [(1, 0, "a"), (1, 5, "b"), (1, 25, "a")], ddl),
        "key",
        10,
        "tag",
    )
    result, new_tags = extend_sessions(
        create_shuffled_df(spark, [(1, 15, "b"), (1, 26, "c")], ddl),
        "key",
        10,
        "tag",
        previous_state,
    )
    assert values(result, *result.columns) == [(1, 0, 26, 5, 3)]
    assert values(new_tags, "tag") == ["c"]


@parametrize_group_limit
def test_count_preceding(spark, group_rows, limit):
    rng = Random(6)
    probes = [(n, rng.choice([1, 1, 2, 3]), rng.randrange(60)) for n in range(80)]
    events = [(rng.choice([1, 1, 2]), rng.randrange(50)) for _ in range(60)]
    matches = {
        n: [
            ts
            for event_key, ts in events
            if event_key == key and time - 5 <= ts <= time
        ]
        for n, key, time in probes
    }
    with group_rows(limit):
        result = count_preceding(
            create_shuffled_df(spark, probes, "n int, key int, time long"),
            create_shuffled_df(spark, events, "key int, time long"),
            "key",
            "n",
            5,
        )
    assert values(result, "n", "events", "latest") == [
        (n, len(hits), max(hits)) for n, hits in matches.items() if hits
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**18), 10**18), st.integers(-(10**15), 10**15)),
        min_size=20,
        max_size=60,
    )
)
def test_rounded_quotient_avoids_double_rounding(spark, pairs):
    just_below_half = (10**15 - 1, 2 * 10**19)
    pairs = [*pairs, just_below_half, (1, 20000), (-1, 20000), (5, 0)]
    rows = [(n, Decimal(a) / 100, Decimal(b) / 100) for n, (a, b) in enumerate(pairs)]
    result = create_shuffled_df(
        spark, rows, "n int, a decimal(38,2), b decimal(38,2)"
    ).withColumn("q", expr(rounded_quotient("a", "b", 4)))
    half = Fraction(1, 2)
    expected = [
        (
            Decimal(int(Fraction(a, b) * 10**4 + (half if a * b > 0 else -half)))
            / 10**4
            if b
            else None
        )
        for a, b in pairs
    ]
    assert values(result, "q") == expected
