from collections import defaultdict

import pytest

from ledgerloom.operators import graph as graphs
from ledgerloom.reports import networks
from tests.one_by_one import fold_case_and_accents, normalize_code
from tests.rows import account, customer, payee, read_extracts, values


@pytest.fixture(params=["sample", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


class Graph:
    def __init__(self, links):
        self.tokens = defaultdict(set)
        self.members = defaultdict(set)
        for member, token in links:
            self.tokens[member].add(token)
            self.members[token].add(member)

    def hops_from(self, source):
        hops, frontier, depth = {}, {source}, 0
        while frontier:
            hops |= dict.fromkeys(frontier, depth)
            tokens = set().union(*(self.tokens[member] for member in frontier))
            frontier, depth = (
                set().union(*(self.members[token] for token in tokens)) - hops.keys(),
                depth + 1,
            )
        return hops


def payee_graph(tables):
    customer_ids = {row["cust_id"] for row in tables["customers"]}
    owners = {
        row["account_id"]: row["customer_id"]
        for row in tables["accounts"]
        if row["customer_id"] in customer_ids
    }
    payees = (
        (row["account_id"], (row["beneficiary_account_number"] or "").strip(" "))
        for row in tables["account_beneficiaries"]
    )
    return customer_ids, Graph(
        (owners[account_id], number)
        for account_id, number in payees
        if number and account_id in owners
    )


def test_duplicate_customer_clusters(spark, folder):
    customers = read_extracts(folder)["customers"]
    graph = Graph(
        (row["cust_id"], identifier)
        for row in customers
        for identifier in enumerate(
            [
                fold_case_and_accents(row["cust_email"]),
                fold_case_and_accents(row["cust_phone"]),
                row["cust_ssn"],
            ]
        )
        if identifier[1]
    )
    clusters = {row["cust_id"]: graph.hops_from(row["cust_id"]) for row in customers}
    result = networks.duplicate_customer_clusters(spark, folder)
    assert values(result, *result.columns) == sorted(
        (member, min(group), len(group)) for member, group in clusters.items()
    )
    assert max(map(len, clusters.values())) > 2


def test_shared_payee_groups(spark, folder):
    tables = read_extracts(folder)
    customer_ids, graph = payee_graph(tables)
    balances = defaultdict(int)
    for row in tables["accounts"]:
        balances[row["customer_id"]] += row["account_balance"] or 0
    groups = {member: graph.hops_from(member) for member in customer_ids}
    expected = [
        (member, min(group), len(group), sum(balances[other] for other in group))
        for member, group in groups.items()
    ]
    result = networks.shared_payee_groups(spark, folder)
    assert values(result, *result.columns) == sorted(expected)


def test_frozen_account_proximity(spark, folder):
    tables = read_extracts(folder)
    customer_ids, graph = payee_graph(tables)
    frozen_owner_ids = {
        row["customer_id"]
        for row in tables["accounts"]
        if normalize_code(row["status"], ("Account Frozen",)) == "Account Frozen"
    }
    source_distances = defaultdict(list)
    for source in frozen_owner_ids & customer_ids:
        for member, hops in graph.hops_from(source).items():
            source_distances[member].append((hops, source))
    result = networks.frozen_account_proximity(spark, folder)
    assert source_distances and values(result, *result.columns) == sorted(
        (member, *min(candidates)) for member, candidates in source_distances.items()
    )


def test_proximity_search_keeps_broadcasts_small_on_large_input(
    spark, bank_of, broadcast_rows
):
    ids = range(24_000)
    bank = bank_of(
        customers=[customer(n) for n in ids],
        accounts=[
            account(n, n, status="Active" if n % 2 else "Account Frozen") for n in ids
        ],
        account_beneficiaries=[payee(n, n, str(n // 2)) for n in ids],
    )
    result = networks.frozen_account_proximity(spark, bank)
    assert values(result, *result.columns) == [(n, n % 2, n - n % 2) for n in ids]
    assert max(broadcast_rows, default=0) < 100


def test_components_converge_in_one_iteration_for_single_token_members(
    spark, group_rows, monkeypatch
):
    calls, original_renamed = [], graphs._renamed

    def record_call(*args):
        calls.append(args)
        return original_renamed(*args)

    monkeypatch.setattr(graphs, "_renamed", record_call)
    with group_rows(4):
        labels = dict(
            graphs.components(
                spark.range(200).selectExpr("id AS member", "id % 10 AS token")
            ).collect()
        )
    assert len(set(labels.values())) == 10 and all(
        labels[member] == labels[member % 10] for member in range(200)
    )
    assert len(calls) == 1
