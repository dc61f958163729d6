"""Connected components and shortest paths for members linked by shared tokens.

The input is always ``links``, a bipartite edge list of ``member`` (numeric) and ``token``. Members of a token
are never joined pairwise, so even a token shared by a third of all members has cost linear in its row count.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ledgerloom.operators.joins import (
    lookup_join,
    prefilter_by_batch_keys,
    with_shuffle_hint,
)
from ledgerloom.operators.numbering import add_row_numbers
from ledgerloom.session import max_group_rows
from ledgerloom.sources.scratch import materialize, read_materialized

# Maximum number of vertices a pass may broadcast, so that traversing a chain avoids shuffling large tables.
_FEW_VERTICES = 10_000


def components(links: DataFrame) -> DataFrame:
    """Return ``member`` and an arbitrary ``component`` label for each member that is linked to another.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each vertex is relabelled with the ID
    of the lowest-hash vertex among itself and its neighbours, which shrinks any graph, including long
    chains, by a constant factor. A single task labels the remaining graph once it fits in ``max_group_rows``.

    The first round uses the lowest member ID instead. That merges all members of an isolated token, such as
    one customer's payments, in a single round, whereas hashing would merge only half of them.
    """
    edges = _build_star_edges(links)
    label_mappings = []
    while not label_mappings or edges.count() > max_group_rows(links.sparkSession):
        mapping = (
            _label_by_min_hash_neighbour(edges, seed=len(label_mappings))
            if label_mappings
            else _label_by_min_anchor(edges)
        )
        label_mappings.append(materialize(mapping))
        edges = materialize(_renamed(edges, label_mappings[-1]))
    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "member bigint, component bigint"
    )
    for mapping in reversed(label_mappings):
        labelled = lookup_join(
            mapping,
            with_shuffle_hint(labels.withColumnRenamed("member", "name")),
            "name",
        )
        labels = materialize(
            labelled.select("member", coalesce("component", "name").alias("component"))
        )
    return labels


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) from each token's lowest member to its other members."""
    anchors = links.groupBy("token").agg(
        F.min("member").alias("a"), F.max("member").alias("last")
    )
    star_edges = lookup_join(
        links, with_shuffle_hint(anchors.filter("a < last")), "token", "inner"
    ).filter("a < member")
    return materialize(star_edges.select("a", col("member").alias("b")).distinct())


def _label_by_min_anchor(star_edges: DataFrame) -> DataFrame:
    return (
        star_edges.selectExpr("explode(array(a, b)) AS member", "a")
        .groupBy("member")
        .agg(F.min("a").alias("name"))
    )


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"if((xxhash64(a, {seed}), a) < (xxhash64(b, {seed}), b), a, b) AS name"
    )
    candidates = edges.selectExpr("explode(array(a, b)) AS member", min_hash_endpoint)
    return candidates.groupBy("member").agg(
        min_by("name", xxhash64("name", lit(seed))).alias("name")
    )


def _renamed(edges: DataFrame, names: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            lookup_join(
                edges,
                with_shuffle_hint(names.toDF(endpoint, "name")),
                endpoint,
                "inner",
            )
            .drop(endpoint)
            .withColumnRenamed("name", endpoint)
        )
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link each edge's higher root to its lower root and compress paths until convergence."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    members, endpoint_indices = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    a, b = endpoint_indices.reshape(2, -1)
    root = np.arange(len(members))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"member": members, "component": members[root]})


def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``member``, ``hops`` and ``source`` for each member reachable from the distinct ``sources``.

    ``source`` is the nearest source, with ties broken by lowest ID. Links are materialized once, in blocks of
    ``max_group_rows`` that co-locate neighbours. Each pass fully searches the blocks containing frontier
    vertices, so a chain takes one pass per block rather than per member. Only improved paths are written, and
    they form the next frontier. Members and tokens are both vertices, so one hop is two steps.
    """
    shared_tokens = (
        links.groupBy("token")
        .agg((F.min("member") < F.max("member")).alias("shared"))
        .filter("shared")
    )
    links = materialize(
        lookup_join(
            links, with_shuffle_hint(shared_tokens), "token", "left_semi"
        ).distinct()
    )
    blocks = _assign_blocks(links).selectExpr(
        "block", "'m' || member AS a", "'t' || token AS b"
    )
    frontiers = [
        materialize(
            sources.selectExpr(
                "'m' || member AS vertex", "0L AS steps", "member AS source"
            )
        )
    ]
    shortest_path = F.min(struct("steps", "source")).alias("way")
    while frontier_size := frontiers[-1].count():
        frontier = (
            frontiers[-1]
            if frontier_size <= _FEW_VERTICES
            else with_shuffle_hint(frontiers[-1])
        )
        candidate_paths = materialize(
            _search_blocks(blocks, frontier).groupBy("vertex").agg(shortest_path)
        )
        known_paths = read_materialized(frontiers)
        if candidate_paths.count() <= _FEW_VERTICES:
            known_paths = prefilter_by_batch_keys(
                candidate_paths, known_paths, "vertex"
            )
        known_paths = known_paths.groupBy("vertex").agg(shortest_path.alias("known"))
        improved_paths = candidate_paths.join(
            with_shuffle_hint(known_paths), "vertex", "left"
        ).filter("known IS NULL OR way < known")
        frontiers.append(materialize(improved_paths.select("vertex", "way.*")))
    reached = (
        read_materialized(frontiers)
        .filter("startswith(vertex, 'm')")
        .groupBy("vertex")
        .agg(shortest_path)
    )
    return reached.selectExpr(
        "bigint(substr(vertex, 2)) AS member",
        "int(way.steps div 2) AS hops",
        "way.source",
    )


def _assign_blocks(links: DataFrame) -> DataFrame:
    """Add ``block``, ordering members by their label in each contraction round, last round first."""
    block_size = max_group_rows(links.sparkSession)
    if links.count() <= block_size:
        return links.withColumn("block", lit(0))
    edges = _build_star_edges(links)
    label_mappings = []
    for seed in range(ceil(log2(block_size)) + 1):
        label_mappings.append(materialize(_label_by_min_hash_neighbour(edges, seed)))
        if (edges := materialize(_renamed(edges, label_mappings[-1]))).isEmpty():
            break
    paths = label_mappings.pop().select("member", array("name").alias("path"))
    for mapping in reversed(label_mappings):
        parent_paths = lookup_join(
            mapping,
            with_shuffle_hint(paths.withColumnRenamed("member", "name")),
            "name",
        )
        paths = materialize(
            parent_paths.selectExpr(
                "member", "array_append(coalesce(path, array()), name) AS path"
            )
        )
    ranked = add_row_numbers(
        lookup_join(links, with_shuffle_hint(paths), "member"),
        ["path", "member", "token"],
        "rank",
        after=-1,
    )
    return ranked.withColumn("block", expr(f"rank div {block_size}"))


def _search_blocks(blocks: DataFrame, frontier: DataFrame) -> DataFrame:
    endpoints = blocks.selectExpr("block", "explode(array(a, b)) AS vertex")
    seeds = materialize(lookup_join(endpoints, frontier, "vertex", "inner").distinct())
    active_blocks = blocks.join(seeds.select("block").distinct(), "block", "left_semi")
    return (
        active_blocks.groupBy("block")
        .cogroup(seeds.groupBy("block"))
        .applyInArrow(_find_nearest_sources_in_block, frontier.schema.toNullable())
    )


def _find_nearest_sources_in_block(links: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from ``seeds`` to find each vertex's nearest source, breaking ties by lowest ID."""
    neighbours, visited = defaultdict(list), {}
    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        neighbours[a].append(b)
        neighbours[b].append(a)
    queue = sorted(
        zip(*(seeds[name].to_pylist() for name in ("steps", "source", "vertex")))
    )
    while queue:
        steps, source, vertex = heapq.heappop(queue)
        visited.setdefault(vertex, (steps, source))
        for neighbour in neighbours.pop(vertex, ()):
            heapq.heappush(queue, (steps + 1, source, neighbour))
    return pa.table(
        [list(visited), *map(list, zip(*visited.values()))],
        names=["vertex", "steps", "source"],
    )
