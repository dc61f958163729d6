"""Jaccard similarity join on word shingles, using Chosen Path (Christiani, Pagh and Sivertsen 2018).

1. Convert each text to a set of shingles. Each distinct set becomes a *node* with a MinHash signature.
2. In each run, recursively partition the nodes by the values at sampled signature positions, so that similar
   sets tend to share a bucket. A bucket becomes a leaf once it is small, consists of similar sets, or reaches
   the maximum depth.
3. Compare all pairs in each small leaf using compact sketches. The number of runs is chosen so that a pair at
   the threshold shares a leaf with the target probability.
4. Verify the candidates exactly. Links are counted and classes merged in the task that finds them, so pairs
   are never materialized. In a large cluster of near-duplicates, sets that provably form a clique are counted
   without pairwise comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    make_span_hasher,
)
from ledgerloom.llm.cliques import clique_links, find_clique_members
from ledgerloom.llm.sketches import SIGNATURE_SIZE, similar_in_leaves, build_sketches
from ledgerloom.llm.tables import (
    join_facts,
    map_texts,
    doc_sort_key,
    stage_table,
    stage_small_table,
)
from ledgerloom.llm.tiles import compare_in_tiles, intersection_sizes
from ledgerloom.llm.words import not_space, split_words
from ledgerloom.operators.graph import components
from ledgerloom.operators.joins import flag_matches, lookup_join, union_tables

# Each level performs this many splits in one shuffle. A run has at most _PLANNED_LEVELS levels.
_STEPS_PER_LEVEL = 3
_PLANNED_LEVELS = 3

# Shuffling a set to one more bucket and deserializing it costs about this many pair comparisons.
_PAIRS_PER_MEMBER = 1024

# A text with more shingles than this counts as more than one row toward the block size.
_SHINGLES_PER_PLACE = 1024


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_size: int = 256,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``is_first`` for every row.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Text is lowercased and split on whitespace; a text with fewer words is a single
    shingle. ``n_links`` counts the linked documents, including exact duplicates. A class is a connected
    component, identified by its lowest document id. ``is_first`` flags the document with that id.

    Every link is verified on the full sets. A pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical sets always. Results are
    deterministic. Buckets are split while they hold more than ``leaf_size`` sets, and a task compares at most
    two blocks of ``block_size``.

    Null texts and texts without words have no links. Duplicate rows count as copies of each other and share
    the same ``is_first`` value. Null ids sort last. Long texts are not truncated, other columns are ignored,
    and empty input returns no rows. ``ordinal`` and ``variant`` are the join keys for ``drop_near_duplicates``.
    """
    minhash = partial(_compute_minhash, shingle_words)
    signatures = stage_table(
        map_texts(
            documents,
            minhash,
            "digest binary, size int, signature binary",
            ["doc_id", *_document_key_columns()],
        )
    )
    nodes = signatures.filter("size > 0").groupBy("digest", "size", "signature")
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("ordinal").alias("ordinal"))
    nodes = stage_table(nodes.withColumn("node", monotonically_increasing_id()))

    min_matches = _min_signature_matches(threshold, (1 - recall) / 10)
    candidates = _find_candidates(
        nodes, threshold, 0.9 * (1 - recall), leaf_size, min_matches
    )
    links = stage_table(
        _verify_candidates(
            _merged_buckets(candidates),
            nodes,
            documents,
            shingle_words,
            threshold,
            block_size,
        )
    )
    return _assign_classes(signatures, nodes, links)


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` class, preserving all columns."""
    representatives = stage_small_table(
        jaccard_join(documents, **options)
        .filter("is_first")
        .groupBy("ordinal", "variant")
        .count()
    )
    rows = join_facts(
        documents.select(struct("*").alias("row"), *_document_key_columns()),
        representatives,
        ["ordinal", "variant"],
    )
    if not representatives.filter("count > 1").isEmpty():
        rows = rows.dropDuplicates(["ordinal", "variant"])
    return rows.select("row.*")


def _document_key_columns() -> list[Column]:
    return [doc_sort_key(), xxhash64("text").alias("variant")]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(texts, not_space)
    lengths = np.diff(words.text_offsets)
    shingle_counts = np.maximum(lengths - size + 1, lengths > 0)
    starts = concat_ranges(words.text_offsets[:-1], shingle_counts)
    hashes = make_span_hasher(words.hashes())(
        starts, starts + np.repeat(np.minimum(lengths, size), shingle_counts)
    )
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts))
    )
    return [text_hashes[run_starts(text_hashes)] for text_hashes in sorted_hashes]


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.sha256(tokens).digest()[:16]


def _compute_minhash(shingle_words: int, texts: pa.Array) -> dict:
    """Compute the digest, size and MinHash signature of each text's shingle set.

    Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
    """
    multipliers = (
        mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sets = shingle_sets(texts, shingle_words)
    sizes = np.fromiter(map(len, sets), np.int32)
    tokens = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    min_hashes = np.zeros((len(sets), SIGNATURE_SIZE), np.uint64)
    min_hashes[sizes > 0] = np.transpose(
        [np.minimum.reduceat(tokens * factor, starts) for factor in multipliers]
    )
    signatures = to_binary_column(
        mix64(min_hashes).astype(np.uint16).reshape(-1),
        np.arange(len(sets) + 1) * SIGNATURE_SIZE,
    )
    return {"digest": list(map(_digest, sets)), "size": sizes, "signature": signatures}


def _decode_signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_byte_buffer(column)[0].view(np.uint16).reshape(-1, SIGNATURE_SIZE)


def _match_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching positions in the signatures of two sets."""
    size = SIGNATURE_SIZE
    return np.array(
        [
            comb(size, n) * similarity**n * (1 - similarity) ** (size - n)
            for n in range(size + 1)
        ]
    )


def _min_signature_matches(threshold: float, max_miss_rate: float) -> int:
    """Return the match count that a pair at the threshold fails to reach with probability at most ``max_miss_rate``."""
    return int(
        np.searchsorted(
            _match_probabilities(threshold).cumsum(), max_miss_rate, "right"
        )
    )


def miss_probability(threshold: float, depths: list[int]) -> float:
    """Return the probability that a pair at the threshold shares no path in any of the runs with these ``depths``.

    A pair's shared paths form a branching process, and this is its extinction probability.
    """
    match_rates = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    extinction_probs = [np.zeros(SIGNATURE_SIZE + 1)]
    for _ in range(max(depths, default=0)):
        failure_prob = 1 - match_rates * (1 - extinction_probs[-1])
        extinction_probs.append(
            failure_prob**min_branches * (1 - extra_branch_prob * (1 - failure_prob))
        )
    return float(
        (
            _match_probabilities(threshold)
            * np.prod([extinction_probs[depth] for depth in depths], axis=0)
        ).sum()
    )


def _find_candidates(
    nodes: DataFrame,
    threshold: float,
    max_miss_rate: float,
    leaf_size: int,
    min_matches: int,
) -> DataFrame:
    """Return the candidates from all levels of all runs.

    The required number of runs grows exponentially with depth, and buckets of heavily overlapping texts
    shrink slowly. All runs therefore use the same bounded depth, regardless of corpus or cluster size.
    """
    depth = _PLANNED_LEVELS * _STEPS_PER_LEVEL
    num_runs = next(
        num_runs
        for num_runs in count(1)
        if miss_probability(threshold, [depth] * num_runs) <= 0.9 * max_miss_rate
    )
    return union_tables(
        _candidates_by_level(
            nodes.select("node", "signature"),
            range(num_runs),
            threshold,
            leaf_size,
            min_matches,
        )
    )


def _candidates_by_level(
    nodes: DataFrame, runs: range, threshold: float, leaf_size: int, min_matches: int
) -> Iterator[DataFrame]:
    """Yield the ``node``, ``bucket`` and ``root`` of the candidates at each level.

    A candidate is a set estimated to be similar to another set in its leaf. Bucket ids are derived from their
    members, so identical buckets are verified only once. The first pass only counts the sets per path, because
    nearly all paths have few sets.

    Splitting does not shrink a bucket of similar sets, so a large bucket also becomes a leaf if a randomly
    sampled pair is similar, or at the last level. All its members become candidates without a sketch comparison.
    """
    active_paths = nodes.withColumn("paths", lit(list(runs)).cast("array<long>"))
    for level in range(1, _PLANNED_LEVELS + 1):
        paths = active_paths.mapInArrow(
            partial(_extend_paths, threshold),
            "node long, path long, probe long, sketch binary",
        )
        oversized_paths = stage_small_table(
            paths.groupBy("path")
            .count()
            .filter(col("count") > leaf_size)
            .select("path")
        )
        candidates = stage_table(
            similar_in_leaves(
                join_facts(paths, oversized_paths, "path", "left_anti"), min_matches
            )
        )
        if oversized_paths.isEmpty():
            yield candidates
            return
        members = stage_table(
            join_facts(paths.drop("sketch"), oversized_paths, "path", "left_semi")
        )
        large_buckets = stage_small_table(
            _large_buckets(members, min_matches, is_last=level == _PLANNED_LEVELS)
        )
        members = stage_table(join_facts(members.drop("probe"), large_buckets, "path"))
        yield candidates.unionByName(
            members.filter("is_leaf").select(*candidates.columns)
        )
        if large_buckets.filter("NOT is_leaf").isEmpty():
            return
        remaining_paths = (
            members.filter("NOT is_leaf")
            .groupBy("node")
            .agg(collect_list("path").alias("paths"))
        )
        active_paths = nodes.join(stage_small_table(remaining_paths), "node")


def _large_buckets(members: DataFrame, min_matches: int, is_last: bool) -> DataFrame:
    """Compute ``bucket``, ``root`` and ``is_leaf`` for each ``path`` in ``members``."""
    sample_key = xxhash64("probe", "path")
    # Probe bits differ at about half of the positions where the signatures differ.
    similarity = (
        1
        - bit_count(min_by("probe", sample_key).bitwiseXOR(max_by("probe", sample_key)))
        / 32
    )
    return members.groupBy("path").agg(
        bit_xor(xxhash64("node")).alias("bucket"),
        F.min("node").alias("root"),
        (lit(is_last) | (similarity >= min_matches / SIGNATURE_SIZE)).alias("is_leaf"),
    )


def _extend_paths(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend each path by one level.

    A path's hash samples ``1 / threshold`` signature positions on average, the same for every node on that path.
    """
    for batch in batches:
        signatures = _decode_signatures(batch["signature"])
        rows = segment_ids(
            lengths_to_offsets(batch["paths"].value_lengths().to_numpy())
        )
        paths = batch["paths"].flatten().to_numpy().view(np.uint64)
        for _ in range(_STEPS_PER_LEVEL):
            seeds = mix64(paths + 1)
            fanout = (1 / threshold + (seeds >> 11) / 2.0**53).astype(np.int64)
            branch_hashes = mix64(
                np.repeat(seeds, fanout)
                + concat_ranges(np.ones_like(fanout), fanout).astype(np.uint64)
            )
            rows = np.repeat(rows, fanout)
            paths = mix64(
                branch_hashes + signatures[rows, branch_hashes % SIGNATURE_SIZE]
            )
        probes = np.packbits(signatures[:, :64] & 1, axis=1).view(np.int64).ravel()
        columns = [
            batch["node"].take(rows),
            paths.view(np.int64),
            probes[rows],
            build_sketches(signatures).take(rows),
        ]
        yield pa.record_batch(columns, names=["node", "path", "probe", "sketch"])


def _merged_buckets(candidates: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``buckets`` for exact verification.

    Near-duplicates share many leaves. If comparing a whole connected component of candidates costs no more than
    comparing its leaves separately, the leaves are merged into one bucket so that each set is shuffled only once.
    """
    groups = components(candidates.selectExpr("node AS member", "root AS token")).toDF(
        "node", "group"
    )
    node_buckets = stage_small_table(candidates.select("node", "bucket").distinct())
    leaves = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("node"), _comparison_cost(F.count("*")).alias("apart")
    )
    costs = union_tables(
        [lookup_join(leaves, groups, "node", "inner").select("group", "apart"), groups]
    ).groupBy("group")
    costs = costs.agg(
        (_comparison_cost(F.count("node")) <= F.sum("apart")).alias("as_one")
    )
    members = lookup_join(groups, stage_small_table(costs.filter("as_one")), "group")
    unmerged = node_buckets.join(members.filter("as_one IS NULL"), "node", "left_semi")
    merged = members.filter("as_one").select("node", array("group").alias("buckets"))
    return merged.unionByName(
        unmerged.groupBy("node").agg(collect_set("bucket").alias("buckets"))
    )


def _comparison_cost(member_count: Column) -> Column:
    """Estimate the cost of verifying a bucket of ``member_count`` sets, measured in pair comparisons."""
    return member_count.cast("double") * (member_count + _PAIRS_PER_MEMBER)


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    block_size: int,
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, shingle_words)
        return {
            "digest": list(map(_digest, sets)),
            "tokens": [tokens.tobytes() for tokens in sets],
        }

    def find_links(left: pa.Table, right: pa.Table) -> np.ndarray:
        sets = [
            [np.frombuffer(tokens, np.int64) for tokens in side["tokens"].to_pylist()]
            for side in (left, right)
        ]
        overlap = intersection_sizes(*sets)
        is_similar = (
            overlap
            / (
                np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
                - overlap
            )
            >= threshold
        )
        # Count a pair that shares several buckets only in the one with the lowest id.
        bucket = left["bucket"][0].as_py()
        lower_buckets = [
            [ids[ids < bucket] for ids in map(np.array, side["buckets"].to_pylist())]
            for side in (left, right)
        ]
        return is_similar & (intersection_sizes(*lower_buckets) == 0)

    candidates = stage_small_table(candidates.join(nodes.drop("signature"), "node"))
    candidate_texts = join_facts(
        documents.select(doc_sort_key(), "text"),
        candidates.select("ordinal"),
        "ordinal",
        "left_semi",
    )
    sets = map_texts(
        candidate_texts, compute_shingles, "digest binary, tokens binary", []
    ).dropDuplicates(["digest"])
    members = stage_table(sets.join(candidates, "digest").drop("digest", "ordinal"))
    members = members.withColumn("bucket", explode("buckets"))
    members = members.withColumn(
        "load", greatest(col("size") / _SHINGLES_PER_PLACE, lit(1)) / block_size
    )
    # A clique counts all of its pairs, so restrict each set to its lowest bucket to avoid double counting.
    cliques = find_clique_members(
        members.filter(col("bucket") == array_min("buckets")), threshold
    )
    members = flag_matches(members, cliques.select("bucket", "node"), "settled")
    return compare_in_tiles(members, find_links).unionByName(clique_links(cliques))


def _assign_classes(
    signatures: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    groups = components(links.selectExpr("node AS member", "root AS token")).toDF(
        "node", "group"
    )
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_nodes = stage_small_table(
        nodes.select("node", "ordinal").join(groups, "node").join(link_counts, "node")
    )
    labels = linked_nodes.groupBy("group").agg(
        F.min("ordinal").alias("name"), min_by("node", "ordinal").alias("head")
    )
    labeled_nodes = nodes.drop("signature", "size").join(
        lookup_join(linked_nodes.drop("ordinal"), labels, "group", "inner"),
        "node",
        "left",
    )
    class_lookup = labeled_nodes.select(
        "digest",
        coalesce("name", "ordinal").alias("name"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        (coalesce("head", "node") == col("node")).alias("is_head"),
    )
    rows = lookup_join(signatures, class_lookup.filter("n_links > 0"), "digest")
    class_label = coalesce("name", "ordinal")
    return rows.select(
        "doc_id",
        when(class_label == col("ordinal"), col("doc_id"))
        .otherwise(class_label)
        .alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        ((class_label == col("ordinal")) & coalesce("is_head", lit(True))).alias(
            "is_first"
        ),
        "ordinal",
        "variant",
    )
