"""Cluster buckets of candidate sets into connected components by exact Jaccard similarity.

Candidate pairs are never materialized. Buckets with the same minimum set key (the pivot) are merged
into one candidate group (`home`), whose sets are compared in tiles of bounded size. Within a tile,
one matrix product gives all exact intersection sizes, and the task emits only a spanning forest. A
group too large for one tile is first compared with its pivot block by block, which links large
numbers of near-duplicates in linear time. Only the sets left outside the group's largest component
are then compared with all the others, so no edge between two components is missed.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from trialmill.llm.arrays import run_bounds, unpack, iter_sorted_groups
from trialmill.llm.shingles import FINGERPRINT_COLUMNS
from trialmill.operators.components import assign_node_ids, connected_components
from trialmill.operators.joins import lookup_join, get_shuffle_partitions
from trialmill.sources.scratch import materialize, materialize_steps

# Target number of sets per block. Blocks hold fewer if the sets average over 1,000 shingles.
SETS_PER_BLOCK = 512
_BYTES_PER_SET = 8_000
_COLUMNS_PER_BATCH = 4_096
_EDGES_PER_BATCH = 50_000


def cluster_similar_sets(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the `FINGERPRINT_COLUMNS` and `component` of every set linked to another set.

    `members` maps each `bucket` to the `key` of its sets, and `sets` holds the full shingle sets.
    Sets that share a bucket and have a Jaccard similarity of at least `threshold` always end up in
    the same component. Pairs below the threshold are never linked directly.
    """
    build_components = partial(
        _find_components, members, sets, Fraction(str(threshold)), block_sets
    )
    return materialize_steps(members.sparkSession, "groups", build_components)


def _find_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    slots = greatest(octet_length("shingles") / _BYTES_PER_SET, lit(1))
    block_fraction = least(slots / block_sets, lit(1))
    sets = assign_node_ids(
        sets.dropDuplicates(FINGERPRINT_COLUMNS).withColumn("share", block_fraction)
    )
    nodes = sets.drop("shingles")

    pivots = members.groupBy("bucket").agg(F.min("key").alias("home"))
    group_keys = (
        lookup_join(members, pivots, ["bucket"], "left")
        .select("home", "key")
        .distinct()
    )
    candidates = lookup_join(group_keys, nodes, ["key"])
    blocks = _assign_blocks(
        candidates.withColumn("is_outer", col("key") == col("home"))
    )
    edges = materialize(_compare_blocks(blocks, sets, threshold), "links")
    components = connected_components(edges)

    multi_tile_groups = blocks.filter("n_inner > 1").select("home", *nodes.columns)
    if not multi_tile_groups.isEmpty():
        merged = lookup_join(multi_tile_groups, components, ["node"], "left")
        merged = merged.withColumn("node", coalesce("component", "node")).drop(
            "component"
        )
        blocks = _assign_blocks(_regroup_by_largest_component(merged))
        cross_component_edges = materialize(
            _compare_blocks(blocks, sets, threshold), "links"
        )
        if not cross_component_edges.isEmpty():
            components = connected_components(edges.union(cross_component_edges))
    return nodes.join(components, "node").select(*FINGERPRINT_COLUMNS, "component")


def _regroup_by_largest_component(candidates: DataFrame) -> DataFrame:
    """Re-key the groups that span multiple components (`node`) by their largest component."""
    sizes = candidates.groupBy("home", "node").count()
    mixed_groups = (
        sizes.groupBy("home")
        .agg(
            max_by("node", struct("count", "node")).alias("main"), count("*").alias("n")
        )
        .filter("n > 1")
    )
    rekeyed = lookup_join(candidates, mixed_groups, ["home"]).withColumn(
        "home", col("main")
    )
    deduplicated = rekeyed.select(*candidates.columns).distinct()
    return deduplicated.withColumn("is_outer", col("node") != col("home"))


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each group into `n_outer` blocks of outer sets, then `n_inner` of the rest."""
    candidates = materialize(candidates, "residents")
    is_outer = col("is_outer")
    block_counts = candidates.groupBy("home").agg(
        ceil(F.sum(when(is_outer, col("share")))).alias("n_outer"),
        ceil(F.sum(when(~is_outer, col("share")))).alias("n_inner"),
    )
    row_hash = xxhash64("home", "key")
    block = when(is_outer, pmod(row_hash, "n_outer")).otherwise(
        col("n_outer") + pmod(row_hash, "n_inner")
    )
    assigned = lookup_join(candidates, block_counts, ["home"], "left").withColumn(
        "block", block
    )
    return materialize(assigned, "blocks")


def _compare_blocks(
    blocks: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the edges of a spanning forest of each tile's similarity graph.

    A tile is a pair of blocks from the same group, at least one of which is an outer block.
    """
    n_partners = col("n_outer") + when(col("is_outer"), col("n_inner")).otherwise(0)
    partners = array_remove(sequence(lit(0), n_partners - 1), col("block"))
    tiles = transform(
        partners,
        lambda other: xxhash64("home", least("block", other), col("block") + other),
    )

    def compute_tile_edges(batches):
        edges: set[tuple[int, int]] = set()
        for tile in iter_sorted_groups(batches, "tile"):
            nodes = tile["node"].to_numpy()
            roots = nodes[
                _find_component_roots(
                    _build_adjacency_matrix(
                        *unpack(tile["shingles"], np.uint64), threshold
                    )
                )
            ]
            edges.update(
                zip(nodes[nodes != roots].tolist(), roots[nodes != roots].tolist())
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.record_batch(list(zip(*edges)), ["node", "other"])
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), ["node", "other"])

    return (
        lookup_join(
            blocks,
            sets.select(*FINGERPRINT_COLUMNS, "shingles"),
            FINGERPRINT_COLUMNS,
            "left",
        )
        .select("node", "shingles", explode(tiles).alias("tile"))
        .repartition(get_shuffle_partitions(sets), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compute_tile_edges, "node long, other long")
    )


def _build_adjacency_matrix(
    values: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of pairs that meet the Jaccard threshold, compared as integers."""
    sizes = np.diff(bounds)
    order = np.argsort(values)
    counts = np.diff(run_bounds(values[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][np.repeat(counts > 1, counts)]
    shared_counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)

    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for offset in range(0, len(shared_counts), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, len(shared_counts) - offset)
        start, end = columns.searchsorted([offset, offset + width])
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[rows[start:end], columns[start:end] - offset] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, by breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
