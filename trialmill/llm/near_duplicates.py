"""Near-duplicate detection using a chosen-path set similarity join (Christiani et al., 2018).

Each node of a random tree uses its hash to select about 1 / threshold positions of the MinHash
signature, and routes each document to the child for its token at each position. Similar documents
therefore tend to share a node at any depth, while dissimilar ones quickly diverge. Small nodes are
compared exhaustively on their full shingle sets, large nodes are split further, and independent
trees raise the recall.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    first,
    lit,
    struct,
    xxhash64,
)

from trialmill.llm.arrays import GOLDEN_RATIO_64, mix64, pack, unpack
from trialmill.llm.collisions import Entries, find_shared_buckets
from trialmill.llm.columns import unique_column_name
from trialmill.llm.linking import cluster_similar_sets
from trialmill.llm.shingles import FINGERPRINT_COLUMNS, SETS_SCHEMA, ShingleSets
from trialmill.llm.sieve import prefilter_by_keys, split_by_key_filter
from trialmill.llm.texts import Phrases, Words, rebatch_by_bytes
from trialmill.operators.joins import lookup_join
from trialmill.sources.scratch import materialize, materialize_steps

SIGNATURE_TOKENS = 256
_SETS_PER_BATCH = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 512,
    depths: Sequence[int] = (6, 9, 12),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `group_size` for each row.

    Documents are linked if their shingle sets, after ASCII lowercasing, have a Jaccard similarity
    of at least `threshold`. `component_id` is the lowest id in the connected component, and that
    document is marked `kept`. A pair exactly at the threshold is found with probability at least
    `recall`, and more similar pairs are far less likely to be missed. Node sizes are checked at
    `depths`: a node with more than `leaf_size` sets is expanded to the next depth, or compared in
    blocks after the last one.

    A null text or one with no words has no shingles and is never linked. A text shorter than a
    shingle counts as one shingle, and long texts are not truncated. Duplicate rows all get the same
    result. `component_id` is null only if every id in the group is null. `row_key` distinguishes
    rows with null or duplicate ids, and `keeper` is the lowest `row_key` in the group. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    def build_groups() -> DataFrame:
        sketches = materialize(_compute_sketches(docs, shingle_words), "sketches")
        unique_sets = materialize(_deduplicate_sets(sketches), "sets")
        n_trees = trees_for_recall(threshold, recall, depths[-1])
        leaves = _assign_leaf_buckets(
            unique_sets, threshold, n_trees, leaf_size, depths
        )
        candidate_keys = unique_sets.join(
            leaves.select("key").distinct(), "key", "semi"
        ).select("row_key")
        sets = _compute_full_sets(
            _with_row_key(docs), materialize(candidate_keys, "wanted"), shingle_words
        )
        return _label_documents(
            sketches,
            unique_sets,
            cluster_similar_sets(leaves, sets, threshold, leaf_size),
        )

    return materialize_steps(docs.sparkSession, "near-duplicates", build_groups)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all of its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest id is kept exactly once, even if it is duplicated. Documents with no
    words are all kept. Rows that are guaranteed to be kept are not shuffled.
    """
    groups = find_near_duplicate_groups(docs, **options)
    key_col = unique_column_name(docs)
    decisions = groups.groupBy(col("row_key").alias(key_col)).agg(
        bool_or(col("row_key") == col("keeper")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicate_keys = materialize(
        decisions.filter("n_rows > 1 OR NOT stays"), "contested"
    )
    candidates, passthrough = split_by_key_filter(
        docs.withColumn(key_col, _row_key()), duplicate_keys, key_col
    )
    deduplicated = candidates.dropDuplicates([key_col]).join(
        duplicate_keys.filter("NOT stays"), key_col, "anti"
    )
    return passthrough.drop(key_col).union(deduplicated.drop(key_col))


def trees_for_recall(threshold: float, recall: float, depth: int) -> int:
    """Return the number of trees needed to reach `recall` for a pair at the threshold.

    The pair is found if it shares a node at `depth`. Its shared nodes form a branching process,
    whose survival probability is averaged over the binomial number of matching signature tokens.
    """
    n_matches = np.arange(SIGNATURE_TOKENS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_TOKENS, count)) for count in n_matches]
    )
    pmf = (
        binomial_coeffs
        * threshold**n_matches
        * (1 - threshold) ** (SIGNATURE_TOKENS - n_matches)
    )
    n_branches, p_extra_branch = divmod(1 / threshold, 1)
    p_extinct = np.zeros(len(n_matches))
    for _ in range(depth):
        p_child_fails = 1 - n_matches / SIGNATURE_TOKENS * (1 - p_extinct)
        p_extinct = p_child_fails**n_branches * (
            1 - p_extra_branch + p_extra_branch * p_child_fails
        )
    if pmf[0] >= 1 - recall:
        raise ValueError(
            f"no number of trees reaches recall {recall} at threshold {threshold}"
        )
    n_trees = 1
    while pmf @ p_extinct**n_trees > 1 - recall:
        n_trees += 1
    return n_trees


def _row_key() -> Column:
    """Build a row key that disambiguates null or duplicate ids and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(2**63 - 1)).alias("id"),
        xxhash64(doc_id, "text").alias("hash"),
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), "text", _row_key()).toDF(
        "doc_id", "text", "row_key"
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    words = Words(pc.ascii_lower(texts))
    return ShingleSets(
        Phrases(words), words.bounds[:-1], words.bounds[1:], shingle_words
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches):
        for batch in rebatch_by_bytes(batches):
            sets = _build_shingle_sets(batch["text"], shingle_words)
            tokens = sets.minhashes(SIGNATURE_TOKENS).astype(np.uint16).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": sets.sizes,
                    **sets.fingerprints(),
                    "signature": pack(
                        tokens, np.arange(len(batch) + 1) * SIGNATURE_TOKENS
                    ),
                }
            )

    return _with_row_key(docs).mapInArrow(
        sketch_batches,
        "doc_id long, row_key struct<id: long, hash: long>, n_shingles long,"
        " key long, check long, signature binary",
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter("n_shingles > 0")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            first("signature").alias("signature"),
        )
    )


def _compute_full_sets(
    docs: DataFrame, candidate_keys: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches):
        for batch in rebatch_by_bytes(batches):
            yield _build_shingle_sets(batch["text"], shingle_words).as_batch()

    candidate_docs = prefilter_by_keys(docs, candidate_keys, "row_key").join(
        candidate_keys, "row_key", "semi"
    )
    return candidate_docs.select("text").mapInArrow(shingle_batches, SETS_SCHEMA)


def _assign_leaf_buckets(
    unique_sets: DataFrame,
    threshold: float,
    n_trees: int,
    leaf_size: int,
    depths: Sequence[int],
) -> DataFrame:
    """Return the `bucket` and `key` of the sets in each leaf node."""
    signatures = unique_sets.select("key", "signature")
    roots = mix64(np.arange(1, n_trees + 1, dtype=np.uint64)).view(np.int64).tolist()
    frontier = signatures.withColumn("nodes", lit(roots))
    n_paths = unique_sets.count() * n_trees
    current_depth = 0
    leaves = []
    for depth in depths:
        expand = partial(
            _expand_paths, levels=depth - current_depth, threshold=threshold
        )
        nodes = find_shared_buckets(
            frontier, expand, n_paths / threshold ** (depth - current_depth)
        )
        nodes = materialize(nodes, "nodes")
        current_depth = depth
        if depth == depths[-1]:
            break
        large_nodes = nodes.groupBy("bucket").count().filter(col("count") > leaf_size)
        large_nodes = materialize(large_nodes, "large-nodes")
        if not (n_paths := large_nodes.agg(F.sum("count")).first()[0]):
            break
        leaves.append(nodes.join(large_nodes, "bucket", "anti"))
        paths = nodes.join(large_nodes, "bucket", "semi").groupBy("key")
        frontier = signatures.join(
            paths.agg(collect_list("bucket").alias("nodes")), "key"
        )
    return (
        materialize(reduce(DataFrame.unionByName, leaves, nodes), "leaves")
        if leaves
        else nodes
    )


def _expand_paths(batches, levels: int, threshold: float) -> Entries:
    """Extend each set's chosen paths by `levels` levels, starting from its current `nodes`."""
    n_branches, p_extra_branch = divmod(1 / threshold, 1)
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(_SETS_PER_BATCH)
    ):
        tokens = unpack(batch["signature"], np.uint16)[0]
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        rows = pc.list_parent_indices(batch["nodes"]).to_numpy()
        for _ in range(levels):
            has_extra_branch = (nodes >> 32) < int(p_extra_branch * 2**32)
            parents = [nodes] * int(n_branches) + [nodes[has_extra_branch]]
            edges = mix64(
                np.concatenate([hashes + 1 + i for i, hashes in enumerate(parents)])
            )
            rows = np.concatenate([rows] * int(n_branches) + [rows[has_extra_branch]])
            chosen_tokens = tokens[
                rows * SIGNATURE_TOKENS + (edges % SIGNATURE_TOKENS).view(np.int64)
            ]
            nodes = mix64(edges + chosen_tokens * GOLDEN_RATIO_64)
        yield nodes, batch["key"].to_numpy()[rows]


def _label_documents(
    sketches: DataFrame, unique_sets: DataFrame, components: DataFrame
) -> DataFrame:
    agg_cols = ["doc_id", "row_key", "copies"]
    sets = unique_sets.select(*FINGERPRINT_COLUMNS, *agg_cols)
    linked = sets.join(components, FINGERPRINT_COLUMNS)
    stats = linked.groupBy("component").agg(
        F.min("doc_id"), F.min("row_key"), F.sum("copies")
    )
    linked_labels = lookup_join(
        components, stats.toDF("component", *agg_cols), ["component"], "left"
    )
    labels = (
        sets.join(components, FINGERPRINT_COLUMNS, "anti")
        .unionByName(linked_labels.drop("component"))
        .toDF(*FINGERPRINT_COLUMNS, "lowest", "keeper", "copies")
    )
    component_id = coalesce("lowest", "doc_id")
    return lookup_join(
        sketches.drop("signature"), labels, FINGERPRINT_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        coalesce("copies", lit(1)).alias("group_size"),
        "row_key",
        coalesce("keeper", "row_key").alias("keeper"),
    )
