"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

An extra coordinate maps all items onto a sphere, where maximising the inner product is equivalent
to minimising Euclidean distance (Bachrach et al., 2014). Each item shard has its own hash tables,
so a skewed bucket is spread across all tasks. Candidates from all tables are merged and reranked by
their exact inner product with the query.
"""

import logging
import math
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from trialmill.llm.multiprobe import HashFamily, LshSettings, HashTables
from trialmill.llm.sampling import sample_by_hash
from trialmill.llm.top_products import search_exact_top_k
from trialmill.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    as_matrix,
    limit_duplicate_vectors,
    search_tiles,
    get_valid_vectors,
)
from trialmill.sources.scratch import materialize, materialize_steps

log = logging.getLogger(__name__)

# Tuning grid of (hashes per table, slot width). The last pair retrieves every item.
_HASH_PARAM_GRID = [*product((6, 10, 14), (0.5, 1.0, 2.0, 3.0, 4.0)), (1, 64.0)]
_MAX_PROBES = 256
# Time to probe a bucket, relative to the time to score a candidate.
_PROBE_COST = 0.25
_QUERIES_PER_BATCH = 64


def nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    tables: int = 16,
    sample_queries: int = 128,
    settings: LshSettings | None = None,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding` columns. Unless `settings` is given, an exact search
    over all items first computes ground truth for up to `sample_queries` queries, and the cheapest
    settings that reach `recall` on that sample are used. Every item is indexed, and bucket sizes
    are not capped. A query whose probes return fewer than `k` items falls back to exact search.

    Ties are broken by lowest `vec_id`, and an item with the query's own id is excluded. Rows with a
    null id, a null or zero vector, or null or non-finite components are dropped. Shorter vectors
    are zero-padded, and duplicate ids count once. Other columns are ignored, and empty input
    returns no rows.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        if dict(df.select("embedding").toDF("own").dtypes)["own"] != "array<float>":
            df = df.withColumn("embedding", col("embedding").cast("array<double>"))
        return materialize(get_valid_vectors(df).filter("norm > 0"), "vectors")

    def run_search() -> DataFrame:
        valid_items = prepare_vectors(items)
        valid_queries = prepare_vectors(queries)
        agg_exprs = count("*"), F.max("norm"), F.max(size("embedding"))
        n_items, radius, width = valid_items.agg(*agg_exprs).first()
        transform = _UnitSphereTransform(radius or 1.0, width or 1)
        n_shards = max(math.ceil(n_items / shard_rows), 1)
        query_sample = sample_by_hash(valid_queries, sample_queries, "vec_id")
        resolved_settings = settings or _tune_lsh_settings(
            valid_items, query_sample, transform, k, recall, tables, n_items / n_shards
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _probe_shard(shard, block, transform, resolved_settings, k)

        shard_id = pmod(xxhash64(lit("shard"), "vec_id"), lit(n_shards))
        all_shard_ids = sequence(lit(0), lit(n_shards - 1))
        n_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
        sharded_items = valid_items.withColumn("shard", shard_id)
        results = search_tiles(
            sharded_items,
            valid_queries,
            all_shard_ids,
            n_blocks,
            search_shard,
            k,
            "double",
        )
        return _fill_with_exact_search(
            materialize(results, "neighbours"), valid_items, valid_queries, k
        )

    return materialize_steps(items.sparkSession, "neighbours", run_search)


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground truth (`query_id`, `vec_id`) pairs found; 1 if none exist."""
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    n_hits, n_pairs = joined.agg(count("hit"), count("*")).first()
    return n_hits / n_pairs if n_pairs else 1.0


class _UnitSphereTransform:
    """Maps items and queries to unit vectors, so larger inner products give smaller distances."""

    def __init__(self, radius: float, width: int):
        self.radius, self.width = radius, width

    def items(self, rows: pa.Table) -> np.ndarray:
        extra_dim = np.sqrt(
            np.maximum(1 - (rows["norm"].to_numpy() / self.radius) ** 2, 0)
        )
        return np.column_stack(
            [as_matrix(rows["embedding"], self.width) / self.radius, extra_dim]
        )

    def queries(self, rows: pa.Table) -> np.ndarray:
        normalized = (
            as_matrix(rows["embedding"], self.width) / rows["norm"].to_numpy()[:, None]
        )
        return np.column_stack([normalized, np.zeros(len(rows))])


def _tune_lsh_settings(
    items: DataFrame,
    query_sample: DataFrame,
    transform: _UnitSphereTransform,
    k: int,
    recall: float,
    tables: int,
    shard_rows: float,
) -> LshSettings:
    """Return the settings that reach `recall` on the sample at least cost per query and shard."""
    # Safe to broadcast and collect: the sample size is bounded, with at most k results per query.
    ground_truth = broadcast(
        search_exact_top_k(items, query_sample, k).select("query_id", "vec_id")
    )
    neighbours = items.join(ground_truth, "vec_id").toArrow()
    neighbours = neighbours.sort_by(
        [("query_id", "ascending"), ("vec_id", "ascending")]
    )
    if not len(neighbours):
        return LshSettings(tables, *_HASH_PARAM_GRID[-1], probes=1)
    queries = query_sample.toArrow().sort_by("vec_id")
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
    )
    query_points = transform.queries(queries)
    neighbour_points = transform.items(neighbours)
    random_points = np.resize(
        transform.items(
            sample_by_hash(items, len(neighbour_points), "vec_id").toArrow()
        ),
        neighbour_points.shape,
    )

    trials = []
    for n_hashes, width in _HASH_PARAM_GRID:
        settings = LshSettings(tables, n_hashes, width, _MAX_PROBES)
        family = HashFamily(settings, transform.width + 1)
        probes = family.probes(query_points)
        required_probes = _count_required_probes(
            probes, query_indices, family.keys(neighbour_points)
        )
        n_probes = np.quantile(required_probes, recall, method="higher")
        if n_probes <= _MAX_PROBES:
            scan_fraction = np.mean(
                _count_required_probes(
                    probes, query_indices, family.keys(random_points)
                )
                <= n_probes
            )
            cost = scan_fraction * shard_rows + _PROBE_COST * tables * n_probes
            sample_recall = np.mean(required_probes <= n_probes)
            trials.append(
                (
                    cost,
                    replace(settings, probes=int(n_probes)),
                    sample_recall,
                    scan_fraction,
                )
            )
    _, *best = min(trials, key=lambda trial: trial[0])
    log.info("%s: recall %.3f on the sample, scoring %.3f of the items", *best)
    return best[0]


def _count_required_probes(
    probes: np.ndarray, query_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Count the probes per table each query needs to find its item; `_MAX_PROBES + 1` if missed."""
    hits = np.array(
        [
            (probes[i] == item_keys[:, None]).any(axis=0)
            for i, item_keys in zip(query_indices, keys)
        ]
    )
    return np.where(hits.any(axis=1), hits.argmax(axis=1), _MAX_PROBES) + 1


def _probe_shard(
    shard: pa.Table,
    block: pa.Table,
    transform: _UnitSphereTransform,
    settings: LshSettings,
    k: int,
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"], transform.width)
    indexed_rows = limit_duplicate_vectors(ids, vectors, k + 1)
    ids = ids[indexed_rows]
    vectors = vectors[indexed_rows]
    family = HashFamily(settings, transform.width + 1)
    tables = HashTables(family.keys(transform.items(shard)[indexed_rows]))

    results = []
    for start in range(0, len(block), _QUERIES_PER_BATCH):
        queries = block.slice(start, _QUERIES_PER_BATCH)
        query_vectors = as_matrix(queries["embedding"], transform.width)
        probes = family.probes(transform.queries(queries))
        for query_id, query_vector, query_probes in zip(
            queries["vec_id"].to_pylist(), query_vectors, probes
        ):
            candidates = tables.rows_in(query_probes)
            candidates = candidates[ids[candidates] != query_id]
            scores = np.einsum(
                "ij,j->i", vectors.take(candidates, axis=0), query_vector
            )
            if len(candidates) > k:
                meets_cutoff = scores >= np.partition(scores, -k)[-k]
                candidates = candidates[meets_cutoff]
                scores = scores[meets_cutoff]
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _fill_with_exact_search(
    results: DataFrame, items: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    complete_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti"), "queries"
    )
    if incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "semi").unionByName(
        search_exact_top_k(items, incomplete_queries, k)
    )
