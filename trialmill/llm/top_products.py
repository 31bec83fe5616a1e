"""Exact maximum inner product search with norm buckets (LEMP; Teflioudi et al., 2015).

An inner product is two norms times a cosine. Within a bucket of similar norms, a query's current
k-th best score therefore gives a cosine threshold. Above 1 the bucket is skipped, a high threshold
allows coordinate-based pruning, and otherwise vectors are pruned by norm only.

Shards are also range-partitioned by norm. Each query is first scored against the highest-norm
vectors, then routed only to the shards that could improve on those results.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from trialmill.llm.arrays import concat_ranges, run_bounds
from trialmill.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    as_matrix,
    limit_duplicate_vectors,
    search_tiles,
    get_valid_vectors,
)
from trialmill.sources.scratch import materialize

# Maximum ratio between norms in a bucket, unless the bucket would have too few rows.
_LENGTH_RATIO = 1.1
_BUCKET_ROWS = range(32, 1_024)
_FOCUS_COORDINATES = 4
# Try coordinate pruning above this cosine, and use it if at most this fraction of rows remains.
_NARROW_COSINE = 0.8
_NARROW_SHARE = 0.25
# Relative tolerance for bounds and filters, so rounding errors never prune a top-k result.
_EPSILON = 1e-9
_QUERY_BATCH_SIZE = 1_024
_PAIR_BATCH_SIZE = 8_192


def top_products(
    items: DataFrame, queries: DataFrame, k: int = 10, **sizes: int
) -> DataFrame:
    """Return each query's top `k` items by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. Scores are exact longs, clamped on overflow, if both
    have integer embeddings, and doubles otherwise. Ties are broken by lowest `vec_id`. Items with
    the query's own id are excluded. If fewer than `k` items are available, all are returned.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Zero vectors
    are kept, shorter vectors are zero-padded, and duplicate ids count once. Other columns are
    ignored, and an empty input returns no rows. `sizes` is forwarded to `search_exact_top_k`.
    """
    items = materialize(get_valid_vectors(items), "items")
    return search_exact_top_k(items, get_valid_vectors(queries), k, **sizes)


def search_exact_top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed_rows: int = 1_024,
) -> DataFrame:
    """Run the `top_products` search on inputs prepared by `get_valid_vectors`.

    Every task receives `seed_rows` of the highest-norm items to set initial score thresholds.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (items, queries)
    ]
    is_integral = all(
        isinstance(data_type, IntegralType) for data_type in element_types
    )
    items, max_norms, width = _shard_by_norm(items, shard_rows)
    seeds = (
        items.filter("shard = 0")
        .orderBy(desc("norm"), "vec_id")
        .limit(seed_rows)
        .toArrow()
    )

    def add_pruning_bounds(batches):
        seed_index = _ShardIndex(seeds, width, k, is_integral)
        for batch in batches:
            thresholds = seed_index.search(batch, np.full(len(batch), -np.inf))[1]
            min_norms = _min_required_norm(thresholds, batch["norm"].to_numpy())
            n_shards = np.searchsorted(-max_norms, -min_norms, side="right")
            yield batch.append_column("floor", thresholds).append_column(
                "reach", n_shards
            )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _ShardIndex(shard, width, k, is_integral).search(
            block, block["floor"].to_numpy()
        )[0]

    schema = f"{queries.schema.toDDL()}, floor double, reach long"
    queries = materialize(queries.mapInArrow(add_pruning_bounds, schema), "queries")
    n_queries, max_shards = queries.agg(F.count("*"), F.max("reach")).first()
    return search_tiles(
        items.filter(col("shard") < (max_shards or 0)),
        queries.filter("reach > 0"),
        sequence(lit(0), col("reach") - 1),
        max(math.ceil(n_queries / block_rows), 1),
        search_shard,
        k,
        "long" if is_integral else "double",
    )


def _norm_bucket() -> Column:
    return floor(log(_LENGTH_RATIO, greatest("norm", lit(1e-300))))


def _shard_by_norm(
    items: DataFrame, shard_rows: int
) -> tuple[DataFrame, np.ndarray, int]:
    """Return items with a `shard` by descending norm, each shard's max norm, and the max dimension.

    Doubles span roughly ten thousand norm buckets, which bounds the data collected and broadcast.
    Small buckets share a shard, and large ones are hash-partitioned across several.
    """
    bucketed = items.withColumn("class", _norm_bucket())
    buckets = bucketed.groupBy("class").agg(
        F.count("*"), F.max("norm"), F.max(size("embedding"))
    )
    buckets = sorted(map(tuple, buckets.collect()), reverse=True)
    counts = [count for _, count, _, _ in buckets]
    offsets = [0, *accumulate(counts)]
    norms = np.array([norm for _, _, norm, _ in buckets])
    max_norms = norms[
        np.searchsorted(offsets, np.arange(0, offsets[-1], shard_rows), "right") - 1
    ]

    columns = {
        "class": [row[0] for row in buckets],
        "first": offsets[:-1],
        "count": counts,
    }
    layout = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    position = col("first") + pmod(xxhash64(lit("shard"), "vec_id"), "count")
    sharded = bucketed.join(
        broadcast(items.sparkSession.createDataFrame(layout)), "class"
    )
    sharded = sharded.select(
        *items.columns, floor(position / shard_rows).alias("shard")
    )
    return sharded, max_norms, max([1, *(width for *_, width in buckets)])


def _min_required_norm(thresholds: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the minimum item norm needed to reach each query's score threshold."""
    min_norms = np.divide(
        thresholds,
        norms,
        out=np.zeros(len(norms)),
        where=(thresholds > 0) & (norms > 0),
    )
    return min_norms * (1 - _EPSILON)


class _ShardIndex:
    """Search index over a shard's items, sorted by descending norm and split into norm buckets."""

    def __init__(self, items: pa.Table, width: int, k: int, is_integral: bool):
        ids = items["vec_id"].to_numpy()
        vectors = as_matrix(items["embedding"], width)
        rows = limit_duplicate_vectors(ids, vectors, k + 1)
        norms = items["norm"].to_numpy()
        rows = rows[np.argsort(-norms[rows], kind="stable")]
        self.k = k
        self.dtype = np.int64 if is_integral else np.float64
        self.ids, self.vectors, norms = (
            ids[rows],
            vectors[rows].astype(self.dtype),
            norms[rows],
        )
        self.buckets, start = [], 0
        while start < len(rows):
            n_similar = (
                np.searchsorted(-norms, -norms[start] / _LENGTH_RATIO, "right") - start
            )
            span = slice(
                start, start + np.clip(n_similar, _BUCKET_ROWS.start, _BUCKET_ROWS.stop)
            )
            self.buckets.append((start, NormBucket(self.vectors[span], norms[span])))
            start = span.stop

    def search(
        self, queries: pa.Table, thresholds: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        """Return each query's top-k items that meet its threshold, and the updated thresholds."""
        thresholds, results = thresholds.copy(), []
        for start in range(0, max(len(queries), 1), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(
                self._search_raising_floors(queries[batch], thresholds[batch])
            )
        return pa.concat_tables(results), thresholds

    def _search_raising_floors(
        self, queries: pa.Table, thresholds: np.ndarray
    ) -> pa.Table:
        ids = queries["vec_id"].to_numpy()
        norms = queries["norm"].to_numpy()
        exact_vectors = as_matrix(queries["embedding"], self.vectors.shape[1]).astype(
            self.dtype
        )
        vectors = exact_vectors.astype(np.float64)
        query_idx, rows, scores = (
            np.empty(0, int),
            np.empty(0, int),
            np.empty(0, self.dtype),
        )
        for start, bucket in self.buckets:
            new_query_idx, new_rows = bucket.candidates(
                vectors, norms, thresholds, self.k + 1
            )
            is_not_self = ids[new_query_idx] != self.ids[start + new_rows]
            new_query_idx = new_query_idx[is_not_self]
            new_rows = start + new_rows[is_not_self]
            query_idx, rows = np.append(query_idx, new_query_idx), np.append(
                rows, new_rows
            )
            scores = np.append(
                scores, self._verify(exact_vectors, new_query_idx, new_rows)
            )

            order = np.lexsort((-self.ids[rows], scores, -query_idx))[::-1]
            ranks = concat_ranges(1, np.diff(run_bounds(query_idx[order])))
            kth = order[ranks == self.k]
            thresholds[query_idx[kth]] = np.maximum(
                thresholds[query_idx[kth]], scores[kth]
            )
            query_idx, rows, scores = (
                arr[order[ranks <= self.k]] for arr in (query_idx, rows, scores)
            )
        return pa.table(
            {"query_id": ids[query_idx], "vec_id": self.ids[rows], "score": scores}
        )

    def _verify(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows), self.dtype)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            left = queries[query_idx[batch]]
            right = self.vectors[rows[batch]]
            scores[batch] = np.einsum("ij,ij->i", left, right)
            if self.dtype == np.int64:
                overflow_idx = np.flatnonzero(
                    np.abs(left.astype(np.float64) * right).sum(axis=1) > 2**62
                )
                exact_scores = (
                    left[overflow_idx].astype(object) * right[overflow_idx]
                ).sum(axis=1)
                scores[start + overflow_idx] = np.clip(
                    exact_scores, -(2**63), 2**63 - 1
                )
        return scores


class NormBucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.norms = norms
        self._index = None

    def candidates(
        self, queries: np.ndarray, norms: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) indices covering each query's top `k` rows that meet its threshold."""
        min_norms = _min_required_norm(thresholds, norms)
        n_eligible = np.searchsorted(-self.norms, -min_norms, "right")
        is_selective = (n_eligible > 0) & (min_norms > _NARROW_COSINE * self.norms[0])
        pairs = []
        for query in np.flatnonzero(is_selective):
            direction = queries[query] / norms[query]
            min_cosine = min_norms[query] / self.norms[0]
            rows = self.within_cosine(direction, min_cosine)
            rows = rows[rows < n_eligible[query]]
            if len(rows) <= _NARROW_SHARE * n_eligible[query]:
                pairs.append((np.full(len(rows), query), rows))
                n_eligible[query] = 0

        remaining = np.flatnonzero(n_eligible)
        products = queries[remaining] @ self.vectors[: n_eligible.max(initial=0)].T
        tolerance = (_EPSILON * norms[remaining] * self.norms[0])[:, None]
        is_candidate = products >= thresholds[remaining, None] - tolerance
        if len(
            over_limit := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
        ):
            cutoffs = np.partition(products[over_limit], -k, axis=1)[:, [-k]]
            is_candidate[over_limit] = (
                products[over_limit] >= cutoffs - 2 * tolerance[over_limit]
            )
        query_idx, rows = np.nonzero(is_candidate)
        return tuple(map(np.concatenate, zip(*pairs, (remaining[query_idx], rows))))

    def within_cosine(self, direction: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return rows that may reach `min_cosine`, pruning on the direction's largest coordinates.

        By the triangle inequality, two vectors' angles to any axis differ by at most the angle
        between the vectors.
        """
        if self._index is None:
            unit_vectors = self.vectors.T / np.where(self.norms > 0, self.norms, 1)
            angles = np.arccos(np.clip(unit_vectors, -1, 1))
            self._index = angles, np.argsort(angles, axis=1), np.sort(angles, axis=1)
        angles, order, sorted_angles = self._index
        top_axis, *other_axes = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        query_angles = np.arccos(np.clip(direction, -1, 1))
        radius = math.acos(min(min_cosine, 1)) + 1e-6
        start, end = sorted_angles[top_axis].searchsorted(
            [query_angles[top_axis] - radius, query_angles[top_axis] + radius]
        )
        rows = order[top_axis, start:end]
        for axis in other_axes:
            rows = rows[np.abs(angles[axis, rows] - query_angles[axis]) <= radius]
        return rows
