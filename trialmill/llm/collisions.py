"""Find hash buckets that contain more than one item.

Hashing schemes assign every item to dozens of buckets, nearly all of which are singletons. A Spark
row per entry would cost several times the entry's 16 bytes, so entries are packed into one row per
task and shard for the shuffle. Each task first resolves its own collisions map-side, which reduces
a hot bucket to one entry per task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from trialmill.llm.arrays import is_run_start, mix64, pack, run_bounds, unpack
from trialmill.operators.joins import get_shuffle_partitions

# Pairs of equal-length 64-bit integer arrays: uniformly distributed bucket hashes, and items.
Entries = Iterator[tuple[np.ndarray, np.ndarray]]

# Target number of entries that a task sorts at once, on either side of the shuffle.
ENTRIES_PER_BATCH = 500_000


def find_collisions(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Entries],
    n_entries: float,
) -> DataFrame:
    """Return each `item` that shares a `bucket` with a smaller item, with one such item as `leader`.

    `extract_entries` converts a task's batches of `df` into entries, and `n_entries` estimates
    their total count. Duplicate entries may produce duplicate output rows.
    """
    n_shards = max(get_shuffle_partitions(df), math.ceil(n_entries / ENTRIES_PER_BATCH))

    def partition_entries(batches):
        for buckets, items in _buffer_entries(extract_entries(batches)):
            leaders, resolved = _resolve_bucket_leaders(buckets, items)
            yield _pack_by_shard(leaders, leaders[:, 0], n_shards, is_settled=False)
            yield _pack_by_shard(
                resolved, resolved[:, 0] ^ resolved[:, 1], n_shards, is_settled=True
            )

    def resolve_shard_collisions(shard: pa.Table) -> pa.Table:
        is_settled = shard["is_settled"].to_numpy()
        resolved = unpack(shard["entries"].filter(is_settled), np.int64)[0].reshape(
            -1, 3
        )
        entries = unpack(shard["entries"].filter(~is_settled), np.int64)[0].reshape(
            -1, 2
        )
        collisions = np.vstack([resolved, _resolve_bucket_leaders(*entries.T)[1]])
        return pa.table(list(collisions.T), ["bucket", "item", "leader"])

    return (
        df.mapInArrow(
            partition_entries, "shard long, is_settled boolean, entries binary"
        )
        .groupBy("shard")
        .applyInArrow(resolve_shard_collisions, "bucket long, item long, leader long")
    )


def find_shared_buckets(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Entries],
    n_entries: float,
) -> DataFrame:
    """Return the distinct (`bucket`, `key`) pairs for buckets with at least two items."""
    pairs = find_collisions(df, extract_entries, n_entries)
    return pairs.select(
        "bucket", explode(array("item", "leader")).alias("key")
    ).distinct()


def _buffer_entries(entries: Entries) -> Entries:
    buffer, count = [], 0
    for buckets, items in entries:
        buffer.append(np.stack([buckets.view(np.int64), items]))
        count += len(items)
        if count >= ENTRIES_PER_BATCH:
            yield tuple(np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield tuple(np.hstack(buffer))


def _resolve_bucket_leaders(
    buckets: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (bucket, min item) rows, and (bucket, item, min item) rows for all other items."""
    order = np.argsort(buckets)
    buckets, items = buckets[order], items[order]
    is_first = is_run_start(buckets)
    min_items = np.minimum.reduceat(items, np.flatnonzero(is_first))
    leaders = min_items[np.cumsum(is_first) - 1]
    is_collision = items != leaders
    return (
        np.column_stack([buckets[is_first], min_items]),
        np.column_stack(
            [buckets[is_collision], items[is_collision], leaders[is_collision]]
        ),
    )


def _pack_by_shard(
    entries: np.ndarray, keys: np.ndarray, n_shards: int, is_settled: bool
) -> pa.RecordBatch:
    shards = (mix64(keys.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    bounds = run_bounds(shards[order])
    return pa.record_batch(
        {
            "shard": shards[order[bounds[:-1]]].astype(np.int64),
            "is_settled": np.full(len(bounds) - 1, is_settled),
            "entries": pack(
                entries.take(order, axis=0).ravel(), bounds * entries.shape[1]
            ),
        }
    )
