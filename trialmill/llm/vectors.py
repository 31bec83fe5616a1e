"""Shared vector search utilities: input validation, tiled search and top-k merging."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from trialmill.llm.arrays import pack, concat_ranges, run_bounds
from trialmill.operators.joins import get_shuffle_partitions
from trialmill.operators.rows import top_per_key

# Each task holds one item shard and one query block in memory at a time.
SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` and `norm` for each ID with a finite vector free of nulls.

    Duplicate IDs are resolved by keeping the first vector in sort order.
    """
    as_double = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(as_double, lit(0.0), lambda acc, x: acc + x * x))
    with_norm_df = df.select(
        col("vec_id").cast("long"), "embedding", explode(array(norm))
    )
    return (
        with_norm_df.toDF("vec_id", "embedding", "norm")
        .filter(col("vec_id").isNotNull() & (col("norm") < math.inf))
        .groupBy("vec_id")
        .agg(F.min(struct("embedding", "norm")).alias("first"))
        .select("vec_id", "first.*")
    )


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to int64 or float64 matrix rows, zero-padded or truncated to `width`."""
    column = pc.list_slice(column, 0, max(width, 1), return_fixed_size_list=False)
    values = pc.list_flatten(column).to_numpy()
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros(
        (len(column), width), np.int64 if values.dtype.kind == "i" else np.float64
    )
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def limit_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the row indices of the `max_copies` lowest IDs for each distinct vector.

    Ties are broken by ID, so the dropped duplicates could never outrank the retained ones.
    """
    packed_rows = pack(matrix.ravel(), np.arange(len(ids) + 1) * matrix.shape[1])
    vector_codes = packed_rows.dictionary_encode().indices.to_numpy()
    order = np.lexsort((ids, vector_codes))
    return order[
        concat_ranges(0, np.diff(run_bounds(vector_codes[order]))) < max_copies
    ]


def search_tiles(
    items: DataFrame,
    queries: DataFrame,
    shards: Column,
    n_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
) -> DataFrame:
    """Return the top `k` matches for each query across its `shards`.

    `items` must have a `shard` column. `search_fn` takes an item shard and a query block, and
    returns `query_id`, `vec_id` and `score`.
    """
    types = {
        "query_id": "int64",
        "vec_id": "int64",
        "score": score_type.replace("long", "int64"),
    }

    def search_tile(item_shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if len(item_shard) and len(query_block):
            return search_fn(item_shard, query_block)
        return pa.schema(types.items()).empty_table()

    def group_by_tile(df: DataFrame):
        df = df.withColumns(
            {name: col(name).cast("long") for name in ("shard", "block")}
        )
        partitioned_df = df.repartition(get_shuffle_partitions(df), "shard", "block")
        return partitioned_df.toDF(*partitioned_df.columns).groupBy("shard", "block")

    all_block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
    block_id = pmod(xxhash64("vec_id"), lit(n_blocks))
    candidates = (
        group_by_tile(items.withColumn("block", all_block_ids))
        .cogroup(
            group_by_tile(
                queries.withColumn("block", block_id).withColumn(
                    "shard", explode(shards)
                )
            )
        )
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    top_matches = top_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")
