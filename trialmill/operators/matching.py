"""Exact top-k matching on ranked facets, without pairwise comparison."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import Order, top_per_key
from trialmill.sources.scratch import materialize


def facet_key(level: int, *values: str | Column) -> Column:
    """Build a blocking key for a facet: rows with equal `values` match at this `level`, 0 to 9."""
    return struct(lit(level).alias("level"), xxhash64(lit(level), *values).alias("key"))


def subset_keys(items_col: str, max_items: int) -> Column:
    """Build a facet key for each subset of a short sorted array, with its size as the match level."""
    keys = [facet_key(0)]
    for size in range(1, max_items + 1):
        for indices in combinations(range(max_items), size):
            subset_key = facet_key(size, *[get(items_col, index) for index in indices])
            keys.append(when(array_size(items_col) > indices[-1], subset_key))
    return array(*keys)


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    facets: Mapping[str, Column],
    tie_break: Order,
    limit: int,
) -> DataFrame:
    """Return the top `limit` candidates per query (`seeker`), with `match_rank` and facet levels.

    `facets` maps a column present on both sides to the `facet_key` array derived from it. A pair's
    match level on a facet is the highest among its shared keys, and it must share a key on every
    facet. Candidates are ranked by each facet's level in order, then by `tie_break`, which must
    define a total order over candidates.

    Rows that share a key on every facet processed so far form a block (`cell`). Each facet splits
    the cells further, and a query's cells are pruned if they rank below one with at least `limit`
    candidates. Within a final cell only `tie_break` matters, so only its top `limit` candidates
    are joined, regardless of the cell's size.
    """
    candidate_cols = [name for name in candidates.columns if name not in facets]
    queries = queries.withColumns({"cell": lit(0), "levels": lit(0)})
    candidates = candidates.withColumn("cell", lit(0))
    for facet_index, (facet, keys) in enumerate(facets.items()):
        if facet_index:
            queries = materialize(_prune_cells(queries, candidates, limit), "seekers")
            candidates = _prefilter_candidate_keys(candidates, queries, facet, keys)
        else:
            candidates = _explode_facet_keys(candidates, facet, keys)
        cell = xxhash64("cell", col(facet)["key"])
        levels = col("levels") * 10 + col(facet)["level"]
        candidates = candidates.withColumn("cell", cell).drop(facet)
        queries = _explode_facet_keys(queries, facet, keys)
        queries = queries.withColumns({"cell": cell, "levels": levels}).drop(facet)

    top_candidates = top_per_key(candidates, ["cell"], tie_break, limit, "place")
    pairs = (
        lookup_join(queries, top_candidates, ["cell"])
        .repartition("seeker")
        .groupBy("seeker", *candidate_cols)
        .agg(F.max("levels").alias("levels"))
    )
    top_matches = top_per_key(
        pairs, ["seeker"], [desc("levels"), *tie_break], limit, "match_rank"
    )
    facet_levels = {
        facet: expr(f"CAST(levels div {10**exponent} % 10 AS INT)")
        for exponent, facet in enumerate(reversed(facets))
    }
    return top_matches.withColumns(facet_levels).drop("levels")


def _explode_facet_keys(df: DataFrame, facet: str, keys: Column) -> DataFrame:
    return df.withColumn(facet, explode(keys)).filter(col(facet).isNotNull())


def _prefilter_candidate_keys(
    candidates: DataFrame, queries: DataFrame, facet: str, keys: Column
) -> DataFrame:
    """Explode the candidates' facet keys, dropping most that match no query in the same cell.

    Each cell's query keys form a 64-bit Bloom filter, so there are no false negatives.
    """
    key_bit = expr(f"shiftleft(1L, CAST({facet}.key & 63 AS INT))")
    bitmasks = (
        _explode_facet_keys(queries, facet, keys)
        .groupBy("cell")
        .agg(bit_or(key_bit).alias("sought"))
    )
    exploded = _explode_facet_keys(
        lookup_join(candidates, materialize(bitmasks, "sought"), ["cell"]), facet, keys
    )
    return exploded.filter(col("sought").bitwiseAND(key_bit) != 0).drop("sought")


def _prune_cells(queries: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    level_threshold = F.max(when(col("count") >= limit, col("levels")).otherwise(0))
    return (
        lookup_join(queries, candidates.groupBy("cell").count(), ["cell"])
        .withColumn("assured", level_threshold.over(Window.partitionBy("seeker")))
        .filter(col("levels") >= col("assured"))
        .drop("count", "assured")
    )
