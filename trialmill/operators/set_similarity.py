"""Exact Jaccard self-join with prefix filtering (Xiao, Wang, Lin and Yu, 2008)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    log,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trialmill.operators.joins import lookup_join, tiled_join
from trialmill.sources.scratch import materialize, materialize_steps

# Keeps floating-point error in the bounds from pruning a pair exactly on the threshold.
_EPSILON = 1e-9


def find_similar_pairs(
    df: DataFrame, key: str, tokens_col: str, threshold: float
) -> DataFrame:
    """Find all row pairs whose token sets have a Jaccard similarity of at least `threshold`.

    `tokens_col` is an array of longs. Returns `similarity` and the two rows as structs `a` and `b`,
    where `a` has the lower `key`. Identical sets are deduplicated before the search. Two sets are
    compared only if they share a prefix token (one of their rarest), so common tokens generate no
    candidates and no qualifying pair is missed.
    """
    members = materialize(
        df.withColumn("tokens", sort_array(array_distinct(tokens_col))).select(
            xxhash64("tokens").alias("set_id"),
            "tokens",
            struct(*[name for name in df.columns if name != tokens_col]).alias("row"),
        ),
        "members",
    ).filter(array_size("tokens") > 0)
    set_pairs = materialize_steps(
        df.sparkSession, "links", lambda: _find_similar_sets(members, threshold)
    )

    def build_join_side(side: str) -> DataFrame:
        renamed = members.toDF(f"set_{side}", f"tokens_{side}", side)
        return lookup_join(renamed, set_pairs, [f"set_{side}"])

    is_ordered = col("a")[key] < col("b")[key]
    return (
        tiled_join(build_join_side("a"), build_join_side("b"), ["set_a", "set_b"])
        .filter(is_ordered | (col("set_a") != col("set_b")))
        .select(
            when(is_ordered, col("a")).otherwise(col("b")).alias("a"),
            when(is_ordered, col("b")).otherwise(col("a")).alias("b"),
            _jaccard().alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return similar set pairs with their row counts. A set with several rows pairs with itself."""
    sets = materialize(members.groupBy("set_id", "tokens").count(), "sets")
    candidates = _generate_candidate_pairs(
        materialize(_get_shared_prefix_tokens(sets, threshold), "prefixes"), threshold
    )
    candidates = lookup_join(
        candidates, sets.toDF("set_a", "tokens_a", "n_left"), ["set_a"]
    )
    candidates = lookup_join(
        candidates, sets.toDF("set_b", "tokens_b", "n_right"), ["set_b"]
    )
    matches = candidates.filter(_jaccard() >= threshold).select(
        "set_a", "set_b", "n_left", "n_right"
    )
    return matches.union(
        sets.filter(col("count") > 1).select("set_id", "set_id", "count", "count")
    )


def _jaccard() -> Column:
    overlap = array_size(array_intersect("tokens_a", "tokens_b"))
    union_size = array_size("tokens_a") + array_size("tokens_b") - overlap
    return when(col("tokens_a") == col("tokens_b"), 1.0).otherwise(overlap / union_size)


def _get_shared_prefix_tokens(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix tokens, excluding tokens that occur in no other set.

    The prefix holds the set's rarest tokens, and any similar set must contain at least one of them.
    `n_from` is the length of the suffix starting at this token, with tokens ordered rarest first.
    """
    postings = sets.select(
        "set_id", array_size("tokens").alias("size"), explode("tokens").alias("token")
    )
    frequencies = postings.groupBy("token").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "token")
    return (
        postings.join(materialize(frequencies, "frequencies"), "token")
        .select(
            "token",
            "set_id",
            "size",
            row_number().over(frequency_window).alias("n_from"),
        )
        .filter(col("n_from") >= col("size") * threshold - _EPSILON)
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs that share a prefix token and pass the size and positional filters.

    The required overlap depends on both sizes, so each set is exploded over the size buckets it
    could match, and the buckets are part of the join key. This prunes sets that share a token but
    could never qualify, such as instances of the same template, before the join pairs them.
    """
    size = col("size")
    min_match_size = ceil(size * threshold - _EPSILON)
    max_match_size = floor(
        col("n_from") * ((1 + threshold) / threshold) - size + _EPSILON
    )

    def explode_size_buckets(
        side: str, other_side: str, low: Column, high: Column
    ) -> DataFrame:
        return prefixes.filter(low <= high).select(
            "token",
            struct("size", "set_id").alias(side),
            _size_bucket(size).alias(f"class_{side}"),
            explode(sequence(_size_bucket(low), _size_bucket(high))).alias(
                f"class_{other_side}"
            ),
        )

    join_keys = ["token", "class_a", "class_b"]
    smaller = explode_size_buckets("a", "b", size, max_match_size)
    larger = explode_size_buckets("b", "a", min_match_size, least(size, max_match_size))
    counts = (
        smaller.unionByName(larger, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(count("a").alias("n_left"), count("b").alias("n_right"))
        .filter("n_left > 0 AND n_right > 0")
    )
    return (
        tiled_join(
            lookup_join(smaller, counts, join_keys),
            lookup_join(larger, counts, join_keys),
            join_keys,
        )
        .filter(col("a") < col("b"))
        .selectExpr("a.set_id AS set_a", "b.set_id AS set_b")
        .distinct()
    )


def _size_bucket(size: Column) -> Column:
    """Bucket sizes exactly up to 32, then in 3% steps to limit the fan-out of large sets."""
    return when(size <= 32, size).otherwise(floor(32 * (1 + log(size / 32))))
