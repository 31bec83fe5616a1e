"""Shortest-path distances along chains of links, such as pagination cursors."""

from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pandas_udf,
    struct,
    when,
)

from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import first_per_key
from trialmill.operators.sequences import MAX_KEY_ROWS, split_by_key_size
from trialmill.sources.scratch import materialize, materialize_steps


def with_chain_position(
    links: DataFrame,
    keys: Sequence[str],
    expected: str,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Add `chain_position`, each link's 1-based position on the shortest path from a chain start.

    Within a key, each row links the string `source` to the string `target`. A null source starts a
    chain and a null target ends one. Chains may branch, merge and contain cycles; unreachable
    links get null. The `expected` column estimates the position and affects only performance.
    Keys that fit in one task use breadth-first search; larger ones use pointer jumping.
    """
    links = materialize(links, "links")
    small_df, large_df = split_by_key_size(links, keys, max_key_rows)
    result = _traverse_chains_locally(small_df, keys)
    return (
        result
        if large_df is None
        else result.unionByName(_traverse_chains_distributed(large_df, keys, expected))
    )


def _traverse_chains_locally(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    def breadth_first_search(sources, targets):
        adjacency = {}
        for source, target in zip(sources, targets):
            adjacency.setdefault(source, []).append(target)
        positions, queue = {None: 1}, [None]
        for source in queue:
            for target in adjacency.get(source, ()):
                if target not in positions:
                    positions[target] = positions[source] + 1
                    queue.append(target)
        return [positions.get(source) for source in sources]

    @pandas_udf("ARRAY<INT>")
    def compute_positions(sources: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(breadth_first_search, sources, targets)), dtype=object
        )

    link = struct(*[name for name in links.columns if name not in keys])
    return (
        links.groupBy(*keys)
        .agg(collect_list(link).alias("link"))
        .withColumn("chain_position", compute_positions("link.source", "link.target"))
        .select(*keys, inline(arrays_zip("link", "chain_position")))
        .select(*keys, "link.*", "chain_position")
    )


def _traverse_chains_distributed(
    links: DataFrame, keys: Sequence[str], expected: str
) -> DataFrame:
    """Compute shortest paths by policy iteration.

    Assign each token one parent and compute depths in the resulting forest, then move tokens to
    shallower parents until convergence. With an accurate `expected`, one iteration is enough.
    """
    token_keys = [*keys, "token"]
    edges = links.where(col("target").isNotNull()).selectExpr(
        *keys, "target AS token", "source AS parent", f"`{expected}` AS guess"
    )
    edges = materialize(edges, "chain-edges")
    parents = first_per_key(
        edges, token_keys, [col("parent").isNotNull(), "guess", "parent"]
    )
    while True:
        compute_depths = partial(
            _compute_forest_depths, parents.select(*token_keys, "parent"), keys
        )
        depths = materialize_steps(links.sparkSession, "chain-depths", compute_depths)
        parent_depths = depths.selectExpr(*keys, "token AS parent", "depth AS above")
        candidates = lookup_join(
            edges, parent_depths, [*keys, "parent"], "left"
        ).withColumn(
            "offer", when(col("parent").isNull(), 1).otherwise(col("above") + 1)
        )
        best_parents = first_per_key(
            candidates, token_keys, [col("offer").isNull(), "offer", "guess", "parent"]
        )
        parents = materialize(
            lookup_join(best_parents, depths, token_keys, "left"), "chain-parents"
        )
        if parents.where(~col("offer").eqNullSafe(col("depth"))).isEmpty():
            break
    joined = lookup_join(
        links, depths.withColumnRenamed("token", "source"), [*keys, "source"], "left"
    )
    position = when(col("source").isNull(), 1).otherwise(col("depth") + 1)
    return joined.withColumn("chain_position", position.cast("int")).drop("depth")


def _compute_forest_depths(parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the depth of every token reachable from a root, using pointer jumping."""
    is_rooted = col("parent").isNull()
    pointers = materialize(
        parents.withColumn("depth", lit(1).cast("long")), "chain-hops"
    )
    prev_n_rooted = 0
    n_rooted = pointers.where(is_rooted).count()
    while n_rooted > prev_n_rooted:
        ancestors = pointers.selectExpr(
            *keys, "token AS parent", "parent AS beyond", "depth AS further"
        )
        doubled = lookup_join(
            pointers.where(~is_rooted), ancestors, [*keys, "parent"]
        ).selectExpr(*keys, "token", "beyond AS parent", "depth + further AS depth")
        pointers = materialize(
            pointers.where(is_rooted).unionByName(doubled), "chain-hops"
        )
        prev_n_rooted = n_rooted
        n_rooted = pointers.where(is_rooted).count()
    return pointers.where(is_rooted).drop("parent")
