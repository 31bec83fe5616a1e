"""Skew-safe ordered computations per key that split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from trialmill.operators.joins import lookup_join, get_shuffle_partitions
from trialmill.sources.scratch import materialize

# Maximum rows per key that a single task sorts or scans.
MAX_KEY_ROWS = 100_000


def split_by_key_size(
    df: DataFrame, keys: Sequence[str], max_key_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys with at most `max_key_rows` rows, and the hot-key rows or None."""
    hot_keys = (
        df.groupBy(*keys).count().filter(col("count") > max_key_rows).drop("count")
    )
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialize(hot_keys, "hot-keys")
    return lookup_join(df, hot_keys, keys, "left_anti"), lookup_join(
        df, hot_keys, keys, "left_semi"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add a running sum of `value_col` per key, ordered by `position_col`.

    Positions must be integers that are unique within a key. The sum is computed within blocks of
    positions, then offset by the total of the preceding blocks.
    """
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", floor(col(position_col) / block_rows))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(value_col).alias("_sum"))
        .select(*block_keys, F.sum("_sum").over(preceding_blocks).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    block_running_sum = F.sum(value_col).over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    return (
        lookup_join(
            blocked_df.withColumn(output_col, block_running_sum),
            block_offsets,
            block_keys,
            "left",
        )
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop("_block", "_carried")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Collapse each key's distinct rows into maximal runs with the same `value_col`.

    Returns the keys, `run_no` from 1, `n_rows`, and the structs `first` (the run's first row) and
    `next` (the first row of the following run, or null). `order_by` must uniquely identify a key's
    distinct rows. Hot keys are range-partitioned, and their runs are merged across boundaries.
    """
    regular_df, skewed_df = split_by_key_size(df, keys, max_key_rows)
    runs = _collapse_runs_in_window(
        regular_df.repartition(*keys).distinct(), keys, order_by, value_col
    )
    if skewed_df is None:
        return runs
    partitioned_df = skewed_df.distinct().repartitionByRange(
        get_shuffle_partitions(df), *keys, *order_by
    )
    # Range bounds are sampled, so materialize to keep partition IDs stable downstream.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    partial_runs = materialize(
        _collapse_runs_in_window(
            partitioned_df, [*keys, "_range"], order_by, value_col
        ),
        "run-pieces",
    )
    return runs.unionByName(_merge_boundary_runs(partial_runs, keys, value_col))


def _collapse_runs_in_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row = struct(*[name for name in df.columns if name not in keys])
    run_starts = df.withColumns(
        {
            "_place": row_number().over(window),
            "_beyond": count("*").over(unbounded_window) + 1,
            "_same": lag(value_col).over(window).eqNullSafe(col(value_col)),
        }
    ).filter((col("_place") == 1) | ~col("_same"))
    return run_starts.select(
        *keys,
        row_number().over(window).cast("long").alias("run_no"),
        (coalesce(lead("_place").over(window), "_beyond") - col("_place")).alias(
            "n_rows"
        ),
        row.alias("first"),
        lead(row).over(window).alias("next"),
    )


def _merge_boundary_runs(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Renumber runs across range partitions and merge those split by a partition boundary."""
    range_window = Window.partitionBy(*keys).orderBy("_range")
    continues_previous_run = (row_number().over(range_window) > 1) & (
        lag("_closing").over(range_window).eqNullSafe(col("_opening")[value_col])
    )
    n_new_runs = col("_n_runs") - col("_carries_on")
    range_offsets = (
        partial_runs.groupBy(*keys, "_range")
        .agg(
            F.max("run_no").alias("_n_runs"),
            min_by("first", "run_no").alias("_opening"),
            max_by(col("first")[value_col], "run_no").alias("_closing"),
        )
        .withColumn("_carries_on", continues_previous_run.cast("int"))
        .select(
            *keys,
            "_range",
            (F.sum(n_new_runs).over(range_window) - col("_n_runs")).alias("_offset"),
            lead("_opening").over(range_window).alias("_following"),
        )
    )
    return (
        lookup_join(partial_runs, range_offsets, [*keys, "_range"])
        .groupBy(*keys, (col("run_no") + col("_offset")).alias("run_no"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            min_by("first", "_range").alias("first"),
            max_by(coalesce("next", "_following"), "_range").alias("next"),
        )
    )
