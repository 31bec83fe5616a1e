"""Cluster bootstrap confidence intervals for stop rates, allowing for within-sponsor correlation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    min_by,
    try_divide,
    when,
    xxhash64,
)

from trialmill.domain import AREA
from trialmill.functions.trials import trial_counts


def area_rate_intervals(
    trials: DataFrame, replicates: int = 2_000, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Estimate each area's stop rate interval with a Poisson bootstrap clustered by sponsor.

    A trial without a sponsor forms its own cluster. Clusters with equal trial and stop counts are
    interchangeable and a sum of Poisson weights is Poisson, so each group of such clusters draws
    one weight per replicate. Draws are seeded by the group key, which makes results reproducible.
    """
    is_unsponsored = isnull("lead_sponsor")
    singleton_flag = when(is_unsponsored, col("terminated_flag")).alias("own_flag")
    n_trials = col("total_trials")
    n_stops = col("terminated_trials")
    cluster_groups = (
        trials.groupBy(AREA, "lead_sponsor", singleton_flag)
        .agg(*trial_counts())
        .groupBy(
            AREA,
            when(is_unsponsored, 1).otherwise(n_trials).alias("size"),
            coalesce("own_flag", n_stops).alias("stops"),
        )
        .agg(F.sum(when(is_unsponsored, n_trials).otherwise(1)).alias("n_clusters"))
        .withColumn("seed", xxhash64(lit(seed), AREA, "size", "stops"))
    )

    def resample_partition(batches):
        totals = {}
        for batch in batches:
            for group in batch.to_pylist():
                n = group["n_clusters"]
                # Replicate 0 is the observed data.
                weights = np.random.default_rng(group["seed"] % 2**64).poisson(
                    n, replicates
                )
                weighted_counts = np.outer(
                    [1, group["size"], group["stops"]], np.append(n, weights)
                )
                totals[group[AREA]] = totals.get(group[AREA], 0) + weighted_counts
        for area, sums in totals.items():
            areas = pa.array([area] * (replicates + 1), pa.string())
            columns = [AREA, "replicate", "clusters", "trials", "stops"]
            yield pa.record_batch([areas, np.arange(replicates + 1), *sums], columns)

    schema = (
        f"{AREA} STRING, replicate BIGINT, clusters BIGINT, trials BIGINT, stops BIGINT"
    )
    rate = try_divide(F.sum("stops") * 100.0, F.sum("trials"))

    def rate_quantile(probability: float) -> Column:
        resampled_rate = "if(replicate > 0, rate, NULL)"
        return expr(
            f"percentile_disc({probability}D) WITHIN GROUP (ORDER BY {resampled_rate})"
        )

    return (
        cluster_groups.mapInArrow(resample_partition, schema)
        .groupBy(AREA, "replicate")
        .agg(
            *[F.sum(name).alias(name) for name in ("trials", "clusters")],
            rate.alias("rate"),
        )
        .groupBy(AREA)
        .agg(
            min_by("trials", "replicate").alias("total_trials"),
            min_by("clusters", "replicate").alias("n_clusters"),
            min_by("rate", "replicate").alias("rate_pct"),
            rate_quantile((1 - level) / 2).alias("low_pct"),
            rate_quantile((1 + level) / 2).alias("high_pct"),
        )
    )
