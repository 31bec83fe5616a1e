"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    zeroifnull,
)

from trialmill.domain import ALL, AREA
from trialmill.functions.labels import year_label
from trialmill.functions.trials import is_stopped
from trialmill.operators.rows import drop_nulls_without_pushdown
from trialmill.plans.conditions import CONDITION_COLUMN, explode_conditions


def sponsor_sketches(trials: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of sponsors per area and start year, to store and merge later.

    At the default precision a sketch is about 8 KB, with a standard error below 1%.
    """
    return (
        drop_nulls_without_pushdown(trials, "lead_sponsor", "start_date_parsed")
        .groupBy(AREA, year_label(col("start_date_parsed")).alias("start_year"))
        .agg(
            count("*").alias("n_trials"),
            hll_sketch_agg("lead_sponsor", precision).alias("sponsors"),
        )
    )


def distinct_sponsors(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct sponsors by area-year, by area, by year and overall."""
    keys = [AREA, "start_year"]
    grain = lit(["area_year", "area", "year"])[grouping_id()]
    label_cols = [
        expr(f"if(grouping({key}) = 0, {key}, '{ALL}') AS _{key}") for key in keys
    ]
    metrics = (
        zeroifnull(F.sum("n_trials")).alias("n_trials"),
        zeroifnull(hll_sketch_estimate(hll_union_agg("sponsors"))).alias(
            "approx_sponsors"
        ),
    )
    return (
        sketches.groupingSets([keys, keys[:1], keys[1:]], *keys)
        .agg(grain.alias("grain"), *label_cols, *metrics)
        .selectExpr(
            "grain",
            *[f"_{key} AS {key}" for key in keys],
            "n_trials",
            "approx_sponsors",
        )
        .union(sketches.agg(lit("total"), lit(ALL), lit(ALL), *metrics))
    )


def enrollment_quantiles(
    trials: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate enrollment percentiles per area and phase.

    Each estimate is an observed value within `rank_error` of the requested rank.
    """
    keys = [AREA, "phase_clean"]
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        "enrollment_count", fractions, math.ceil(1 / rank_error)
    )
    return (
        drop_nulls_without_pushdown(trials, "enrollment_count")
        .groupBy(*keys)
        .agg(count("*").alias("n_trials"), estimates.alias("approx_enrollment"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            *keys, "n_trials", inline(arrays_zip("percentile", "approx_enrollment"))
        )
        .select(*keys, "percentile", "n_trials", "approx_enrollment")
    )


def frequent_stopped_conditions(
    trials: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find conditions with at least `min_share` of the mentions in each area's stopped trials.

    The frequent-items sketch is accurate to a quarter of `min_share`, so a reporting threshold of
    `0.75 * min_share` includes every frequent condition and none below `0.5 * min_share`.
    """
    share_threshold = 0.75 * min_share
    k = math.ceil(1 / share_threshold)
    max_items_tracked = math.ceil(30 / min_share)
    top_k = expr(f"approx_top_k({CONDITION_COLUMN}, {k}, {max_items_tracked})")
    return (
        explode_conditions(trials.filter(is_stopped()))
        .groupBy(AREA)
        .agg(count("*").alias("area_mentions"), top_k.alias("top"))
        .select(AREA, "area_mentions", inline("top"))
        .filter(col("count") >= col("area_mentions") * share_threshold)
        .selectExpr(
            AREA,
            f"item AS {CONDITION_COLUMN}",
            "area_mentions",
            "count AS approx_trials",
        )
    )
