"""Associations between trial characteristics and termination, adjusted for confounders.

Each plan first aggregates trials by a few low-cardinality dimensions. Windows and cubes then run
over those aggregates, whose size doesn't grow with the number of trials.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    inline,
    lit,
    rank,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from trialmill import domain
from trialmill.domain import AREA
from trialmill.functions.labels import year_label
from trialmill.functions.rates import wilson_limits
from trialmill.functions.trials import (
    enrollment_bucket,
    is_closed,
    is_phased,
    is_stopped,
    summed_counts,
    termination_rate,
    trial_counts,
)
from trialmill.operators.rows import drop_nulls_without_pushdown, with_all_labels
from trialmill.sources.scratch import materialize

BUCKET_COLUMN = "enrollment_bucket"


def risk_cube(trials: DataFrame) -> DataFrame:
    """Build a cube of termination rate and mean duration over the four dashboard filters.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8 for area, 4 for phase, 2 for sponsor
    class and 1 for enrollment bucket.
    """
    dimensions = [AREA, "phase_clean", "lead_sponsor_class", BUCKET_COLUMN]
    label_cols = [
        expr(f"if(rolled_up & {bit} = 0, {name}, '{domain.ALL}') AS {name}")
        for bit, name in zip((8, 4, 2, 1), dimensions)
    ]
    return (
        trials.withColumn(BUCKET_COLUMN, coalesce(enrollment_bucket(), lit("Unknown")))
        .groupBy(*dimensions)
        .agg(
            *trial_counts(),
            F.sum("duration_months").alias("months"),
            count("duration_months").alias("n_timed"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *summed_counts(),
            try_divide(F.sum("months"), F.sum("n_timed")).alias("avg_duration_months"),
        )
        .select(
            "rolled_up",
            *label_cols,
            "total_trials",
            "terminated_trials",
            termination_rate(),
            "avg_duration_months",
        )
    )


def enrollment_risk_ratios(trials: DataFrame) -> DataFrame:
    """Compute each enrollment bucket's risk ratio against the highest-enrollment bucket.

    Returns both the crude ratio and the Mantel-Haenszel ratio stratified by area and phase.
    """
    *smaller_buckets, reference_bucket = domain.ENROLLMENT_BUCKETS
    is_reference = col(BUCKET_COLUMN) == reference_bucket
    comparison_buckets = when(is_reference, lit(smaller_buckets)).otherwise(
        array(BUCKET_COLUMN)
    )
    n1, s1, n0, s0 = map(col, ("n1", "s1", "n0", "s0"))
    crude_ratio = try_divide(F.sum(s1) / F.sum(n1), F.sum(s0) / F.sum(n0))
    adjusted_ratio = try_divide(
        F.sum(s1 * (n0 / (n1 + n0))), F.sum(s0 * (n1 / (n1 + n0)))
    )
    return (
        _count_by_stratum(
            drop_nulls_without_pushdown(trials.filter(is_phased()), "enrollment_count")
        )
        .withColumn("compared", explode(comparison_buckets))
        # One 2x2 contingency table per bucket and stratum; a group with no trials has null counts.
        .groupBy("compared", AREA, "phase_clean")
        .agg(
            F.sum(when(~is_reference, col("total_trials"))).alias("n1"),
            F.sum(when(~is_reference, col("terminated_trials"))).alias("s1"),
            F.sum(when(is_reference, col("total_trials"))).alias("n0"),
            F.sum(when(is_reference, col("terminated_trials"))).alias("s0"),
        )
        .groupBy(col("compared").alias(BUCKET_COLUMN))
        .agg(
            F.sum(n1).alias("n_trials"),
            count(n1 + n0).cast("int").alias("n_strata"),
            crude_ratio.alias("crude_risk_ratio"),
            adjusted_ratio.alias("adjusted_risk_ratio"),
        )
        .filter(col("n_trials").isNotNull())
    )


def standardized_area_rates(trials: DataFrame) -> DataFrame:
    """Compare each area's observed stops with those expected from its phase and enrollment mix."""
    stratum_window = Window.partitionBy("phase_clean", BUCKET_COLUMN)
    risk = F.sum("terminated_trials").over(stratum_window) / F.sum("total_trials").over(
        stratum_window
    )
    stratum_counts = materialize(_count_by_stratum(trials), "cells")
    overall_pct = stratum_counts.agg(
        F.sum("terminated_trials") * 100.0 / F.sum("total_trials")
    ).scalar()
    ratio = try_divide("observed_stops", "expected_stops")
    return (
        stratum_counts.withColumn("risk", risk)
        .groupBy(AREA)
        .agg(
            F.sum("total_trials").alias("total_trials"),
            F.sum("terminated_trials").alias("observed_stops"),
            F.sum(col("total_trials") * col("risk")).alias("expected_stops"),
        )
        .withColumns(
            {
                "observed_to_expected": ratio,
                "standardized_rate_pct": ratio * overall_pct,
            }
        )
    )


def factor_associations(trials: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between termination and each of five factors."""
    factors = {
        "area": col(AREA),
        "phase": when(is_phased(), col("phase_clean")),
        "sponsor_class": col("lead_sponsor_class"),
        BUCKET_COLUMN: enrollment_bucket(),
        "start_year": year_label(col("start_date_parsed")),
    }
    n = col("total_trials")
    stops = col("terminated_trials")
    risk = col("risk")
    factor_window = Window.partitionBy("factor")
    # Combines a level's stopped and non-stopped cells; null if no trials or all trials stopped.
    chi_square_term = try_divide(F.pow(stops - n * risk, 2), n * risk * (1 - risk))
    statistics = (
        trials.groupBy(*[value.alias(name) for name, value in factors.items()])
        .agg(*trial_counts())
        .unpivot(
            ["total_trials", "terminated_trials"], list(factors), "factor", "level"
        )
        .filter(col("level").isNotNull())
        .groupBy("factor", "level")
        .agg(*summed_counts())
        .withColumn(
            "risk", F.sum(stops).over(factor_window) / F.sum(n).over(factor_window)
        )
        .groupBy("factor")
        .agg(
            F.sum(n).alias("n_trials"),
            count("*").cast("int").alias("n_levels"),
            when(count("*") > 1, F.sum(chi_square_term)).alias("chi_square"),
        )
        .withColumn("cramers_v", sqrt(col("chi_square") / col("n_trials")))
    )
    return with_all_labels(statistics, "factor", list(factors)).fillna(
        0, ["n_trials", "n_levels"]
    )


def outcomes_by_start_year(trials: DataFrame) -> DataFrame:
    """Count outcomes per area and start year, with the closed-trial stop rate and its 95% CI."""
    outcomes = (domain.COMPLETED, *domain.STOPPED_STATUSES)
    status = col("overall_status")
    n_stopped = col("n_stopped")
    n_closed = col("n_stopped") + col("n_completed")
    lower, upper = wilson_limits(n_stopped, n_closed)
    return (
        drop_nulls_without_pushdown(trials, "start_date_parsed")
        .groupBy(AREA, year("start_date_parsed").alias("start_year"))
        .agg(
            *[
                count_if(status == outcome).alias(f"n_{outcome.lower()}")
                for outcome in outcomes
            ],
            (count("*") - count_if(status.isin(*outcomes))).alias("n_other"),
            F.sum("terminated_flag").alias("n_stopped"),
        )
        .withColumns(
            {
                "closed_stop_rate": try_divide(n_stopped, n_closed),
                "rate_low": lower,
                "rate_high": upper,
            }
        )
        .drop("n_stopped")
    )


def rate_sensitivity(trials: DataFrame) -> DataFrame:
    """Compute each area's termination rate and rank under alternative numerators and denominators.

    The registry marks a trial's status as unknown when its sponsor no longer reports on it.
    Counting these "silent" trials as stopped gives an upper bound.
    """
    status = col("overall_status")
    include_all = lit(True)
    is_unknown = status == domain.UNKNOWN_STATUS
    definitions = {
        "headline": (include_all, is_stopped()),
        "suspensions are not stops": (
            include_all,
            status.isin(*domain.FINAL_STOP_STATUSES),
        ),
        "withdrawn trials left out": (
            ~status.eqNullSafe(domain.WITHDRAWN),
            is_stopped(),
        ),
        "closed trials only": (is_closed(), is_stopped()),
        "closed trials, silent ones as stops": (
            is_closed() | is_unknown,
            is_stopped() | is_unknown,
        ),
    }
    definition_structs = [
        struct(
            lit(name).alias("definition"),
            is_included.alias("counts"),
            is_stop.alias("is_stop"),
        )
        for name, (is_included, is_stop) in definitions.items()
    ]
    rank_window = Window.partitionBy("definition").orderBy(desc("termination_rate_pct"))
    return (
        trials.groupBy(AREA, "overall_status", "terminated_flag")
        .agg(count("*").alias("total_trials"))
        .select(AREA, "total_trials", inline(array(*definition_structs)))
        .filter("counts")
        .withColumn("terminated_trials", expr("if(is_stop, total_trials, 0)"))
        .groupBy("definition", AREA)
        .agg(*summed_counts())
        .select("*", termination_rate())
        .withColumn("risk_rank", rank().over(rank_window))
    )


def _count_by_stratum(trials: DataFrame) -> DataFrame:
    strata = trials.groupBy(
        AREA, "phase_clean", enrollment_bucket().alias(BUCKET_COLUMN)
    )
    return strata.agg(*trial_counts())
