"""Time series and survival analysis of trials.

Each plan pre-aggregates by day, month or year, so its size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    month,
    product,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from trialmill.domain import AREA, SNAPSHOT_DATE
from trialmill.functions.trials import is_phased, is_stopped, trial_counts
from trialmill.operators.quantiles import exact_quantiles
from trialmill.operators.rows import (
    drop_nulls_without_pushdown,
    filter_without_pushdown,
)

_DURATION_QUANTILES = {
    "min_months": 0,
    "p25_months": 0.25,
    "median_months": 0.5,
    "p75_months": 0.75,
    "p90_months": 0.9,
    "max_months": 1,
}


def follow_up(trials: DataFrame, cut_off: date = SNAPSHOT_DATE) -> DataFrame:
    """Return phased trials started by `cut_off`, with days of follow-up (`day_no`) and `is_stop`.

    A trial that completed, or was still running at the cut-off, is censored.
    """
    start = col("start_date_parsed")
    end = col("completion_date_parsed")
    is_observed = col("duration_months").isNotNull() & (start <= cut_off)
    return filter_without_pushdown(trials.filter(is_phased()), is_observed).withColumns(
        {
            "day_no": datediff(least(end, lit(cut_off)), start),
            "is_stop": is_stopped() & (end <= cut_off),
        }
    )


def survival_by_phase(trials: DataFrame, cut_off: date = SNAPSHOT_DATE) -> DataFrame:
    """Compute the Kaplan-Meier survival probability per phase on each day with a stop event."""
    phase_window = Window.partitionBy("phase_clean")
    conditional_survival = 1 - col("n_stops") / col("n_at_risk")
    return (
        follow_up(trials, cut_off)
        .groupBy("phase_clean", "day_no")
        .agg(count("*").alias("n_leaving"), count_if("is_stop").alias("n_stops"))
        .withColumn(
            "n_at_risk", F.sum("n_leaving").over(phase_window.orderBy(desc("day_no")))
        )
        .filter(col("n_stops") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(phase_window.orderBy("day_no")),
        )
        .select("phase_clean", "day_no", "n_at_risk", "n_stops", "survival")
    )


def duration_distribution(trials: DataFrame) -> DataFrame:
    """Compute exact duration quantiles by area, phase and termination flag."""
    with_duration = drop_nulls_without_pushdown(
        trials.filter(is_phased()), "duration_months"
    )
    keys = [AREA, "phase_clean", "terminated_flag"]
    quantiles = exact_quantiles(
        with_duration, keys, "duration_months", _DURATION_QUANTILES
    )
    return quantiles.withColumnRenamed("n_values", "n_trials")


def starts_trend(trials: DataFrame) -> DataFrame:
    """Count trial starts per area and year, filling gaps with zero.

    Adds year-over-year growth, a three-year moving average and a running total.
    """
    year = col("counted_year")
    next_observed_year = lead(year).over(Window.partitionBy(AREA).orderBy(year))
    area_window = Window.partitionBy(AREA).orderBy("start_year")
    starts = col("trials_started")
    prev_starts = lag(starts).over(area_window)
    return (
        drop_nulls_without_pushdown(trials, "start_date_parsed")
        .groupBy(AREA, F.year("start_date_parsed").alias("counted_year"))
        .count()
        .withColumn("through", coalesce(next_observed_year - 1, year))
        .withColumn("start_year", explode(sequence(year, "through")))
        .selectExpr(
            AREA,
            "start_year",
            "if(start_year = counted_year, count, 0) AS trials_started",
        )
        .withColumns(
            {
                "growth_pct": try_divide((starts - prev_starts) * 100.0, prev_starts),
                "moving_avg_3y": avg(starts).over(area_window.rowsBetween(-2, 0)),
                "cumulative_trials": F.sum(starts).over(area_window),
            }
        )
    )


def active_by_month(trials: DataFrame) -> DataFrame:
    """Count active, started, ended and stopped trials per month and area.

    Trials with the same first and last month are aggregated before being exploded to one row per
    month. Cleaning limits each range to 241 months.
    """
    n_trials = col("total_trials")

    def to_month_index(date_col: str) -> Column:
        return F.year(date_col) * 12 + month(date_col) - 1

    def sum_in_month(month_col: str, value: Column) -> Column:
        return F.sum(when(col("month") == col(month_col), value).otherwise(0))

    metrics = {
        "n_active": F.sum(n_trials),
        "n_started": sum_in_month("first_month", n_trials),
        "n_ended": sum_in_month("last_month", n_trials),
        "n_stopped": sum_in_month("last_month", col("terminated_trials")),
        "active_enrollment": zeroifnull(F.sum("enrollment")),
    }
    return (
        drop_nulls_without_pushdown(trials, "duration_months")
        .groupBy(
            AREA,
            to_month_index("start_date_parsed").alias("first_month"),
            to_month_index("completion_date_parsed").alias("last_month"),
        )
        .agg(*trial_counts(), F.sum("enrollment_count").alias("enrollment"))
        .withColumn("month", explode(sequence("first_month", "last_month")))
        .groupBy(AREA, "month")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .selectExpr(
            AREA, "make_date(month div 12, month % 12 + 1, 1) AS month_start", *metrics
        )
    )
