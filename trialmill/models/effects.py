"""Estimate the mutually adjusted effects of area, phase, enrollment and industry sponsorship.

All terms are indicators, so trials fall into at most 160 covariate patterns, and the likelihood
depends only on their counts. Spark aggregates those counts in one pass, and Newton's method then
runs on a table whose size is bounded regardless of data volume. Coefficients have a unit ridge
penalty, which keeps them finite for terms that are rare or perfectly predict a stop.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from trialmill.domain import AREA, SNAPSHOT_DATE
from trialmill.functions.trials import enrollment_bucket, is_phased, is_stopped
from trialmill.operators.rows import drop_nulls_without_pushdown
from trialmill.plans.timelines import follow_up

# Maps each indicator term to its source column. The reference is a non-industry
# Phase 1 oncology trial with 500 or more participants.
TERMS = {
    **dict.fromkeys(("cardiology", "neurology", "immunology"), AREA),
    **dict.fromkeys(("Early Phase 1", "Phase 2", "Phase 3", "Phase 4"), "phase_clean"),
    **dict.fromkeys(("<50", "50-199", "200-499"), "enrollment_bucket"),
    "INDUSTRY": "lead_sponsor_class",
}

# Takes coefficients and returns the log-likelihood, its gradient and the information matrix.
Likelihood = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def odds_ratios(trials: DataFrame) -> DataFrame:
    """Estimate odds ratios for stopping by logistic regression on phased trials with an enrollment.

    The ratios are null if all of those trials stopped, or none did.
    """
    counts = _count_patterns(trials.filter(is_phased()), is_stopped())
    n, stops = counts["n"], counts["stops"]
    design = np.column_stack([_decode_indicators(counts["pattern"]), np.ones_like(n)])

    def log_likelihood(coefficients):
        margin = design @ coefficients
        log_normalizer = np.logaddexp(0, margin)
        risk = np.exp(margin - log_normalizer)
        information = design.T @ (design * (n * risk * (1 - risk))[:, None])
        return (
            stops @ margin - n @ log_normalizer,
            design.T @ (stops - n * risk),
            information,
        )

    ratios = pa.nulls(len(TERMS) + 1, pa.float64())
    if 0 < stops.sum() < n.sum():
        ratios = np.exp(
            _maximize_likelihood(
                log_likelihood, penalty=np.append(np.ones(len(TERMS)), 0)
            )
        )
    columns = {
        "term": [*TERMS, "intercept"],
        "n_trials": n @ design,
        "odds_ratio": ratios,
    }
    return trials.sparkSession.createDataFrame(pa.table(columns))


def hazard_ratios(trials: DataFrame, cutoff_date: date = SNAPSHOT_DATE) -> DataFrame:
    """Estimate hazard ratios for stopping by Cox regression, using Breslow's method for ties.

    Counts are aggregated by pattern and day, and cleaning caps follow-up at 7,305 days.
    """
    counts = _count_patterns(follow_up(trials, cutoff_date), col("is_stop"), "day_no")
    patterns, pattern_idx = np.unique(counts["pattern"], return_inverse=True)
    days, day_idx = np.unique(counts["day_no"], return_inverse=True)
    exit_counts, stop_counts = np.zeros((2, len(days), len(patterns)), dtype=np.int64)
    exit_counts[day_idx, pattern_idx] = counts["n"]
    stop_counts[day_idx, pattern_idx] = counts["stops"]
    at_risk = np.cumsum(exit_counts[::-1], axis=0)[::-1]
    design = _decode_indicators(patterns)
    daily_stops = stop_counts.sum(axis=1)
    term_stops = stop_counts.sum(axis=0) @ design

    def log_likelihood(coefficients):
        hazards = at_risk * np.exp(design @ coefficients)
        total_hazard = hazards.sum(axis=1)
        weights = hazards / total_hazard[:, None]
        means = weights @ design
        second_moments = design.T @ (design * (daily_stops @ weights)[:, None])
        return (
            term_stops @ coefficients - daily_stops @ np.log(total_hazard),
            term_stops - daily_stops @ means,
            second_moments - means.T @ (means * daily_stops[:, None]),
        )

    columns = {
        "term": list(TERMS),
        "n_trials": exit_counts.sum(axis=0) @ design,
        "n_stops": term_stops,
        "hazard_ratio": np.exp(
            _maximize_likelihood(log_likelihood, penalty=np.ones(len(TERMS)))
        ),
    }
    return trials.sparkSession.createDataFrame(pa.table(columns))


def _count_patterns(
    trials: DataFrame, is_stop: Column, *keys: str
) -> dict[str, np.ndarray]:
    """Count trials (`n`) and `stops` by `keys` and `pattern`, a bitmask with one bit per term."""
    bits = [
        when(col(column) == term, 1 << bit).otherwise(0)
        for bit, (term, column) in enumerate(TERMS.items())
    ]
    counts = (
        drop_nulls_without_pushdown(trials, "enrollment_count")
        .withColumn("enrollment_bucket", enrollment_bucket())
        .groupBy(reduce(add, bits).alias("pattern"), *keys)
        .agg(count("*").alias("n"), count_if(is_stop).alias("stops"))
        .toArrow()
    )
    return {name: counts[name].to_numpy() for name in counts.column_names}


def _decode_indicators(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(TERMS))) & 1


def _maximize_likelihood(
    log_likelihood: Likelihood, penalty: np.ndarray, max_steps: int = 200
) -> np.ndarray:
    """Maximize the penalized log-likelihood using Newton's method with step halving."""

    def objective(coefficients):
        return log_likelihood(coefficients)[0] - penalty @ coefficients**2 / 2

    coefficients = np.zeros(len(penalty))
    for _ in range(max_steps):
        _, gradient, information = log_likelihood(coefficients)
        step = np.linalg.solve(
            information + np.diag(penalty), gradient - penalty * coefficients
        )
        if np.abs(step).max() < 1e-7:
            return coefficients + step
        min_objective = objective(coefficients)
        min_objective -= 1e-12 * abs(min_objective)
        while not objective(coefficients + step) >= min_objective:
            step /= 2
        coefficients = coefficients + step
    raise ArithmeticError(f"the fit did not converge in {max_steps} steps")
