"""Derived columns and aggregates over cleaned trials, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, lit, lower

from trialmill import domain
from trialmill.functions.labels import bucketize, classify_keywords
from trialmill.functions.rates import percent
from trialmill.functions.reuse import built_once
from trialmill.functions.text import list_items


@built_once
def is_stopped() -> Column:
    """Check whether the trial is terminated, withdrawn or suspended."""
    return col("terminated_flag") == 1


@built_once
def is_closed() -> Column:
    """Check whether the trial is stopped or completed. Never returns null."""
    return is_stopped() | col("overall_status").eqNullSafe(domain.COMPLETED)


@built_once
def is_ongoing() -> Column:
    """Check whether the trial is not yet recruiting, enrolling or otherwise active."""
    return col("overall_status").isin(*domain.ONGOING_STATUSES)


@built_once
def is_phased() -> Column:
    """Check whether the trial is in Early Phase 1 through Phase 4.

    Device and behavioural trials have no phase.
    """
    return col("phase_clean") != domain.NO_PHASE


@built_once
def enrollment_bucket() -> Column:
    """Return the trial's enrollment bucket, or null if the enrollment count is missing."""
    count = col("enrollment_count")
    return bucketize(count, domain.ENROLLMENT_BOUNDS, domain.ENROLLMENT_BUCKETS)


@built_once
def stop_reason_category(reason_col: str = "why_stopped") -> Column:
    """Categorize the stop reason in `reason_col` by keyword. Nulls are preserved."""
    return classify_keywords(
        col(reason_col), domain.STOP_REASON_RULES, domain.OTHER_REASON
    )


@built_once
def condition_names() -> Column:
    """Return the trial's distinct conditions in lowercase, or null if `conditions` is null."""
    conditions = list_items(lower("conditions"))
    return array_except(conditions, lit([domain.NO_CONDITIONS.lower()]))


@built_once
def trial_counts() -> tuple[Column, ...]:
    """Return the `total_trials` and `terminated_trials` aggregates for trial-level rows."""
    return F.count("*").alias("total_trials"), F.sum("terminated_flag").alias(
        "terminated_trials"
    )


@built_once
def summed_counts() -> tuple[Column, ...]:
    """Sum `total_trials` and `terminated_trials` over pre-aggregated rows."""
    return tuple(
        F.sum(name).alias(name) for name in ("total_trials", "terminated_trials")
    )


@built_once
def termination_rate() -> Column:
    """Compute `termination_rate_pct` from trial counts. The denominator includes ongoing trials."""
    return percent(col("terminated_trials"), col("total_trials")).alias(
        "termination_rate_pct"
    )
