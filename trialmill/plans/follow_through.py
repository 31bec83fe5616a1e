"""Compare planned and actual outcomes of trials that were ongoing in the snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, max_by, struct, when

from trialmill.functions.labels import bucketize
from trialmill.functions.rates import percent
from trialmill.functions.trials import enrollment_bucket, is_closed, is_ongoing
from trialmill.operators.rows import drop_nulls_without_pushdown, last_per_key
from trialmill.plans.analysis import termination_rates
from trialmill.plans.history import VERSION_ORDER, clean_versions

# Completion date slippage buckets. All but the last have an exclusive upper bound in days.
_SLIPPAGE_LABELS = (
    "brought forward",
    "unchanged",
    "up to 6 months late",
    "up to a year late",
    "later",
)
_SLIPPAGE_BOUNDS_DAYS = (0, 1, 184, 366)


def termination_by_planned_size(trials: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the termination rate of newly closed trials by planned and by final enrollment.

    A stopped trial reports only the participants it had enrolled, so the rate by final enrollment
    overstates the risk of small trials. Planned enrollment was known before the outcome.
    """
    planned = trials.filter(is_ongoing()).select(
        "nct_id", enrollment_bucket().alias("planned")
    )
    final = _get_latest_versions(updates, "enrollment_count").filter(is_closed())
    final = final.select(
        "nct_id", "terminated_flag", enrollment_bucket().alias("final")
    )
    joined = drop_nulls_without_pushdown(planned, "planned").join(
        drop_nulls_without_pushdown(final, "final"), "nct_id"
    )

    def build_metrics(basis: str) -> list[Column]:
        flag = when(col("basis") == basis, col("terminated_flag"))
        rate = percent(F.sum(flag), count(flag))
        return [count(flag).alias(f"{basis}_trials"), rate.alias(f"{basis}_rate_pct")]

    return (
        joined.unpivot(
            "terminated_flag", ["planned", "final"], "basis", "enrollment_bucket"
        )
        .groupBy("enrollment_bucket")
        .agg(*build_metrics("planned"), *build_metrics("final"))
    )


def termination_by_slippage(trials: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the current termination rate by slippage of the planned completion date.

    Slippage is measured to a trial's latest ongoing version, since the completion date on a
    stopped version is the stop date. Trials that closed without an ongoing update had no
    opportunity to reschedule and are excluded.
    """
    has_planned_date = (
        col("is_trial") & is_ongoing() & col("completion_date_parsed").isNotNull()
    )
    last_planned_date = max_by(
        "completion_date_parsed", when(has_planned_date, struct(*VERSION_ORDER))
    )
    latest_versions = _get_latest_versions(
        updates, "completion_date_parsed", last_plan=last_planned_date
    )
    baseline = trials.filter(is_ongoing()).selectExpr(
        "nct_id", "completion_date_parsed AS first_plan"
    )
    slippage_days = datediff("last_plan", "first_plan")
    joined = drop_nulls_without_pushdown(baseline, "first_plan").join(
        latest_versions.dropna(subset="last_plan"), "nct_id"
    )
    return termination_rates(
        joined,
        bucketize(slippage_days, _SLIPPAGE_BOUNDS_DAYS, _SLIPPAGE_LABELS).alias(
            "slippage"
        ),
    )


def _get_latest_versions(
    updates: DataFrame, column: str, **aggregates: Column
) -> DataFrame:
    """Return the latest version of each updated study that is still a trial."""
    selected_cols = [
        "nct_id",
        *VERSION_ORDER,
        "is_trial",
        "overall_status",
        "terminated_flag",
        column,
    ]
    versions = clean_versions(updates).select(*selected_cols)
    return last_per_key(versions, ["nct_id"], VERSION_ORDER, **aggregates).filter(
        "is_trial"
    )
