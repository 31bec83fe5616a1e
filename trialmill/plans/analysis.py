"""The eight standard reports on early trial termination, and their headline KPIs.

Each report scans the cleaned trials once with partial aggregation, so only a few rows per task are
shuffled. Reports use additive measures, so one `aggregate_trial_measures` scan can feed them all.
Terminated, withdrawn and suspended trials all count as stopped.
"""

from collections.abc import Callable, Mapping
from functools import reduce, wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    length,
    lit,
    min_by,
    struct,
    when,
)

from trialmill import domain
from trialmill.domain import AREA
from trialmill.functions.labels import ordinal_position, year_label
from trialmill.functions.reuse import built_once
from trialmill.functions.trials import (
    enrollment_bucket,
    is_phased,
    is_stopped,
    stop_reason_category,
    summed_counts,
    termination_rate,
    trial_counts,
)
from trialmill.operators.rows import sort_and_number_rows, drop_nulls_without_pushdown
from trialmill.schemas import Schema

RATE_COLUMN = "termination_rate_pct"
_RATE_METRICS = {"total_trials": "BIGINT", RATE_COLUMN: "DOUBLE"}

Plan = Callable[[DataFrame], DataFrame]


class Report(NamedTuple):
    """A standard report's plan over trials, its plan over measures, and its output schema."""

    run: Plan
    of_tallies: Plan
    schema: Schema


REPORTS: dict[str, Report] = {}


def project_trial_measures(trials: DataFrame, *labels: str) -> DataFrame:
    """Select the dimensions in `labels` (all by default) and the additive measures per trial."""
    dimension_cols = [_dimensions()[name] for name in labels or _dimensions()]
    return trials.select(*dimension_cols, *_measures())


def aggregate_trial_measures(trials: DataFrame) -> DataFrame:
    """Sum measures by all report dimensions, grouping trials with a null duration separately."""
    measures = project_trial_measures(trials).withColumn(
        "is_timed", col("total_months").isNotNull()
    )
    total_months = F.sum("total_months").alias("total_months")
    return measures.groupBy(*_dimensions(), "is_timed").agg(
        *summed_counts(), total_months
    )


def _register_report(*labels: str, **figures: str) -> Callable[[Plan], Plan]:
    """Register a plan over measures in `REPORTS` and wrap it to accept a trials DataFrame."""

    def register(measures_plan: Plan) -> Plan:
        @wraps(measures_plan)
        def run(trials: DataFrame) -> DataFrame:
            return measures_plan(project_trial_measures(trials, *labels))

        schema = {**dict.fromkeys(labels, "STRING"), **figures, "row_no": "INT"}
        REPORTS[measures_plan.__name__] = Report(run, measures_plan, schema)
        return run

    return register


def termination_rates(trials: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute total trials, stopped trials and the termination rate, grouped by `keys`."""
    return trials.groupBy(*keys).agg(*trial_counts()).select("*", termination_rate())


@_register_report(
    AREA,
    total_trials="BIGINT",
    terminated_trials="BIGINT",
    termination_rate_pct="DOUBLE",
)
def termination_by_area(measures: DataFrame) -> DataFrame:
    """Compute the primary report: termination rate by therapeutic area, highest first."""
    rates = measures.groupBy(AREA).agg(*summed_counts()).select("*", termination_rate())
    return sort_and_number_rows(rates, desc(RATE_COLUMN), AREA)


@_register_report("phase_clean", **_RATE_METRICS)
def termination_by_phase(measures: DataFrame) -> DataFrame:
    """Compute the termination rate of phased trials by phase, in phase order."""
    return sort_and_number_rows(
        _aggregate_rates(measures.filter(is_phased()), "phase_clean"), _phase_order()
    )


@_register_report(AREA, "phase_clean", **_RATE_METRICS)
def termination_by_area_phase(measures: DataFrame) -> DataFrame:
    """Compute the termination rate of phased trials by area and phase."""
    rates = _aggregate_rates(measures.filter(is_phased()), AREA, "phase_clean")
    return sort_and_number_rows(rates, AREA, _phase_order())


@_register_report(AREA, "phase_clean", avg_duration_months="DOUBLE", n_trials="BIGINT")
def duration_by_area_phase(measures: DataFrame) -> DataFrame:
    """Average the non-null durations of phased trials by area and phase.

    Includes durations based on planned completion dates.
    """
    avg_duration = F.round(F.sum("total_months") / F.sum("total_trials"), 1).alias(
        "avg_duration_months"
    )
    with_duration = drop_nulls_without_pushdown(
        measures.filter(is_phased()), "total_months"
    )
    averages = with_duration.groupBy(AREA, "phase_clean").agg(
        avg_duration, F.sum("total_trials").alias("n_trials")
    )
    return sort_and_number_rows(averages, AREA, "phase_clean")


@_register_report("stop_reason_category", n_trials="BIGINT")
def stop_reasons(measures: DataFrame) -> DataFrame:
    """Count stopped trials with a stop reason by category, most frequent first."""
    category_col = "stop_reason_category"
    with_reason = drop_nulls_without_pushdown(
        measures.filter("terminated_trials > 0"), category_col
    )
    counts = with_reason.groupBy(category_col).agg(
        F.sum("total_trials").alias("n_trials")
    )
    return sort_and_number_rows(counts, desc("n_trials"), category_col)


@_register_report("lead_sponsor_class", **_RATE_METRICS)
def termination_by_sponsor_class(measures: DataFrame) -> DataFrame:
    """Compute the termination rate by lead sponsor class, highest first, with no minimum size."""
    return sort_and_number_rows(
        _aggregate_rates(measures, "lead_sponsor_class"),
        desc(RATE_COLUMN),
        "lead_sponsor_class",
    )


@_register_report("enrollment_bucket", **_RATE_METRICS)
def termination_by_enrollment(measures: DataFrame) -> DataFrame:
    """Compute the termination rate by enrollment bucket.

    Trials with zero enrollment have no bucket and are excluded.
    """
    rates = drop_nulls_without_pushdown(
        _aggregate_rates(measures, "enrollment_bucket"), "enrollment_bucket"
    )
    return sort_and_number_rows(
        rates, ordinal_position(col("enrollment_bucket"), domain.ENROLLMENT_BUCKETS)
    )


@_register_report(AREA, "start_year", trials_started="BIGINT")
def starts_by_year(measures: DataFrame) -> DataFrame:
    """Count trial starts by year and area. Years with no starts are omitted."""
    grouped = drop_nulls_without_pushdown(measures, "start_year").groupBy(
        AREA, "start_year"
    )
    counts = grouped.agg(F.sum("total_trials").alias("trials_started"))
    return sort_and_number_rows(counts, "start_year", AREA)


def union_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union standard report results into one long-format table for a single-source dashboard."""

    def to_common_schema(name: str) -> DataFrame:
        def get_columns_of_type(sql_type: str) -> list[str]:
            columns = [
                column
                for column, dtype in REPORTS[name].schema.items()
                if dtype == sql_type
            ]
            return [*columns, f"CAST(NULL AS {sql_type})"]

        return results[name].selectExpr(
            f"'{name}' AS result_name",
            "row_no",
            f"{get_columns_of_type('STRING')[0]} AS label_1",
            f"{get_columns_of_type('STRING')[1]} AS label_2",
            f"{get_columns_of_type('BIGINT')[0]} AS n_trials",
            f"{get_columns_of_type('DOUBLE')[0]} AS measure",
        )

    return reduce(DataFrame.unionByName, map(to_common_schema, results))


def headline_kpis(trials: DataFrame) -> DataFrame:
    """Return a single row of KPIs.

    Includes portfolio totals, the phase and area with the highest termination rates, and a
    comparison of the rates for small and large trials.
    """
    grouped = trials.groupBy(AREA, "phase_clean", enrollment_bucket().alias("size"))
    rates_by_dimension = (
        grouped.agg(*trial_counts())
        .withColumn("portfolio", lit(domain.ALL))
        .unpivot(["total_trials", "terminated_trials"], None, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(*summed_counts())
        .select("*", termination_rate())
    )
    dimension = col("dimension")
    label = col("label")

    def get_max_rate_row(condition: Column) -> Column:
        return min_by(struct("*"), when(condition, struct(-col(RATE_COLUMN), label)))

    kpis = rates_by_dimension.agg(
        get_max_rate_row(dimension == "portfolio").alias("portfolio"),
        get_max_rate_row(
            (dimension == "phase_clean") & (label != domain.NO_PHASE)
        ).alias("phase"),
        get_max_rate_row(dimension == AREA).alias("area"),
        get_max_rate_row(
            (dimension == "size") & (label == domain.ENROLLMENT_BUCKETS[0])
        ).alias("small"),
        get_max_rate_row(
            (dimension == "size") & (label == domain.ENROLLMENT_BUCKETS[-1])
        ).alias("large"),
    )
    return kpis.selectExpr(
        "coalesce(portfolio.total_trials, 0) AS total_trials",
        "coalesce(portfolio.terminated_trials, 0) AS terminated_trials",
        f"portfolio.{RATE_COLUMN}",
        "phase.label AS riskiest_phase",
        f"phase.{RATE_COLUMN} AS riskiest_phase_rate_pct",
        "area.label AS riskiest_area",
        f"area.{RATE_COLUMN} AS riskiest_area_rate_pct",
        f"small.{RATE_COLUMN} AS small_trial_rate_pct",
        f"large.{RATE_COLUMN} AS large_trial_rate_pct",
        "try_divide(small.terminated_trials / small.total_trials,"
        " large.terminated_trials / large.total_trials) AS small_to_large_ratio",
    )


def reconciliation(trials: DataFrame) -> DataFrame:
    """Compute control totals by area and phase to reconcile a loaded table with its source."""
    return trials.groupBy(AREA, "phase_clean").agg(
        count("*").alias("n_trials"),
        F.sum("terminated_flag").alias("terminated_trials"),
        count("duration_months").alias("n_with_duration"),
        count("enrollment_count").alias("n_with_enrollment"),
        F.min("nct_id").alias("min_nct_id"),
        F.max("nct_id").alias("max_nct_id"),
        F.min("start_date_parsed").alias("first_start"),
        F.sum(length(concat_ws("", "brief_title", "why_stopped"))).alias("text_chars"),
    )


@built_once
def _dimensions() -> dict[str, Column]:
    derived_cols = {
        "enrollment_bucket": enrollment_bucket(),
        "start_year": year_label(col("start_date_parsed")),
        "stop_reason_category": when(is_stopped(), stop_reason_category()),
    }
    source_cols = {
        name: col(name) for name in (AREA, "phase_clean", "lead_sponsor_class")
    }
    return source_cols | {name: expr.alias(name) for name, expr in derived_cols.items()}


@built_once
def _measures() -> tuple[Column, ...]:
    return (
        lit(1).alias("total_trials"),
        col("terminated_flag").alias("terminated_trials"),
        col("duration_months").alias("total_months"),
    )


def _aggregate_rates(measures: DataFrame, *keys: str) -> DataFrame:
    counts = measures.groupBy(*keys).agg(*summed_counts())
    return counts.select(*keys, "total_trials", termination_rate())


@built_once
def _phase_order() -> Column:
    return ordinal_position(col("phase_clean"), domain.PHASE_LABELS.values())
