"""Queries for the standard reports and for detailed risk and time series analysis."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.jobs.export import write_risk_cube
from trialmill.plans import analysis, risk, sketches, timelines
from trialmill.queries.dataset import Dataset
from trialmill.sources.scratch import create_scratch_folder


def termination_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the termination rate by therapeutic area, highest first."""
    return analysis.termination_by_area(Dataset(spark, folder).trials())


def termination_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the termination rate by phase, in phase order."""
    return analysis.termination_by_phase(Dataset(spark, folder).trials())


def termination_by_area_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the termination rate for each area and phase."""
    return analysis.termination_by_area_phase(Dataset(spark, folder).trials())


def duration_by_area_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean duration in months for each area and phase."""
    return analysis.duration_by_area_phase(Dataset(spark, folder).trials())


def stop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count stopped trials by keyword-based stop reason category."""
    return analysis.stop_reasons(Dataset(spark, folder).trials())


def termination_by_sponsor_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the termination rate by lead sponsor class, highest first."""
    return analysis.termination_by_sponsor_class(Dataset(spark, folder).trials())


def termination_by_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the termination rate by enrollment bucket, in ascending order of enrollment."""
    return analysis.termination_by_enrollment(Dataset(spark, folder).trials())


def starts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count trials started per year in each area."""
    return analysis.starts_by_year(Dataset(spark, folder).trials())


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs as a single row."""
    return analysis.headline_kpis(Dataset(spark, folder).trials())


def termination_risk_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cube of termination rate and duration over the dashboard filters."""
    return write_risk_cube(
        Dataset(spark, folder).trials(), create_scratch_folder(spark, "cube")
    )


def enrollment_risk_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Return termination risk ratios by enrollment bucket, adjusted for area and phase."""
    return risk.enrollment_risk_ratios(Dataset(spark, folder).trials())


def area_rates_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each area's observed stops with those expected from its phase and enrollment mix."""
    return risk.standardized_area_rates(Dataset(spark, folder).trials())


def risk_factor_association(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the association between each trial characteristic and termination."""
    return risk.factor_associations(Dataset(spark, folder).trials())


def outcomes_by_start_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return stop rates among closed trials by start cohort, with confidence intervals."""
    return risk.outcomes_by_start_year(Dataset(spark, folder).trials())


def time_to_stop_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Kaplan-Meier survival probability by phase and days since trial start."""
    return timelines.survival_by_phase(Dataset(spark, folder).trials())


def duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact duration quantiles by area, phase and termination flag."""
    return timelines.duration_distribution(Dataset(spark, folder).trials())


def starts_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled yearly starts per area, with growth, moving average and running total."""
    return timelines.starts_trend(Dataset(spark, folder).trials())


def active_trials_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, started, ended and stopped trials per month and area."""
    return timelines.active_by_month(Dataset(spark, folder).trials())


def approx_enrollment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate enrollment percentiles per area and phase, for reviewing bucket boundaries."""
    return sketches.enrollment_quantiles(Dataset(spark, folder).trials())


def termination_rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare area rankings under alternative definitions of the termination rate."""
    return risk.rate_sensitivity(Dataset(spark, folder).trials())
