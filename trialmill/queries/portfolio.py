"""Sponsor, condition and trial similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.jobs.export import write_sponsor_sketches
from trialmill.plans import conditions, lookalikes, sketches, sponsors
from trialmill.queries.dataset import Dataset
from trialmill.sources.scratch import create_scratch_folder


def sponsor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute portfolio size, termination rate and duration for each lead sponsor."""
    return sponsors.scorecard(Dataset(spark, folder).trials())


def top_sponsors_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten sponsors with the most stopped trials in each area."""
    return sponsors.top_by_area(Dataset(spark, folder).trials())


def sponsor_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial with its sponsor's stop history as of the trial's start date."""
    return sponsors.track_record(Dataset(spark, folder).trials())


def resolve_sponsor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sponsor name variant to its canonical organisation name."""
    return sponsors.resolve_names(Dataset(spark, folder).trials())


def approx_distinct_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sponsors per area and start year from stored HyperLogLog sketches."""
    sketches_df = write_sponsor_sketches(
        Dataset(spark, folder).trials(), create_scratch_folder(spark, "hll")
    )
    return sketches.distinct_sponsors(sketches_df)


def termination_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the termination rate for each medical condition."""
    return conditions.termination_by_condition(Dataset(spark, folder).trials())


def condition_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring condition pairs with their association strength and termination rate."""
    return conditions.condition_pairs(Dataset(spark, folder).trials())


def condition_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster co-occurring conditions into families, as candidates for finer-grained areas."""
    return conditions.condition_families(Dataset(spark, folder).trials())


def competing_trials_at_start(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other trials on the same condition that were active when each trial started."""
    return conditions.competition_at_start(Dataset(spark, folder).trials())


def approx_frequent_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent conditions in each area's stopped trials, with estimated counts."""
    return sketches.frequent_stopped_conditions(Dataset(spark, folder).trials())


def near_duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Find trials that were registered twice under different IDs."""
    return lookalikes.double_registrations(Dataset(spark, folder).trials())


def comparable_closed_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ongoing trial's five most similar closed trials and their outcomes."""
    return lookalikes.comparable_closed_trials(Dataset(spark, folder).trials())


def termination_by_organisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the termination rate per sponsor after merging name variants and typos."""
    return sponsors.termination_by_organisation(Dataset(spark, folder).trials())
