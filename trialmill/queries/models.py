"""Statistical and machine learning model queries."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.concurrency import run_together
from trialmill.jobs.load import upsert_updates
from trialmill.models import (
    absorption,
    bootstrap,
    classifiers,
    effects,
    forecasts,
    topics,
)
from trialmill.queries.dataset import Dataset
from trialmill.sources.scratch import create_scratch_folder


def bootstrap_area_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute termination rates by area with 95% bootstrap intervals, clustered by sponsor."""
    return bootstrap.area_rate_intervals(Dataset(spark, folder).trials())


def termination_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate adjusted termination odds ratios for area, phase, size and industry."""
    return effects.odds_ratios(Dataset(spark, folder).trials())


def stop_hazard_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate adjusted hazard ratios of stopping for area, phase, size and industry."""
    return effects.hazard_ratios(Dataset(spark, folder).trials())


def eventual_stop_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a study in each status eventually stops permanently."""
    dataset = Dataset(spark, folder)
    return absorption.stop_probabilities(
        dataset.table("trials_raw"), dataset.table("study_updates")
    )


def termination_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on closed trials and score every trial's risk of early termination."""
    trials_df = Dataset(spark, folder).trials()
    return forecasts.train_risk_model(
        trials_df, create_scratch_folder(spark, "risk-model")
    )


def score_updated_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Score new and updated trials with the saved risk model, and include previous scores."""
    dataset = Dataset(spark, folder)
    model_path = create_scratch_folder(spark, "risk-model")
    table = dataset.stored_trials()
    run_together(
        spark,
        lambda: forecasts.train_risk_model(dataset.trials(), model_path),
        lambda: upsert_updates(table, dataset.table("study_updates")),
    )
    output = create_scratch_folder(spark, "scores")
    return forecasts.rescore_updated(table.trials_with_version(), model_path, output)


def duration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each trial's duration, assuming it runs to completion."""
    trials_df = Dataset(spark, folder).trials()
    return forecasts.train_duration_model(
        trials_df, create_scratch_folder(spark, "duration-model")
    )


def area_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each trial's area from its title and conditions to detect mislabeled trials."""
    trials_df = Dataset(spark, folder).trials()
    return classifiers.train_area_classifier(
        trials_df, create_scratch_folder(spark, "area-model")
    )


def stop_reason_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each stop reason's category with a classifier trained on manual labels."""
    dataset = Dataset(spark, folder)
    output = create_scratch_folder(spark, "reason-model")
    return classifiers.train_reason_classifier(
        dataset.trials(), dataset.table("reason_labels"), output
    )


def discover_stop_reason_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a topic to each unclassified stop reason."""
    return topics.reason_topics(Dataset(spark, folder).trials())
