"""Queries that run a streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.queries.dataset import Dataset
from trialmill.sources.scratch import create_scratch_folder
from trialmill.streaming import alerts, collection, monitors, suspensions, trials
from trialmill.streaming.feed import StreamSource, published


def stream_collect_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Update the raw table incrementally from the API response stream and return it."""
    source, output = _create_feed_and_output_dir(spark, folder, "api_responses")
    collection.collect_continuously(source, output).awaitTermination()
    return collection.collected_so_far(spark, output)


def stream_clean_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned change log, deduplicated to one row per trial version."""
    source, output = _create_feed_and_output_dir(spark, folder, "study_updates")
    trials.log_clean_updates(source, output).awaitTermination()
    return trials.clean_log(spark, output)


def stream_upsert_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the update stream into the stored trials table and return its contents."""
    source, checkpoint_dir = _create_feed_and_output_dir(spark, folder, "study_updates")
    table = Dataset(spark, folder).stored_trials("trials")
    trials.start_upsert_stream(
        source, table.location, checkpoint_dir
    ).awaitTermination()
    return table.trials_with_version()


def stream_termination_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live termination rate by area."""
    source, output = _create_feed_and_output_dir(spark, folder, "study_updates")
    trials.start_headline_rates_stream(
        source, Dataset(spark, folder).trials(), output
    ).awaitTermination()
    return trials.live_headline(spark, output)


def stream_stop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per watchlist for each watched trial newly reported as stopped."""
    source, output = _create_feed_and_output_dir(spark, folder, "study_updates")
    watchlists_df, raw_df = map(
        Dataset(spark, folder).table, ("watchlists", "trials_raw")
    )
    alerts.start_stop_alert_stream(
        source, watchlists_df, raw_df, output
    ).awaitTermination()
    return alerts.get_alerts_table(spark, output).read()


def stream_suspension_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Track whether each suspended study resumed, stopped or remained suspended."""
    source, output = _create_feed_and_output_dir(spark, folder, "study_updates")
    suspensions.follow_suspensions(source, output).awaitTermination()
    return suspensions.suspensions(spark, output)


def stream_weekly_stop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count stop reports by week, area and reason."""
    source, output = _create_feed_and_output_dir(spark, folder, "study_updates")
    monitors.weekly_stop_reasons(source, output).awaitTermination()
    return published(spark, output)


def stream_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality metrics for the update stream by arrival date."""
    source, output = _create_feed_and_output_dir(spark, folder, "study_updates")
    monitors.daily_feed_quality(source, output).awaitTermination()
    return published(spark, output)


def stream_request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report failed requests and fetched studies per area over sliding one-day windows."""
    source, output = _create_feed_and_output_dir(spark, folder, "api_responses")
    monitors.request_health(source, output).awaitTermination()
    return published(spark, output)


def _create_feed_and_output_dir(
    spark: SparkSession, folder: str, table: str
) -> tuple[StreamSource, str]:
    return StreamSource(
        spark, Dataset(spark, folder).path(table)
    ), create_scratch_folder(spark, "stream")
