"""Streaming jobs that update the change log, trials table and headline rates from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from trialmill.domain import AREA
from trialmill.jobs.load import upsert_updates
from trialmill.jobs.summary import IncrementalSummary
from trialmill.plans.cleaning import clean_trials
from trialmill.schemas import TRIALS
from trialmill.sources.parquet import read_with_schema
from trialmill.sources.trials_table import TrialsTable
from trialmill.streaming.feed import (
    StreamSource,
    deduplicate_stream,
    checkpoint_path,
    result_path,
)

_VERSION_SCHEMA = {"update_id": "BIGINT", "changed_at": "TIMESTAMP_NTZ"}


def log_clean_updates(feed: StreamSource, output: str) -> StreamingQuery:
    """Append each cleaned trial version to the change log exactly once, excluding deletes."""
    versions_df = clean_trials(
        feed.updates().filter(~col("is_removed")), carry=list(_VERSION_SCHEMA)
    )
    writer = deduplicate_stream(versions_df, ["update_id"]).writeStream.format(
        "parquet"
    )
    return feed.start(
        writer.option("path", result_path(output)), checkpoint_path(output)
    )


def clean_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the change log records committed by `log_clean_updates`."""
    return read_with_schema(spark, result_path(output), {**_VERSION_SCHEMA, **TRIALS})


def start_upsert_stream(
    feed: StreamSource, table_path: str, checkpoint_dir: str
) -> StreamingQuery:
    """Idempotently upsert each micro-batch into the existing trials table at `table_path`."""
    table = TrialsTable(feed.spark, table_path)
    table.require()
    updates_df = feed.updates()
    return feed.for_each_batch(
        updates_df, lambda batch_df, _: upsert_updates(table, batch_df), checkpoint_dir
    )


def start_headline_rates_stream(
    feed: StreamSource, trials_df: DataFrame, output: str
) -> StreamingQuery:
    """Initialize the rates by area from `trials_df`, then apply trial updates and deletes."""
    summary = _get_headline_summary(feed.spark, output)
    summary.start(trials_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary.apply(batch_df, lit(batch_id))

    return feed.for_each_batch(feed.updates(), process_batch, checkpoint_path(output))


def live_headline(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest rates published by `start_headline_rates_stream`."""
    return _get_headline_summary(spark, output).current()


def _get_headline_summary(spark: SparkSession, output: str) -> IncrementalSummary:
    return IncrementalSummary(spark, result_path(output), [AREA], keep_history=False)
