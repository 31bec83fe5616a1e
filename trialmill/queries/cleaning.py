"""Data cleaning and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.jobs import clean
from trialmill.plans import cleaning
from trialmill.queries.dataset import Dataset
from trialmill.schemas import TRIALS
from trialmill.sources import files
from trialmill.sources.exchange import scan_table
from trialmill.sources.extracts import land_extracts
from trialmill.sources.scratch import create_scratch_folder


def clean_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job on the raw snapshot and return the cleaned trials."""
    source = Dataset(spark, folder).path("trials_raw")
    output = create_scratch_folder(spark, "cleaning")
    clean.clean_raw_table(spark, source, output, "parquet", "parquet")
    return scan_table(spark, files.join(output, clean.CLEAN), TRIALS)


def clean_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job on the raw CSV extracts and read back its CSV output."""
    output = create_scratch_folder(spark, "cleaning")
    clean.clean_extracts(spark, _land_csv_extracts(spark, folder), output)
    return scan_table(spark, files.join(output, clean.CLEAN), TRIALS, "csv")


def read_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw CSV extracts, quarantining invalid files and records."""
    extracts_dir = _land_csv_extracts(spark, folder)
    return clean.accept_extracts(
        spark, extracts_dir, create_scratch_folder(spark, "quarantine")
    )


def normalize_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Replace missing-value tokens in the raw snapshot with null."""
    return cleaning.normalize_missing(Dataset(spark, folder).table("trials_raw"))


def parse_dates_and_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's parsed dates, duration in days and enrollment, before range checks."""
    return cleaning.parse_values(Dataset(spark, folder).table("trials_raw")).select(
        "nct_id",
        "start_date_parsed",
        "completion_date_parsed",
        "duration_days",
        "enrollment_number",
    )


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize what each cleaning step changed or dropped."""
    return cleaning.cleaning_audit(Dataset(spark, folder).table("trials_raw"))


def cleaning_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows counted by each cleaning audit metric, with the offending value."""
    source = Dataset(spark, folder).path("trials_raw")
    return clean.write_issue_log(
        spark, source, create_scratch_folder(spark, "issues"), "parquet"
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing values in each raw column."""
    return cleaning.null_profile(Dataset(spark, folder).table("trials_raw"))


def _land_csv_extracts(spark: SparkSession, folder: str) -> str:
    landing_dir = create_scratch_folder(spark, "extracts")
    land_extracts(Dataset(spark, folder).table("csv_extracts"), landing_dir)
    return landing_dir
