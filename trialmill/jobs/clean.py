"""Jobs that transform raw studies into cleaned trials and report on data quality."""

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from trialmill.plans import cleaning
from trialmill.schemas import RAW_TRIALS
from trialmill.sources import files
from trialmill.sources.exchange import (
    FileFormat,
    read_table,
    write_and_read_back,
    write_table,
)
from trialmill.sources.extracts import read_extracts
from trialmill.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Output paths, relative to the job's output directory.
CLEAN = "clean"
CLEANING_AUDIT = "cleaning_audit.json"
QUALITY_REPORT = "data_quality.md"
ISSUE_LOG = "issue_log"
REJECTED_EXTRACTS = "rejected_extracts"


def clean_raw_table(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: FileFormat = "csv",
    file_format: FileFormat = "csv",
) -> None:
    """Clean a raw table and write the resulting trials along with an audit of the changes."""
    _write_clean(
        read_table(spark, source, RAW_TRIALS, source_format), output, file_format
    )


def clean_extracts(
    spark: SparkSession, extracts_dir: str, output: str, file_format: FileFormat = "csv"
) -> None:
    """Clean a directory of untrusted CSV extracts like `clean_raw_table`. Does not deduplicate."""
    with scratch_scope():
        _write_clean(accept_extracts(spark, extracts_dir, output), output, file_format)


def accept_extracts(spark: SparkSession, extracts_dir: str, output: str) -> DataFrame:
    """Return the valid records from CSV extracts and quarantine rejected files and records."""
    valid_df, rejected_df = read_extracts(spark, extracts_dir)
    write_table(rejected_df, files.join(output, REJECTED_EXTRACTS))
    return valid_df


def write_issue_log(
    spark: SparkSession, source: str, output: str, source_format: FileFormat = "csv"
) -> DataFrame:
    """Write and return the rows counted by each audit metric, so they can be fixed upstream."""
    issues_df = cleaning.issue_log(read_table(spark, source, RAW_TRIALS, source_format))
    return write_and_read_back(issues_df, files.join(output, ISSUE_LOG))


def _write_clean(raw: DataFrame, output: str, file_format: FileFormat) -> None:
    observation = Observation()
    write_table(
        cleaning.clean_and_audit(raw, observation),
        files.join(output, CLEAN),
        file_format,
    )
    metrics = observation.get

    rows = [
        f"| {name.replace('_', ' ').capitalize()} | {value} |"
        for name, value in metrics.items()
    ]
    report = "\n".join(
        ["# Data quality", "", "| Check | Result |", "| --- | ---: |", *rows, ""]
    )
    log.info("%s", report)
    files.write_text(
        raw.sparkSession, files.join(output, CLEANING_AUDIT), json.dumps(metrics) + "\n"
    )
    files.write_text(raw.sparkSession, files.join(output, QUALITY_REPORT), report)
