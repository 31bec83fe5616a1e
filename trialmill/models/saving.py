"""Storage for model artifacts: the fitted model, its scores and its holdout evaluation report."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from trialmill.sources import files
from trialmill.sources.exchange import write_and_read_back

log = logging.getLogger(__name__)


def model_path(folder: str) -> str:
    """Return the path of the fitted model within `folder`."""
    return files.join(folder, "model")


def save_scores(scores: DataFrame, folder: str) -> DataFrame:
    """Write a training run's scores alongside its model, and return them read back from storage."""
    return write_and_read_back(scores, files.join(folder, "scores"))


def load_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scores written by `save_scores`."""
    files.require(spark, files.join(folder, "scores"), "scores of the saved model")
    return spark.read.parquet(files.join(folder, "scores"))


def save_report(metrics: DataFrame, folder: str) -> None:
    """Log a single row of evaluation metrics and write it as JSON alongside the model."""
    report = metrics.first().asDict()
    log.info("evaluation of the model in %s: %s", folder, report)
    files.write_text(
        metrics.sparkSession, files.join(folder, "report.json"), json.dumps(report)
    )


def load_report(spark: SparkSession, folder: str) -> dict:
    """Load the metrics written by `save_report`."""
    return json.loads(files.read_text(spark, files.join(folder, "report.json")))
