"""Forecast a trial's stop risk and duration from features known when it starts.

Both models regress on area, phase, sponsor class and enrollment. Trials are pre-aggregated by
feature combination in one pass, so training iterates over a few thousand rows at any scale.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    log2,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from trialmill.concurrency import run_together
from trialmill.domain import AREA, COMPLETED, MAX_DURATION_MONTHS
from trialmill.functions.trials import enrollment_bucket, is_closed, trial_counts
from trialmill.models.saving import load_scores, model_path, save_report, save_scores
from trialmill.operators.joins import lookup_join
from trialmill.operators.quantiles import exact_quantiles
from trialmill.operators.rows import sort_and_number_rows
from trialmill.sources import files
from trialmill.sources.exchange import validate_overwrite_path, write_and_read_back
from trialmill.sources.scratch import materialize, scratch_scope

_FEATURE_COLUMNS = [AREA, "phase_clean", "lead_sponsor_class", "size_known", "log_size"]
_IS_TRAIN = "data_split = 'train'"
_IS_TEST = "data_split = 'test'"
_SPONSOR_EFFECTS_TABLE = "sponsor_effects"
UPDATED_SCORES = "updated_scores"

# The prior precision of a sponsor's effect on the log-odds: a standard deviation of about 0.3.
_SPONSOR_PRECISION = 10.0


def train_risk_model(
    trials: DataFrame, folder: str, test_from: date = date(2018, 1, 1)
) -> DataFrame:
    """Train a stop risk model on closed trials started before `test_from`, and score every trial.

    Combines a logistic regression with per-sponsor effects, which are shrunk more for sponsors
    with fewer trials. Saves the model and its ROC AUC on the later closed trials. The baseline
    scores by enrollment bucket alone.
    """
    spark = trials.sparkSession
    df = _with_features(trials).withColumn("bucket", enrollment_bucket())
    split = _assign_data_split(is_closed(), test_from)
    df = df.select(
        "nct_id", split, "terminated_flag", "bucket", "lead_sponsor", *_FEATURE_COLUMNS
    )
    with scratch_scope():
        df = materialize(df, "designs")
        train_groups = df.filter(_IS_TRAIN).groupBy(
            *_FEATURE_COLUMNS, col("terminated_flag").alias("label")
        )
        model = _fit(
            train_groups.count(),
            LogisticRegression(family="binomial"),
            neutral_labels=[0, 1],
        )

        def score_and_evaluate() -> DataFrame:
            margins = _with_predictions(model, df, _margin())
            sponsor_effects = _estimate_sponsor_effects(margins.filter(_IS_TRAIN))
            sponsor_effects = write_and_read_back(
                sponsor_effects, files.join(folder, _SPONSOR_EFFECTS_TABLE)
            )
            scores = save_scores(
                _compute_risk_scores(margins, sponsor_effects).drop(
                    "lead_sponsor", *_FEATURE_COLUMNS
                ),
                folder,
            )
            save_report(_risk_report(scores), folder)
            return scores.drop("bucket")

        return run_together(
            spark, score_and_evaluate, lambda: _save_pipeline(spark, model, folder)
        )[0]


def score_risk(trials: DataFrame, folder: str) -> DataFrame:
    """Add `risk_score` using a saved model. Missing and unseen values are treated as typical."""
    spark = trials.sparkSession
    margins = _with_predictions(
        _load_pipeline(spark, folder), _with_features(trials), _margin()
    )
    sponsor_effects = spark.read.parquet(files.join(folder, _SPONSOR_EFFECTS_TABLE))
    return _compute_risk_scores(margins, sponsor_effects).select(
        *trials.columns, "risk_score"
    )


def rescore_updated(trials: DataFrame, folder: str, output_folder: str) -> DataFrame:
    """Rescore trials that have a `last_update_id` with a saved model; write and return the scores.

    `previous_score` is the trial's score at training time. If the model is missing, the job fails
    without overwriting the existing scores.
    """
    scores = score_risk(trials.filter(col("last_update_id").isNotNull()), folder)
    previous_scores = load_scores(trials.sparkSession, folder)
    previous_scores = previous_scores.selectExpr(
        "nct_id", "risk_score AS previous_score"
    )
    comparison_df = scores.join(previous_scores, "nct_id", "left").select(
        "nct_id", "last_update_id", "overall_status", "previous_score", "risk_score"
    )
    return write_and_read_back(comparison_df, files.join(output_folder, UPDATED_SCORES))


def train_duration_model(
    trials: DataFrame, folder: str, test_from: date = date(2015, 1, 1)
) -> DataFrame:
    """Train on completed trials started before `test_from`, and forecast every trial's duration.

    The target is log duration, so the model predicts a typical duration rather than a mean skewed
    by the long tail. Saves the model and its mean absolute error on the later completed trials.
    The baseline predicts the median by area and phase.
    """
    spark = trials.sparkSession
    has_outcome = (col("overall_status") == COMPLETED) & col(
        "duration_months"
    ).isNotNull()
    split = _assign_data_split(has_outcome, test_from)
    df = _with_features(trials).select(
        "nct_id", split, "duration_months", *_FEATURE_COLUMNS
    )
    with scratch_scope():
        df = materialize(df, "designs")
        label = F.round(avg(log1p("duration_months")), 6).alias("label")
        train_df = (
            df.filter(_IS_TRAIN)
            .groupBy(*_FEATURE_COLUMNS)
            .agg(label, count("*").alias("count"))
        )
        model = _fit(train_df, LinearRegression(solver="l-bfgs"), neutral_labels=[0])

        def score_and_evaluate() -> DataFrame:
            scores = save_scores(
                _with_predictions(model, df, _predicted_months()), folder
            )
            save_report(_duration_report(scores), folder)
            return scores.drop(*_FEATURE_COLUMNS)

        return run_together(
            spark, score_and_evaluate, lambda: _save_pipeline(spark, model, folder)
        )[0]


def forecast_duration(trials: DataFrame, folder: str) -> DataFrame:
    """Add `predicted_months` using a saved model."""
    forecasts = _with_predictions(
        _load_pipeline(trials.sparkSession, folder),
        _with_features(trials),
        _predicted_months(),
    )
    return forecasts.select(*trials.columns, "predicted_months")


def _with_features(trials: DataFrame) -> DataFrame:
    """Add `size_known` and `log_size`, which is log2(enrollment / 64) rounded to the nearest 0.5.

    `log_size` is clamped so that placeholder enrollments do not become high-leverage outliers.
    """
    log_ratio = least(greatest(log2("enrollment_count") - 6, lit(-6)), lit(6))
    has_enrollment = col("enrollment_count").isNotNull()
    log_size = when(has_enrollment, rint(log_ratio * 2) / 2).otherwise(0.0)
    return trials.withColumns({"size_known": has_enrollment, "log_size": log_size})


def _assign_data_split(has_outcome: Column, test_from: date) -> Column:
    start_date = col("start_date_parsed")
    split = when(start_date < test_from, "train").when(start_date >= test_from, "test")
    return coalesce(when(has_outcome, split), lit("score")).alias("data_split")


def _fit(
    train_df: DataFrame, estimator: Estimator, neutral_labels: list[int]
) -> PipelineModel:
    """Fit a pipeline to rows weighted by `count`. Near-zero-weight dummy rows allow empty input."""
    dummy_df = train_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(neutral_labels)).alias("label"), lit(1e-6).alias("count")
    )
    train_df = train_df.unionByName(dummy_df, allowMissingColumns=True)
    # Sort the rows so the fit is deterministic regardless of input partitioning.
    train_df = materialize(
        sort_and_number_rows(train_df, *_FEATURE_COLUMNS, "label"), "cells"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=1 << 13
    )
    estimator.setParams(weightCol="count", regParam=1e-4, tol=1e-5)
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    # Drop the training summary: it references the session, which is not serializable once an
    # Observation has been used.
    model.stages[-1]._java_obj.setSummary(
        train_df.sparkSession._jvm.scala.Option.empty()
    )
    return model


def _save_pipeline(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    validate_overwrite_path(spark, model_path(folder), "{metadata,stages}")
    model.write().overwrite().save(model_path(folder))


def _load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    files.require(spark, model_path(folder), "saved model")
    return PipelineModel.load(model_path(folder))


def _with_predictions(
    model: PipelineModel, df: DataFrame, prediction: Column
) -> DataFrame:
    """Score distinct feature combinations and join back, which is far cheaper than scoring each row."""
    predictions = model.transform(df.select(*_FEATURE_COLUMNS).distinct()).select(
        *_FEATURE_COLUMNS, prediction
    )
    return lookup_join(df, materialize(predictions, "design-scores"), _FEATURE_COLUMNS)


def _margin() -> Column:
    return vector_to_array(col("rawPrediction"))[1].alias("margin")


def _predicted_months() -> Column:
    months = least(greatest(expm1("prediction"), lit(0)), lit(MAX_DURATION_MONTHS))
    return months.alias("predicted_months")


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _estimate_sponsor_effects(margins: DataFrame) -> DataFrame:
    """Estimate each sponsor's log-odds offset by one Newton step from zero under a normal prior."""
    risk = _sigmoid(col("margin"))
    residual_sum = F.sum(col("terminated_flag") - risk)
    return (
        margins.filter(col("lead_sponsor").isNotNull())
        .groupBy("lead_sponsor")
        .agg(
            (residual_sum / (F.sum(risk * (1 - risk)) + _SPONSOR_PRECISION)).alias(
                "effect"
            )
        )
    )


def _compute_risk_scores(margins: DataFrame, sponsor_effects: DataFrame) -> DataFrame:
    risk = _sigmoid(col("margin") + zeroifnull("effect"))
    joined_df = lookup_join(margins, sponsor_effects, ["lead_sponsor"], "left")
    return joined_df.withColumn("risk_score", risk).drop("margin", "effect")


def _risk_report(scores: DataFrame) -> DataFrame:
    """Compute model and baseline ROC AUC from test trial counts per score. Ties count as half."""
    train_df = scores.filter(_IS_TRAIN)
    test_df = scores.filter(_IS_TEST)
    bucket_rates = train_df.groupBy("bucket").agg(
        avg("terminated_flag").alias("baseline")
    )
    # Round to five decimals to bound the number of ROC thresholds.
    rounded_score = (rint(col("score") * 1e5) / 1e5).alias("score")
    positives = col("terminated_trials").cast("double")
    negatives = col("total_trials") - positives
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy("score"))
        - negatives / 2
    )
    auc = try_divide(
        F.sum(positives * col("outscored")), F.sum(positives) * F.sum(negatives)
    )
    return (
        lookup_join(test_df, bucket_rates, ["bucket"], "left")
        .unpivot("terminated_flag", ["risk_score", "baseline"], "scorer", "score")
        .groupBy("scorer", rounded_score)
        .agg(*trial_counts())
        .withColumn("outscored", negatives_below)
        .groupBy("scorer")
        .agg(F.sum("total_trials").alias("n"), auc.alias("auc"))
        .selectExpr(
            "coalesce(max(n), 0) AS n_test",
            "max(auc) FILTER (WHERE scorer = 'risk_score') AS roc_auc",
            "max(auc) FILTER (WHERE scorer = 'baseline') AS baseline_roc_auc",
        )
    )


def _duration_report(scores: DataFrame) -> DataFrame:
    def compute_medians(*keys: str) -> DataFrame:
        train_df = scores.filter(_IS_TRAIN)
        return exact_quantiles(train_df, keys, "duration_months", {"median": 0.5}).drop(
            "n_values"
        )

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("duration_months")))

    group_keys = [AREA, "phase_clean"]
    test_df = lookup_join(
        scores.filter(_IS_TEST), compute_medians(*group_keys), group_keys, "left"
    )
    overall_median = compute_medians("data_split").select("median").scalar()
    return test_df.withColumn("median", coalesce("median", overall_median)).agg(
        count("*").alias("n_test"),
        mean_absolute_error("predicted_months").alias("mean_absolute_error"),
        mean_absolute_error("median").alias("baseline_mean_absolute_error"),
    )
