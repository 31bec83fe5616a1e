"""Text classifiers for stop reasons and therapeutic areas."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    avg,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
    xxhash64,
)

from trialmill.domain import AREA, AREAS, OTHER_REASON
from trialmill.functions.text import phrases, words
from trialmill.models.naive_bayes import NaiveBayes
from trialmill.models.saving import model_path, save_report, save_scores
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import first_per_key
from trialmill.plans.reasons import (
    CATEGORY_COLUMN,
    NEGATION_PATTERN,
    classified_stops,
    get_latest_reviewer_labels,
)


def train_reason_classifier(
    trials: DataFrame,
    labels: DataFrame,
    folder: str,
    test_from: date = date(2026, 5, 15),
) -> DataFrame:
    """Train on reviewer labels created before `test_from`, and classify every stop reason.

    Saves the model and its accuracy on the later labels, with the keyword rules as the baseline.
    """
    label_date = col("labeled_at").cast("date")
    split = when(label_date < test_from, "train").when(label_date >= test_from, "test")
    stops = (
        _with_reason_terms(classified_stops(trials))
        .join(get_latest_reviewer_labels(labels), "nct_id", "left")
        .withColumn("data_split", split.otherwise("unlabelled"))
        .select("nct_id", "data_split", "reviewer_category", CATEGORY_COLUMN, "terms")
    )
    train_df = _filter_split(stops, "train")
    model = NaiveBayes.train(
        train_df, "reviewer_category", model_path(folder), default=OTHER_REASON
    )
    scores = save_scores(model.predict(stops, "predicted_category"), folder)
    save_report(
        _evaluate_accuracy(
            scores, "reviewer_category", "predicted_category", CATEGORY_COLUMN
        ),
        folder,
    )
    return scores.drop(CATEGORY_COLUMN)


def classify_reasons(trials: DataFrame, folder: str) -> DataFrame:
    """Return a saved model's `predicted_category` and `confidence` for each stop with a reason."""
    model = NaiveBayes.load(trials.sparkSession, model_path(folder))
    stops = _with_reason_terms(classified_stops(trials))
    return model.predict(stops.select("nct_id", "terms"), "predicted_category")


def train_area_classifier(
    trials: DataFrame, folder: str, test_from: date = date(2022, 1, 1)
) -> DataFrame:
    """Train on the text of trials started before `test_from`, and predict every trial's area.

    A confident prediction of a different area indicates a trial mislabelled by its first search
    term. Saves the model and its accuracy on the later trials. The baseline predicts the most
    frequent area among training trials with the same conditions text.
    """
    split = when(col("start_date_parsed") >= test_from, "test").otherwise("train")
    documents = _with_area_terms(trials).select(
        "nct_id",
        split.alias("data_split"),
        AREA,
        xxhash64("conditions").alias("listed"),
        "terms",
    )
    model = NaiveBayes.train(
        _filter_split(documents, "train"), AREA, model_path(folder), default=AREAS[0]
    )
    scores = save_scores(model.predict(documents, "predicted_area"), folder)

    train_areas = _filter_split(scores, "train").filter(col(AREA).isNotNull())
    train_areas = train_areas.groupBy("listed", col(AREA).alias("usual_area")).count()
    baseline_areas = first_per_key(
        train_areas, ["listed"], [-col("count"), "usual_area"]
    )
    comparison_df = lookup_join(scores, baseline_areas, ["listed"], "left")
    comparison_df = comparison_df.fillna({"usual_area": model.commonest_label()})
    save_report(
        _evaluate_accuracy(comparison_df, AREA, "predicted_area", "usual_area"), folder
    )
    return scores.drop("listed")


def classify_areas(trials: DataFrame, folder: str) -> DataFrame:
    """Return a saved model's `predicted_area` and `confidence` for each trial."""
    model = NaiveBayes.load(trials.sparkSession, model_path(folder))
    return model.predict(
        _with_area_terms(trials).select("nct_id", "terms"), "predicted_area"
    )


def _with_reason_terms(stops: DataFrame) -> DataFrame:
    """Tokenize the stop reason into `terms`.

    Negated phrases yield bigrams instead of unigrams, so "no safety issue" does not add "safety".
    """
    affirmed_tokens = words(regexp_replace("why_stopped", NEGATION_PATTERN, "."))
    negated_tokens = words(
        array_join(regexp_extract_all("why_stopped", lit(NEGATION_PATTERN), 0), " ")
    )
    terms = array_union(affirmed_tokens, phrases(col("denied"), 2))
    return stops.withColumn("denied", negated_tokens).withColumn("terms", terms)


def _with_area_terms(trials: DataFrame) -> DataFrame:
    """Tokenize the title and conditions into `terms`, adding the suffixes of long words.

    Suffixes help classify out-of-vocabulary words, such as one ending in "carditis".
    """
    text = lower(concat_ws(" ", "brief_title", "conditions"))
    long_words = F.filter("terms", lambda word: octet_length(word) > 6)
    suffixes = transform(long_words, lambda word: substring(word, -3, 3))
    return trials.withColumn(
        "terms", array_distinct(regexp_extract_all(text, lit(r"\p{L}{2,}"), 0))
    ).withColumn("terms", concat("terms", suffixes))


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("data_split") == split)


def _evaluate_accuracy(
    scores: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    def accuracy(column: str) -> Column:
        return avg(col(column).eqNullSafe(col(label_col)).cast("double"))

    return _filter_split(scores, "test").agg(
        count("*").alias("n_test"),
        accuracy(prediction_col).alias("accuracy"),
        accuracy(baseline_col).alias("baseline_accuracy"),
    )
