"""Multinomial naive Bayes, stored as a table of weights per term and label.

Training is one aggregation and scoring is one join, so the vocabulary and label set can both scale
with the data. Spark ML's implementation must hold them in one process, or hash the terms.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    min_by,
    struct,
    when,
)

from trialmill.operators.joins import lookup_join
from trialmill.sources import files
from trialmill.sources.exchange import scan_table, write_table
from trialmill.sources.scratch import materialize, scratch_scope

# Sentinel added once to every document: its counts are the class sizes and its weights the priors.
_PRIOR_TERM = ""

# Weights are fixed-point integers, so a document's score doesn't depend on summation order.
_FIXED_POINT_SCALE = 1e6

_WEIGHTS_SCHEMA = {
    "term": "STRING",
    "label": "STRING",
    "weight": "BIGINT",
    "unseen": "BIGINT",
    "n_known": "BIGINT",
}


@dataclass(frozen=True)
class NaiveBayes:
    """A classifier backed by sparse log-probabilities, one row per observed `term` and `label` pair.

    On a label's prior row, `unseen` is the log-probability of a term never observed with that
    label. A term's `weight` is its log-probability relative to `unseen`. `n_known` sums to one over
    each term's rows, so summing it over a document counts the in-vocabulary terms.
    """

    weights: DataFrame

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label_col: str,
        folder: str,
        default: str,
        smoothing: float = 0.2,
    ) -> "NaiveBayes":
        """Train a model to predict `label_col` from the `terms` array, and save it in `folder`.

        If there are no labelled examples, the model predicts `default` for every document.
        """
        spark = examples.sparkSession
        labelled_df = examples.filter(col(label_col).isNotNull())
        occurrences = labelled_df.select(
            _explode_terms(), col(label_col).alias("label")
        )
        with scratch_scope():
            counts = materialize(
                occurrences.groupBy("term", "label").count(), "term-counts"
            )
            if counts.isEmpty():
                counts = spark.createDataFrame(
                    [(_PRIOR_TERM, default, 1)], counts.schema
                )
            write_table(_weights(counts, smoothing), files.join(folder, "weights"))
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NaiveBayes":
        """Load the model that `train` saved in `folder`."""
        return cls(scan_table(spark, files.join(folder, "weights"), _WEIGHTS_SCHEMA))

    def commonest_label(self) -> str:
        """Return the most frequent label in the training data."""
        priors = self.weights.filter(col("term") == _PRIOR_TERM)
        return priors.orderBy(desc("weight"), "label").first()["label"]

    def predict(self, documents: DataFrame, prediction_col: str) -> DataFrame:
        """Replace `terms` with the most likely label and its `confidence`.

        The other columns must uniquely identify each row.
        """
        key_cols = [name for name in documents.columns if name != "terms"]
        document_window = Window.partitionBy(*key_cols)
        score = col("weight") + col("unseen") * F.sum("n_known").over(document_window)
        odds = exp(
            (col("score") - F.max("score").over(document_window)) / _FIXED_POINT_SCALE
        )
        return (
            lookup_join(
                documents.select(*key_cols, _explode_terms()), self.weights, ["term"]
            )
            .groupBy(*key_cols, "label")
            .agg(*[F.sum(name).alias(name) for name in ("weight", "unseen", "n_known")])
            .withColumn("score", score)
            .withColumn("odds", floor(odds * _FIXED_POINT_SCALE**2))
            .groupBy(*key_cols)
            .agg(
                min_by("label", struct(-col("score"), "label")).alias(prediction_col),
                (_FIXED_POINT_SCALE**2 / F.sum("odds")).alias("confidence"),
            )
        )


def _explode_terms() -> Column:
    return explode(concat(lit([_PRIOR_TERM]), "terms")).alias("term")


def _weights(counts: DataFrame, smoothing: float) -> DataFrame:
    def fixed_point_log(ratio: Column) -> Column:
        return floor(log(ratio) * _FIXED_POINT_SCALE)

    n_documents = F.sum(when(col("term") == _PRIOR_TERM, col("count")))
    vocab_size = counts.agg(count_distinct("term")).scalar()
    priors = (
        counts.groupBy("label")
        .agg(
            n_documents.alias("n_texts"), (F.sum("count") - n_documents).alias("n_uses")
        )
        .select(
            lit(_PRIOR_TERM),
            "label",
            fixed_point_log(col("n_texts") + smoothing),
            fixed_point_log(smoothing / (col("n_uses") + vocab_size * smoothing)),
            lit(0),
        )
    )
    is_first_label = col("label") == F.min("label").over(Window.partitionBy("term"))
    term_weight = fixed_point_log(1 + col("count") / smoothing)
    terms = counts.filter(col("term") != _PRIOR_TERM)
    terms = terms.select(
        "term", "label", term_weight, lit(0), is_first_label.cast("long")
    )
    return priors.toDF(*_WEIGHTS_SCHEMA).union(terms)
