"""Test the quality classifier on held-out texts, and FTRL against its objective function."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import column
from trialmill.llm.logistic import sigmoid
from trialmill.llm.quality import N_FEATURES, Ftrl, score_quality, train_quality_model

VOCABULARY = random_words(Random(0), 300)


def example(rng, label, n_phrases=8):
    """Generate synthetic text whose label is encoded only in the order of two words."""
    marker = "read this" if label else "this read"
    return " ".join(
        " ".join([*rng.choices(VOCABULARY, k=4), marker]) for _ in range(n_phrases)
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [(n, example(rng, n % 2)) for n in range(600)]
    docs_df = create_documents_df(
        spark, [*rows, rows[0], (600, None), (601, ""), (None, "x")]
    )
    labels = [(n, n % 2) for n in range(601)] + [
        (0, 0),
        (601, None),
        (None, 1),
        (999, 1),
    ]
    return with_conflicting_columns(docs_df, "quality"), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training, max_rows=500, shard_rows=200)


def test_ftrl_weight_minimises_cumulative_regularised_linear_loss():
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    rng = np.random.default_rng(1)
    z = np.zeros(1)
    n = np.zeros(1)
    feature = np.array([0])
    grid = np.linspace(-3, 3, 60_001)
    objective = (
        ftrl.l1 * np.abs(grid) + (ftrl.l2 + ftrl.beta / ftrl.alpha) / 2 * grid**2
    )
    grad_sq_sum = 0.0
    for value in rng.normal(size=60):
        weight = ftrl.weights(z, n)[0]
        label = float(value + rng.normal() > 0)
        gradient = (sigmoid(weight * value) - label) * value
        sigma = ((grad_sq_sum + gradient**2) ** 0.5 - grad_sq_sum**0.5) / ftrl.alpha
        grad_sq_sum += gradient**2
        objective += gradient * grid + sigma / 2 * (grid - weight) ** 2
        ftrl.learn(z, n, feature, np.array([value]), label)
        assert ftrl.weights(z, n)[0] == pytest.approx(
            grid[objective.argmin()], abs=1e-4
        )


def test_model_learns_word_order_and_is_sparse(spark, model):
    rng = Random(2)
    scored_df = score_quality(
        create_documents_df(spark, [(n, example(rng, n % 2)) for n in range(200)]),
        model,
    )
    assert (
        np.mean([row.predicted == row.doc_id % 2 for row in scored_df.collect()]) > 0.97
    )
    assert 0 < len(model.features) < N_FEATURES / 50


def test_model_is_independent_of_partitioning(training, model):
    docs_df, labels_df = (df.repartition(5) for df in training)
    retrained = train_quality_model(docs_df, labels_df, max_rows=500, shard_rows=200)
    assert np.array_equal(retrained.features, model.features)
    assert retrained.weights == pytest.approx(model.weights)


def test_handles_edge_case_rows(spark, model):
    rng = Random(3)
    good_prefix_text = example(rng, 1, 50) + " " + example(rng, 0, 30_000)
    rows = [(1, None), (2, ""), (2, ""), (3, " \n"), (None, good_prefix_text)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "predicted"
    )
    assert_conflicting_columns_preserved(
        actual := score_quality(docs_df, model).collect()
    )
    (blank_text_score,) = {row.score for row in actual if row.doc_id}
    assert len(actual) == 5 and 0 < blank_text_score < 1
    assert [row.predicted for row in actual if row.doc_id is None] == [0]


def test_untrained_model_returns_neutral_score(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert column(
        score_quality(create_documents_df(spark, [(1, "text")]), model), "score"
    ) == [0.5]
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
