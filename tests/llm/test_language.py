"""Tests for language identification on held-out text in synthetic, random-syllable languages."""

from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import struct

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, column
from trialmill.llm.language import (
    LanguageModel,
    codewords,
    identify_language,
    filter_by_language,
    train_language_model,
)
from trialmill.llm.saving import load_model, save_model

SYLLABLES = [consonant + vowel for consonant in "bdklmnrstж" for vowel in "aeioué"]
LANGUAGES = [f"l{n:02}" for n in range(14)]


def generate_text(rng, language, n_words):
    """Generate random text. All languages share the same syllables but differ in frequencies."""
    ranked_syllables = Random(language).sample(SYLLABLES, len(SYLLABLES))
    weights = [1 / (rank + 3) for rank in range(len(ranked_syllables))]
    return " ".join(
        "".join(rng.choices(ranked_syllables, weights, k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    labels = LANGUAGES * 20 + LANGUAGES[:1] * 300
    rows = [(1, generate_text(rng, lang, rng.randint(5, 150)), lang) for lang in labels]
    return create_documents_df(
        spark, [*rows, rows[0], (2, None, "l00"), (3, "", "l01"), (4, "ba", None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(with_conflicting_columns(training, "docs", "n"), 100)


@pytest.mark.parametrize(
    "n_languages, distance", [(2, 1), (4, 4), (6, 16), (14, 12), (150, 18)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(
    n_languages, distance
):
    codebook = codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= distance
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_identifies_held_out_texts_despite_class_imbalance(spark, model):
    rng = Random(2)
    docs = create_documents_df(
        spark, [(0, generate_text(rng, lang, 40), lang) for lang in LANGUAGES * 20]
    )
    predictions = identify_language(docs, model).toPandas()
    assert (predictions.lang_pred == predictions.lang).mean() > 0.97
    assert predictions.score.between(0, 1).all() and predictions.ambiguous.mean() < 0.03


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits(model):
    margins = 4.0 * model.codewords[5]
    margins[:4] *= -1
    assert model.decode(margins[None]).argmax() == 5

    differing_bits = np.flatnonzero(model.codewords[5] != model.codewords[6])
    flipped_bits = differing_bits[: len(differing_bits) // 2 + 1]
    margins = 4.0 * model.codewords[5]
    margins[flipped_bits] *= -1
    reliability = np.ones(model.codewords.shape)
    assert replace(model, reliability=reliability).decode(margins[None]).argmax() == 6
    reliability[5, flipped_bits] = 0.1
    reliability /= reliability.sum(axis=1, keepdims=True)
    assert replace(model, reliability=reliability).decode(margins[None]).argmax() == 5


def test_model_is_unchanged_by_repartitioning_and_serialization(
    spark, training, model, tmp_path
):
    save_model(
        spark,
        train_language_model(training.repartition(5), 100),
        str(tmp_path / "model"),
    )
    loaded = load_model(spark, LanguageModel, str(tmp_path / "model"))
    assert loaded.languages.tolist() == LANGUAGES
    assert np.array_equal(loaded.weights, model.weights) and np.array_equal(
        loaded.bias, model.bias
    )


def test_handles_edge_case_rows(spark, model):
    rng = Random(3)
    bilingual_text = (
        generate_text(rng, "l01", 3_000) + " " + generate_text(rng, "l02", 100_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ²"),
        (None, bilingual_text),
        (None, bilingual_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "Score", "lang_pred"
    )
    assert_conflicting_columns_preserved(
        result := identify_language(docs, model).collect()
    )
    predictions = [
        (row.doc_id or 0, row.lang_pred, row.score > 0, row.ambiguous) for row in result
    ]
    undetermined = [(doc_id, "und", False, True) for doc_id in (1, 2, 3)]
    assert sorted(predictions) == [(0, "l02", True, False)] * 2 + undetermined
    assert column(filter_by_language(docs, model), "lang_pred") == ["mine"] * 2
    assert filter_by_language(docs, model, wanted=["l01"]).isEmpty()
    assert identify_language(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "languages, expected",
    [([], ("und", True)), (["x"], ("x", False)), (["y", "x"], ("x", True))],
)
def test_prediction_with_zero_one_or_tied_languages(spark, languages, expected):
    model = train_language_model(
        create_documents_df(spark, [(1, "same", lang) for lang in languages])
    )
    predictions_df = identify_language(create_documents_df(spark, [(1, "same")]), model)
    predictions_df = predictions_df.withColumn(
        "verdict", struct("lang_pred", "ambiguous")
    )
    assert collect_as_dict(predictions_df, "doc_id", "verdict") == {1: expected}
