"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a linear classifier over hashed byte n-grams that
separates the languages with that bit set from the rest. Model size is therefore logarithmic in the
number of languages, and predictions tolerate a few bit errors. Decoding is loss-weighted
(Escalera et al., 2010): each bit is weighted by its measured reliability for each language.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from trialmill.llm.columns import unique_column_name, with_struct_fields
from trialmill.llm.logistic import fit_logistic
from trialmill.llm.sampling import hash_uniform
from trialmill.llm.texts import text_udf
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import top_per_key, with_column_evaluated_once
from trialmill.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_HASH_BITS = 18
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTES_PER_CHUNK = 1 << 14
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
# Additive smoothing: the relative frequency assumed for an n-gram unseen in a language.
_SMOOTHING = 1e-6
# The n-gram count (about eight words) at which a text's features are shrunk by half.
_SHRINKAGE_NGRAMS = 200
_RIDGE = 0.01
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "runner_up": "string",
    "margin": "double",
    "ambiguous": "boolean",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    `codewords` (+1 or -1) and `reliability` have a row per language and a column per bit. The
    per-bit classifiers have a row of `weights` for each n-gram bucket, and a `bias`.
    """

    languages: np.ndarray
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert rows of per-bit log odds to per-language probabilities."""
        pos_weights, neg_weights = (
            self.reliability * (self.codewords == bit) for bit in (1, -1)
        )
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Two codewords differ in about half their bits, so doubling a loss difference gives log odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, else the best-separated random candidate."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1, -1], n_languages)[:, None], n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(64))
    return min(candidates, key=lambda code: np.triu(code @ code.T + n_bits, 1).max())


def train_language_model(
    docs: DataFrame, max_rows_per_language: int = 1_000
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows where either is null.

    Per-bit log-count ratios are computed from n-gram counts over the full text of every row. A
    logistic regression then recombines and calibrates them on a hash-based sample of at most
    `max_rows_per_language` distinct texts per language. The n-gram counts include duplicate rows.
    If there are no labelled rows, the model has no languages.
    """
    labelled = (
        docs.select(col("lang").cast("string"), "text").toDF("lang", "text").dropna()
    )
    with scratch_scope():
        counts = materialize(_count_ngrams(labelled), "ngrams")
        totals = counts.groupBy("lang").agg(
            F.sum("n").alias("n"), F.sum("docs").alias("docs")
        )
        totals = totals.toArrow().sort_by("lang")
        code = codewords(len(totals))
        code_bits = pa.array((code > 0).tolist(), pa.list_(pa.bool_()))
        language_stats = totals.append_column("sides", code_bits).rename_columns(
            {"n": "total"}
        )
        language_stats = docs.sparkSession.createDataFrame(language_stats)
        ratios = _log_count_ratios(counts.drop("docs"), language_stats, code)

    languages = np.array(totals["lang"].to_pylist(), str)
    sample = _sample_for_calibration(
        labelled, language_stats, ratios, max_rows_per_language
    )
    labels = np.searchsorted(languages, np.array(sample["lang"].to_pylist(), str))
    features = np.array(sample["evidence"].to_pylist()).reshape(
        len(sample), code.shape[1] + 1
    )
    features = np.column_stack([features, np.ones(len(features))])
    coefs = np.column_stack(
        [fit_logistic(features, bit[labels] > 0, _RIDGE) for bit in code.T]
    )

    n_correct = np.ones(code.shape)
    np.add.at(n_correct, labels, features @ coefs * code[labels] > 0)
    weights = ratios @ coefs[:-2].astype(np.float32) + coefs[-2].astype(np.float32)
    reliability = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(languages, code, reliability, weights, coefs[-1])


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, the `runner_up`, their `margin` and `ambiguous`.

    Predictions use the full `text` and no other column. A prediction is ambiguous if its margin is
    below `min_margin`, and ties go to the first language in code point order. If the text is null
    or has no letters, or the model has no languages, the result is `und`, with score 0 and flagged
    ambiguous. Existing columns with these names are replaced; all rows and other columns are kept.
    """
    return with_struct_fields(
        docs, _build_prediction_udf(model, min_margin)("text"), list(_PREDICTION_FIELDS)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_margin: float = 0.2,
) -> DataFrame:
    """Keep rows whose predicted language is unambiguous and in `wanted`, if given. Adds no columns."""
    temp_name = unique_column_name(docs)
    is_accepted = ~col(temp_name)["ambiguous"]
    if wanted is not None:
        is_accepted &= col(temp_name)["lang_pred"].isin(wanted)
    predictions = with_column_evaluated_once(
        docs, temp_name, _build_prediction_udf(model, min_margin)("text")
    )
    return predictions.filter(is_accepted).drop(temp_name)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all byte 1- to 4-grams of the lowercased words, in chunks."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    data = b" ".join([b"", *words, b"\0\0\0"])
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    for start in range(0, len(four_grams), _BYTES_PER_CHUNK):
        ngrams = four_grams[start : start + _BYTES_PER_CHUNK].copy() & _NGRAM_MASKS
        yield (ngrams * _FIBONACCI_MULTIPLIER >> 32 - _HASH_BITS).ravel()


def _extract_features(text: str, weights: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weights, shrunk for short texts, followed by the shrinkage factor."""
    sums = np.zeros(weights.shape[1] + 1)
    for buckets in _hash_ngrams(text):
        sums[:-1] += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        sums[-1] += len(buckets)
    return sums / (sums[-1] + _SHRINKAGE_NGRAMS)


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-grams (`n`) per `lang` and `bucket`; `docs` sums to each language's document count."""

    def count_ngrams(batches):
        for batch in batches:
            rows_by_language = defaultdict(list)
            for row, language in enumerate(batch["lang"].to_pylist()):
                rows_by_language[language].append(row)
            for language, rows in rows_by_language.items():
                counts = np.zeros(1 << _HASH_BITS, np.int64)
                for row in rows:
                    for buckets in _hash_ngrams(batch["text"][row].as_py()):
                        np.add.at(counts, buckets, 1)
                seen_buckets = np.flatnonzero(counts)
                columns = [
                    pa.repeat(language, len(seen_buckets)),
                    seen_buckets,
                    counts[seen_buckets],
                ]
                n_docs = (seen_buckets == seen_buckets[0]) * len(rows)
                yield pa.record_batch(
                    [*columns, n_docs], ["lang", "bucket", "n", "docs"]
                )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, n long, docs long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )


def _log_count_ratios(
    counts: DataFrame, language_stats: DataFrame, code: np.ndarray
) -> np.ndarray:
    """Return the log ratio of positive- to negative-class n-gram frequency per bucket and bit."""
    # Use fixed-point integers so sums are order-independent and the model is deterministic.
    scale = 2.0**40
    freq = (col("n") / col("total") * scale).cast("long")
    bits = range(code.shape[1])
    pos_aggs = [F.sum(freq * col("sides")[bit].cast("long")) for bit in bits]
    sums = (
        lookup_join(counts, language_stats, ["lang"], "left")
        .groupBy("bucket")
        .agg(F.sum(freq), *pos_aggs)
    )
    buckets, totals, *pos_sums = (
        column.to_numpy() for column in sums.toArrow().columns
    )

    ratios = np.zeros((1 << _HASH_BITS, len(bits)), np.float32)
    for bit in bits:
        n_pos, n_neg = (max((code[:, bit] == sign).sum(), 1) for sign in (1, -1))
        pos_freq = pos_sums[bit] / scale / n_pos
        neg_freq = (totals - pos_sums[bit]) / scale / n_neg
        ratios[buckets, bit] = np.log((pos_freq + _SMOOTHING) / (neg_freq + _SMOOTHING))
    return ratios


def _sample_for_calibration(
    labelled: DataFrame, language_stats: DataFrame, ratios: np.ndarray, limit: int
) -> pa.Table:
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array([_extract_features(text, ratios) for text in texts.to_pylist()])

    # Safe to broadcast: the language table is no larger than the model, which every task receives.
    doc_counts = broadcast(language_stats.select("lang", "docs"))
    candidates = (
        labelled.join(doc_counts, "lang")
        .withColumn("lot", hash_uniform("text"))
        .filter(col("lot") * col("docs") < limit)
        .select(
            "lang",
            "lot",
            text_udf(featurize, "array<double>")("text").alias("evidence"),
        )
        .dropDuplicates(["lang", "lot"])
    )
    sample = top_per_key(candidates, ["lang"], ["lot"], limit, "place").toArrow()
    return sample.sort_by([("lang", "ascending"), ("lot", "ascending")])


def _build_prediction_udf(model: LanguageModel, min_margin: float):
    labels = pa.array([*model.languages.tolist(), None, None], pa.string())

    def predict_language(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").to_pylist()
        is_scorable = np.array([any(map(str.isalpha, text)) for text in texts]) & (
            len(labels) > 2
        )
        # Two padding columns act as placeholders for a missing top prediction or runner-up.
        probs = np.zeros((len(texts), len(labels)))
        for row in np.flatnonzero(is_scorable):
            margins = _extract_features(texts[row], model.weights)[:-1] + model.bias
            probs[row, :-2] = model.decode(margins[None])
        order = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        order[~is_scorable] = len(labels) - 1
        top_prob, runner_up_prob = np.take_along_axis(probs, order, axis=1).T
        fields = [
            labels.take(order[:, 0]).fill_null(UNDETERMINED),
            top_prob,
            labels.take(order[:, 1]),
            top_prob - runner_up_prob,
            ~is_scorable | (top_prob - runner_up_prob < min_margin),
        ]
        return pa.StructArray.from_arrays(fields, list(_PREDICTION_FIELDS))

    return text_udf(
        predict_language, ", ".join(map(" ".join, _PREDICTION_FIELDS.items()))
    )
