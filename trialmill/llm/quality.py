"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates and produces
sparse weights. Shards of the examples are trained in parallel, and their optimiser states are
averaged after each epoch (McDonald et al., 2010).

Features are unigrams and bigrams of both words and word shapes. A shape encodes case, length,
trailing punctuation and whether the phrase is repeated, so it generalises to unseen vocabulary.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from trialmill.llm.arrays import GOLDEN_RATIO_64, mix64, run_bounds
from trialmill.llm.columns import with_struct_fields
from trialmill.llm.logistic import sigmoid
from trialmill.llm.sampling import sample_by_hash
from trialmill.llm.texts import Phrases, Words, slice_by_bytes, text_udf
from trialmill.operators.joins import get_shuffle_partitions
from trialmill.sources.scratch import materialize, scratch_scope

# Hash bits for words, word bigrams, shapes, shape bigrams, the length bucket and the intercept.
_FAMILY_BITS = (18, 18, 12, 14, 6, 0)
N_FEATURES = sum(1 << bits for bits in _FAMILY_BITS)
_SHARD_BYTES = 32 << 20
# Word shape code per byte: ASCII punctuation maps to itself, other bytes to their character class.
_BYTE_CLASS = np.array(
    [
        ord(
            "a"
            if code > 127 or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for code, c in enumerate(map(chr, range(256)))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-feature learning rates `alpha / (beta + sqrt(n))` and L1/L2 penalties.

    A feature's state is `z`, its adjusted sum of gradients, and `n`, its sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update the state in place with one sparse example."""
        old_z, old_n = z[features], n[features]
        weights = self.weights(old_z, old_n)
        gradient = (sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Sparse model coefficients: the non-zero `weights` and their indices in `features`."""

    features: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    epochs: int = 3,
    shard_rows: int = 8_192,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier to predict the binary `label_col` from `text`, joining on `doc_id`.

    At most `max_rows` labelled documents are used, untruncated. They are sampled and ordered by id
    hash, so the model doesn't depend on partitioning. Null ids, null labels and unmatched labels
    are skipped. Duplicate ids are reduced to their mean label and first text in sort order, and
    null text is treated as empty. With no training examples, all weights are zero.
    """
    targets = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    targets = sample_by_hash(targets, max_rows, "doc_id").withColumn(
        "lot", xxhash64("doc_id")
    )
    # Broadcast the labels to avoid shuffling the corpus. Sampling bounds the broadcast size.
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(targets), "doc_id")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
    )
    z, n = np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    with scratch_scope():
        examples = materialize(examples, "examples")
        n_rows, n_bytes = examples.agg(count("*"), F.sum(octet_length("text"))).first()
        n_shards = math.ceil(max(n_rows / shard_rows, (n_bytes or 0) / _SHARD_BYTES))
        shards = examples.withColumn("shard", pmod("lot", lit(max(n_shards, 1))))
        shards = shards.repartition(get_shuffle_partitions(shards), "shard").cache()
        try:
            for _ in range(epochs if n_rows else 0):
                z, n = _train_epoch(shards, n_shards, optimizer, z, n)
        finally:
            shards.unpersist()
    weights = optimizer.weights(z, n)
    return QualityModel(np.flatnonzero(weights), weights[weights != 0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score` >= 0.5.

    Scores depend only on the full `text`, so identical texts get identical scores. Null and empty
    texts are scored as having no words, and an untrained model returns 0.5. Existing columns with
    these names are overwritten; all rows and other columns pass through.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        rows, features, values = _featurize(texts)
        scores = sigmoid(np.bincount(rows, weights[features] * values, len(texts)))
        fields = [scores, (scores >= 0.5).astype(np.int32)]
        return pa.StructArray.from_arrays(fields, ["score", "predicted"])

    weights = np.zeros(N_FEATURES, np.float32)
    weights[model.features] = model.weights
    prediction = text_udf(score_texts, "score double, predicted int")("text")
    return with_struct_fields(docs, prediction, ["score", "predicted"])


def _featurize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a COO matrix as (rows, features, values), L2-normalised per row and feature family."""
    words = Words(texts)
    hasher = Phrases(words)
    text_idx = words.owners()
    positions = np.arange(len(words))
    bigram_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    hashes = hasher.hashes(positions, positions + 1)
    shapes = _hash_word_shapes(words, hasher, text_idx)
    all_rows = np.arange(len(texts))
    families = [
        (text_idx, hashes),
        (
            text_idx[bigram_idx],
            mix64(hashes[bigram_idx] * GOLDEN_RATIO_64 + hashes[bigram_idx + 1]),
        ),
        (text_idx, shapes),
        (
            text_idx[bigram_idx],
            mix64(shapes[bigram_idx] * GOLDEN_RATIO_64 + shapes[bigram_idx + 1]),
        ),
        (all_rows, np.frexp(np.diff(words.bounds))[1].astype(np.uint64)),
        (all_rows, np.zeros(len(texts), np.uint64)),
    ]
    parts, feature_offset = [], 0
    for (rows, tokens), bits in zip(families, _FAMILY_BITS):
        mask = (1 << bits) - 1
        keys = np.sort(rows << bits | tokens.view(np.int64) & mask)
        bounds = run_bounds(keys)
        keys = keys[bounds[:-1]]
        term_freqs = np.diff(bounds) / np.bincount(rows)[keys >> bits]
        parts.append(
            (keys >> bits, feature_offset + (keys & mask), np.sqrt(term_freqs))
        )
        feature_offset += 1 << bits
    return tuple(map(np.concatenate, zip(*parts)))


def _hash_word_shapes(
    words: Words, hasher: Phrases, text_idx: np.ndarray
) -> np.ndarray:
    positions = np.arange(len(words))
    trigrams = hasher.hashes(
        positions, np.minimum(positions + 3, words.bounds[text_idx + 1])
    )
    trigram_ids = (
        pa.array(trigrams + text_idx.view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    shapes = (np.bincount(trigram_ids)[trigram_ids] > 1).astype(np.uint64)
    shapes = shapes << 8 | np.minimum((words.ends - words.starts) >> 2, 5).view(
        np.uint64
    )
    for byte_offsets in words.starts, (words.starts + words.ends) >> 1, words.ends - 1:
        shapes = shapes << 8 | _BYTE_CLASS[words.data[byte_offsets]]
    return mix64(shapes)


def _train_epoch(
    shards: DataFrame, n_shards: int, optimizer: Ftrl, z: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train each shard for one epoch from the shared state and return the averaged state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        local_z, local_n = z.copy(), n.copy()
        for batch in slice_by_bytes(texts):
            rows, features, values = _featurize(texts[batch])
            order = np.argsort(rows, kind="stable")
            for label, (start, end) in zip(
                labels[batch], pairwise(run_bounds(rows[order]))
            ):
                entries = order[start:end]
                optimizer.learn(
                    local_z, local_n, features[entries], values[entries], label
                )
        updated_idx = np.flatnonzero(local_z != z).astype(np.int32)
        z_delta, n_delta = np.float32([local_z - z, local_n - n])[:, updated_idx]
        return pa.table({"feature": updated_idx, "z": z_delta, "n": n_delta})

    deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "feature int, z float, n float"
    )
    sums = deltas.groupBy("feature").agg(F.sum("z"), F.sum("n")).toArrow()
    updated_idx, *totals = (column.to_numpy() for column in sums.columns)
    z_delta, n_delta = (
        np.bincount(updated_idx, total, N_FEATURES) / n_shards for total in totals
    )
    return z + z_delta, n + n_delta
