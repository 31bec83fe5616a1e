"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Standard formats that pass validation are always accepted. For everything else, high-recall patterns
generate overlapping candidates, which are scored on format and context and filtered by a calibrated
threshold per kind. Detection is a single pass over the texts, with no shuffle.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from trialmill.llm.boosting import BoostedTrees, fit_boosted_trees
from trialmill.llm.logistic import fit_logistic, sigmoid
from trialmill.llm.pii_candidates import (
    CANDIDATE_KINDS,
    N_FEATURES,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_pii_spans,
    extract_span_features,
)
from trialmill.llm.sampling import sample_by_hash
from trialmill.llm.texts import text_udf
from trialmill.operators.rows import with_column_evaluated_once

# A span and its PII probability: (kind, start, end, score).
Finding = tuple[str, int, int, float]

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
_CANDIDATES_PER_BATCH = 4_096


@dataclass(frozen=True)
class Detector:
    """A boosted-tree classifier with a calibration slope and intercept, and per-kind thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: np.ndarray

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(features) + intercept)

    def find(self, text: str) -> list[Finding]:
        """Return strict matches followed by accepted candidates, each ordered by kind and start.

        Overlapping candidates are resolved by highest score, then longest span. A candidate fully
        covered by strict matches is dropped, but one that extends beyond them is still considered.
        """
        strict_spans = find_strict_pii_spans(text)
        strict_mask = bytearray(len(text))
        selected_mask = bytearray(len(text))
        for _, start, end in strict_spans:
            strict_mask[start:end] = b"\1" * (end - start)
        candidates = [
            span
            for span in find_candidate_spans(text)
            if 0 in strict_mask[span[1] : span[2]]
        ]
        selected = []
        for finding in sorted(
            self._accepted(text, candidates), key=lambda f: (-f[3], f[1] - f[2], f)
        ):
            _, start, end, _ = finding
            if 1 not in selected_mask[start:end]:
                selected_mask[start:end] = b"\1" * (end - start)
                selected.append(finding)
        selected.sort(
            key=lambda finding: (CANDIDATE_KINDS.index(finding[0]), finding[1])
        )
        return [(*span, 1.0) for span in strict_spans] + selected

    def _accepted(self, text: str, spans: list[Span]) -> list[Finding]:
        accepted, span_iter = [], iter(spans)
        while batch := list(islice(span_iter, _CANDIDATES_PER_BATCH)):
            features = np.array(
                [extract_span_features(text, span) for span in batch], np.float64
            )
            scores = self.chances(features)
            meets_threshold = scores >= self.thresholds[features[:, 0].astype(int)]
            accepted += [
                (*batch[i], float(scores[i])) for i in np.flatnonzero(meets_threshold)
            ]
        return accepted


def train_detector(
    examples: DataFrame, max_examples: int = 20_000, false_negative_cost: float = 3.0
) -> Detector:
    """Train a detector on rows of `text` labelled with all PII `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches a labelled span. Up to `max_examples` distinct
    rows are sampled by hash: two thirds fit the trees and the rest are held out for calibration.
    Each kind's threshold minimises the cost on the holdout set, where a false negative costs
    `false_negative_cost` times as much as a false positive. Null texts and spans are treated as
    empty. With no examples, the detector accepts no candidates.
    """

    def label_candidates(batches):
        for batch in batches:
            rows = [
                (
                    row["lot"],
                    extract_span_features(row["text"], span),
                    span in true_spans,
                )
                for row in batch.to_pylist()
                for true_spans in [
                    {(s["kind"], s["start"], s["end"]) for s in row["spans"] or () if s}
                ]
                for span in find_candidate_spans(row["text"] or "")
            ]
            if rows:
                split_hashes, features, labels = zip(*rows)
                columns = [split_hashes, list(np.array(features, np.float64)), labels]
                yield pa.record_batch(columns, ["lot", "features", "label"])

    sampled = sample_by_hash(
        examples.select("text", "spans").distinct(), max_examples, "text", "spans"
    )
    dataset = (
        sampled.toDF("text", "spans")
        .withColumn("lot", xxhash64("text"))
        .mapInArrow(label_candidates, "lot long, features array<double>, label boolean")
        .toArrow()
    )
    features = pc.list_flatten(dataset["features"]).to_numpy().reshape(-1, N_FEATURES)
    labels, is_holdout = dataset["label"].to_numpy(), dataset["lot"].to_numpy() % 3 == 0
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])

    features, labels = features[is_holdout], labels[is_holdout]
    margins = np.column_stack([trees.margins(features), np.ones(len(features))])
    calibration = fit_logistic(margins, labels, ridge=1.0)
    scores = sigmoid(margins @ calibration)
    thresholds = [
        _find_min_cost_threshold(
            scores[kind_mask], labels[kind_mask], false_negative_cost
        )
        for kind_mask in (
            features[:, 0] == kind for kind in range(len(CANDIDATE_KINDS))
        )
    ]
    return Detector(trees, calibration, np.array(thresholds))


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add `spans` with the `kind`, `start`, `end` and `score` of each `Detector.find` result.

    Offsets are code points in the full `text`, end exclusive. A null or empty text has no spans.
    An existing `spans` column is overwritten; all rows and other columns pass through.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row in _find_candidate_rows(texts):
            findings[row] = detector.find(texts[row].as_py())
        return pa.array(findings, _FINDINGS_TYPE)

    return with_column_evaluated_once(
        docs, "spans", text_udf(find_spans, _FINDINGS_SCHEMA)("text")
    )


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each finding in `text` with a placeholder such as `[EMAIL]`, merging overlaps.

    Null, empty and other texts without findings are unchanged. All rows and other columns are kept.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = texts.to_pylist()
        for row in _find_candidate_rows(texts):
            redacted[row] = _mask_findings(redacted[row], detector.find(redacted[row]))
        return pa.array(redacted, texts.type)

    return with_column_evaluated_once(docs, "text", text_udf(redact, "string")("text"))


def _find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties towards the perfectly calibrated optimum."""
    if not labels.any():
        return np.inf
    thresholds = np.linspace(0.02, 0.98, 49)
    accepted = scores >= thresholds[:, None]
    costs = false_negative_cost * (~accepted & labels).sum(axis=1) + (
        accepted & ~labels
    ).sum(axis=1)
    return thresholds[
        np.lexsort((np.abs(thresholds - 1 / (1 + false_negative_cost)), costs))[0]
    ]


def _find_candidate_rows(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
