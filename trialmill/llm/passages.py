"""Deduplicate passages across documents using paragraph-level MinHash LSH.

A paragraph is a line of any length. Paragraphs whose signatures match in a band are verified by the
exact Jaccard similarity of their shingles, then clustered into connected components. A paragraph is
a duplicate unless it is in its component's canonical document, the one with the lowest id.

Line-level matching misses passages that are embedded mid-line or wrapped differently. Each text is
therefore also fingerprinted by winnowing (Schleimer et al., 2003), which selects fixed-length,
content-defined windows ("floating paragraphs") that must match word for word.

Adjacent duplicates of either kind form a run. Runs separated by a gap no longer than the shorter of
the two are treated as one edited passage. A passage's runs are removed if their combined length
reaches the minimum, and the words between them are kept.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
)

from trialmill.llm.arrays import is_run_start, mix64, concat_ranges, prefix_sums
from trialmill.llm.collisions import Entries, find_collisions, find_shared_buckets
from trialmill.llm.columns import unique_column_name, with_struct_fields, join_as_struct
from trialmill.llm.linking import cluster_similar_sets
from trialmill.llm.shingles import FINGERPRINT_COLUMNS, SETS_SCHEMA, ShingleSets
from trialmill.llm.sieve import prefilter_by_keys, split_by_key_filter
from trialmill.llm.texts import Phrases, Words, slice_by_bytes, rebatch_by_bytes
from trialmill.operators.joins import lookup_join
from trialmill.sources.scratch import materialize, materialize_steps

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed_paragraphs": pa.int64(),
        "removed_spans": pa.list_(_SPAN),
    }
)
_RESULT_SCHEMA = (
    "text string, removed_words long, removed_paragraphs long,"
    " removed_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class PassageRules:
    """Passage deduplication settings. Matching ignores ASCII case and the type of whitespace."""

    # Minimum Jaccard similarity of two paragraphs' shingles for them to match.
    threshold: float = 0.8
    shingle_words: int = 5
    # Probability of finding a pair exactly at the threshold, using at most `max_hashes` hashes.
    recall: float = 0.999
    max_hashes: int = 96
    # Minimum number of duplicate words for a passage to be removed.
    min_words: int = 40
    # A verbatim passage of this length is always detected, regardless of alignment. Up to
    # `sure_words - min_words` words may remain at either end.
    sure_words: int = 50

    def __post_init__(self):
        if not 0 < self.min_words <= self.sure_words:
            raise ValueError("min_words must be positive and at most sure_words")


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH `(bands, rows)` with the longest (most selective) bands that reach `recall`."""
    for rows in range(max_hashes, 0, -1):
        miss_prob = 1 - threshold**rows
        bands = (
            math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if miss_prob
            else 1
        )
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"{max_hashes} hashes can't reach recall {recall} at threshold {threshold}"
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages from `text` that also appear in a document with a lower `doc_id`.

    Adds `removed_spans` (code point offsets in the original text, end exclusive), `removed_words`
    and `removed_paragraphs`, overwriting existing ones. All rows and other columns pass through.

    Null, empty and short texts are unchanged, and long ones are processed in full. Duplicates
    within a document are kept, and rows with the same id count as one document. Rows with a null id
    are excluded from matching and returned unchanged. Empty input gives no rows.
    """

    def find_removals() -> DataFrame:
        texts = _select_texts_with_ids(docs)
        outlines = materialize(_build_outlines(texts, rules), "outlines")
        canonical_docs = materialize_steps(
            docs.sparkSession,
            "keepers",
            lambda: _find_canonical_docs(texts, outlines, rules),
        )
        paragraphs = lookup_join(
            prefilter_by_keys(_explode_paragraphs(outlines), canonical_docs, "key"),
            canonical_docs,
            FINGERPRINT_COLUMNS,
        )
        paragraphs = paragraphs.filter("doc_id != keeper_id").select(
            "doc_id", "key", "n_words"
        )
        return (
            paragraphs.union(_find_floating_duplicates(texts, outlines, rules))
            .groupBy("doc_id")
            .agg(collect_set("key").alias("keys"), F.sum("n_words").alias("n_words"))
            .filter(col("n_words") >= rules.min_words)
            .drop("n_words")
        )

    def deduplicate_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_passages(texts[rows], keys[rows], rules)
                for rows in slice_by_bytes(texts)
            ]
        )

    temp_col = unique_column_name(docs)
    removals = materialize_steps(docs.sparkSession, "removals", find_removals)
    result = arrow_udf(deduplicate_batch, _RESULT_SCHEMA)("text", col(temp_col)["keys"])
    # Only texts with enough duplicate words to form a passage are shuffled and parsed again.
    candidates, unaffected = split_by_key_filter(
        docs.withColumn(temp_col, col("doc_id").cast("long")),
        removals.toDF(temp_col, "keys"),
        temp_col,
    )
    joined = join_as_struct(candidates.drop(temp_col), removals, "doc_id", temp_col)
    deduplicated = with_struct_fields(joined, result, _RESULT_TYPE.names).drop(temp_col)
    default_columns = dict(
        zip(_RESULT_TYPE.names, [col("text"), lit(0), lit(0), array()])
    )
    return deduplicated.union(unaffected.drop(temp_col).withColumns(default_columns))


def find_paragraph_clusters(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each paragraph's `doc_id`, `first_word` and its cluster's canonical `keeper_id`.

    Use this to audit the paragraphs that `remove_repeated_passages` removes.
    """

    def build_clusters() -> DataFrame:
        texts = _select_texts_with_ids(docs)
        outlines = materialize(_build_outlines(texts, rules), "outlines")
        canonical_docs = _find_canonical_docs(texts, outlines, rules)
        clusters = lookup_join(
            _explode_paragraphs(outlines), canonical_docs, FINGERPRINT_COLUMNS, "left"
        )
        canonical_id = coalesce("keeper_id", "doc_id").alias("keeper_id")
        return clusters.select("doc_id", "first_word", canonical_id)

    return materialize_steps(docs.sparkSession, "paragraph-clusters", build_clusters)


class _ParsedTexts:
    """A batch of texts split into words and paragraphs. A paragraph spans words `[first, end)`."""

    def __init__(self, texts: pa.Array, rules: PassageRules):
        self.rules = rules
        self.words = Words(pc.ascii_lower(texts))
        self.phrases = Phrases(self.words)
        line_bounds = self.words.line_bounds()
        self.first = line_bounds[:-1]
        self.end = line_bounds[1:]
        self.bounds = np.searchsorted(self.first, self.words.bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def paragraphs(self) -> ShingleSets:
        return ShingleSets(self.phrases, self.first, self.end, self.rules.shingle_words)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every `length`-word window that fits within a single text."""
        n_windows = np.maximum(np.diff(self.words.bounds) - length + 1, 0)
        return concat_ranges(self.words.bounds[:-1], n_windows)

    def floating_paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum window hash in each span of `sure_words` words, and its text index."""
        length = self.rules.min_words
        span_length = self.rules.sure_words
        starts = np.arange(max(len(self.words) - length + 1, 0))
        min_hashes = self.phrases.hashes(starts, starts + length)
        for _ in range(span_length - length):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        starts = self.window_starts(span_length)
        hashes = min_hashes[starts]
        text_indices = self.words.owners()[starts]
        is_new = is_run_start(hashes) | is_run_start(text_indices)
        return hashes[is_new], text_indices[is_new]


def _select_texts_with_ids(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    return texts.filter(col("doc_id").isNotNull())


def _build_outlines(texts: DataFrame, rules: PassageRules) -> DataFrame:
    def extract_outlines(batches):
        for batch in rebatch_by_bytes(batches):
            parsed = _ParsedTexts(batch["text"], rules)
            fields = parsed.paragraphs().fingerprints()
            fields["first_word"] = parsed.first - parsed.words.bounds[parsed.owners]
            fields["n_words"] = parsed.end - parsed.first
            paragraphs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(parsed.words.bounds),
                    "paragraphs": pa.ListArray.from_arrays(parsed.bounds, paragraphs),
                }
            )

    paragraph_schema = "struct<key: long, check: long, first_word: long, n_words: long>"
    return texts.mapInArrow(
        extract_outlines,
        f"doc_id long, n_words long, paragraphs array<{paragraph_schema}>",
    )


def _explode_paragraphs(outlines: DataFrame) -> DataFrame:
    return outlines.select("doc_id", inline("paragraphs"))


def _find_canonical_docs(
    texts: DataFrame, outlines: DataFrame, rules: PassageRules
) -> DataFrame:
    """Map each exact or near-duplicate paragraph to `keeper_id`, its cluster's lowest `doc_id`."""
    bands, rows = tune_bands(rules.threshold, rules.recall, rules.max_hashes)

    def hash_bands(batches) -> Entries:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = _ParsedTexts(batch["text"], rules).paragraphs()
            signatures = shingle_sets.minhashes(bands * rows).reshape(-1, bands, rows)
            buckets = mix64(np.arange(1, bands + 1, dtype=np.uint64))
            for row in range(rows):
                buckets = mix64(buckets + signatures[:, :, row])
            yield buckets.ravel(), np.repeat(shingle_sets.fingerprints()["key"], bands)

    def extract_candidate_shingles(batches):
        for batch in rebatch_by_bytes(batches):
            parsed = _ParsedTexts(batch["text"], rules)
            shingle_sets = parsed.paragraphs().as_batch()
            yield shingle_sets.filter(
                _is_in_owner_keys(
                    shingle_sets["key"].to_numpy(), parsed.owners, batch["keys"]
                )
            )

    paragraphs = _explode_paragraphs(outlines)
    distinct = paragraphs.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("doc_id"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    distinct = materialize(distinct, "paragraphs")
    collisions = find_shared_buckets(
        texts.select("text"), hash_bands, paragraphs.count() * bands
    )
    collisions = materialize(collisions, "bands")
    candidates = prefilter_by_keys(distinct, collisions, "key")
    candidates = candidates.join(collisions.select("key").distinct(), "key", "semi")
    candidates = candidates.groupBy("doc_id").agg(collect_list("key").alias("keys"))
    candidates = materialize(candidates, "wanted")
    candidate_docs = prefilter_by_keys(texts, candidates, "doc_id").join(
        candidates, "doc_id"
    )
    shingle_sets = candidate_docs.mapInArrow(extract_candidate_shingles, SETS_SCHEMA)
    clusters = cluster_similar_sets(collisions, shingle_sets, rules.threshold)

    members = prefilter_by_keys(distinct, clusters, "key").join(
        clusters, FINGERPRINT_COLUMNS
    )
    canonical_ids = members.groupBy("component").agg(F.min("doc_id"))
    near_duplicates = lookup_join(
        clusters, canonical_ids.toDF("component", "doc_id"), ["component"], "left"
    )
    exact_duplicates = (
        distinct.filter("is_shared")
        .drop("is_shared")
        .join(clusters, FINGERPRINT_COLUMNS, "anti")
    )
    return exact_duplicates.unionByName(near_duplicates.drop("component")).toDF(
        *FINGERPRINT_COLUMNS, "keeper_id"
    )


def _find_floating_duplicates(
    texts: DataFrame, outlines: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return `doc_id`, `key` and `n_words` for each winnowed window shared with a lower `doc_id`."""

    def hash_windows(batches) -> Entries:
        for batch in rebatch_by_bytes(batches):
            hashes, text_indices = _ParsedTexts(
                batch["text"], rules
            ).floating_paragraphs()
            yield hashes, batch["doc_id"].to_numpy()[text_indices]

    n_words = outlines.agg(F.sum("n_words")).first()[0] or 0
    density = 2 / (rules.sure_words - rules.min_words + 2)
    duplicates = find_collisions(texts, hash_windows, n_words * density)
    return duplicates.selectExpr(
        "item AS doc_id", "bucket AS key", f"{rules.min_words} AS n_words"
    )


def _is_in_owner_keys(
    hashes: np.ndarray, text_indices: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes that appear in their own text's `keys` list."""
    salted_keys = keys.flatten().to_numpy() + pc.list_parent_indices(keys).to_numpy()
    mask = pc.is_in(
        pa.array(hashes.view(np.int64) + text_indices), pa.array(salted_keys)
    )
    return mask.to_numpy(zero_copy_only=False)


def _remove_passages(texts: pa.Array, keys: pa.Array, rules: PassageRules) -> pa.Array:
    """Remove the passages identified by each text's `keys` and return `_RESULT_TYPE` rows."""
    results = [(text, 0, 0, []) for text in texts.to_pylist()]
    candidate_rows = pc.indices_nonzero(pc.and_(keys.is_valid(), texts.is_valid()))
    parsed = _ParsedTexts(texts.take(candidate_rows), rules)
    keys = keys.take(candidate_rows)
    words = parsed.words

    is_duplicate_line = _is_in_owner_keys(
        parsed.paragraphs().fingerprints()["key"], parsed.owners, keys
    )
    starts = parsed.window_starts(rules.min_words)
    hashes = parsed.phrases.hashes(starts, starts + rules.min_words)
    starts = starts[_is_in_owner_keys(hashes, words.owners()[starts], keys)]
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, np.append(parsed.first[is_duplicate_line], starts), 1)
    np.add.at(
        coverage_deltas,
        np.append(parsed.end[is_duplicate_line], starts + rules.min_words),
        -1,
    )
    is_duplicate = np.cumsum(coverage_deltas) > 0

    line_starts = parsed.first[is_duplicate_line]
    for text_index, row in enumerate(candidate_rows.to_pylist()):
        first_word = words.bounds[text_index]
        offset = words.offsets[text_index]
        runs = first_word + _find_passage_runs(
            is_duplicate[first_word : words.bounds[text_index + 1]], rules.min_words
        )
        if not len(runs):
            continue
        byte_to_char = prefix_sums(
            words.data[offset : words.offsets[text_index + 1]] >> 6 != 2
        )
        span_starts = byte_to_char[words.starts[runs[:, 0]] - offset].tolist()
        span_ends = byte_to_char[words.ends[runs[:, 1] - 1] - offset].tolist()
        text, spans = _remove_spans(results[row][0], list(zip(span_starts, span_ends)))
        n_lines = np.diff(line_starts.searchsorted(runs)).sum()
        results[row] = (text, np.diff(runs).sum(), n_lines, spans)
    return pa.array(results, _RESULT_TYPE)


def _find_passage_runs(is_duplicate: np.ndarray, min_words: int) -> np.ndarray:
    """Return the `[first, end)` word runs of passages with at least `min_words` duplicate words."""
    runs = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)).reshape(
        -1, 2
    )
    lengths = runs[:, 1] - runs[:, 0]
    is_new_passage = np.zeros(len(runs), bool)
    is_new_passage[1:] = runs[1:, 0] - runs[:-1, 1] > np.minimum(
        lengths[1:], lengths[:-1]
    )
    passage_ids = np.cumsum(is_new_passage)
    return runs[np.bincount(passage_ids, lengths)[passage_ids] >= min_words]


def _remove_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove each span, plus the following whitespace character if it would become redundant."""
    spans = [
        (
            start,
            end
            + (
                end < len(text) and (start == 0 or text[start - 1] in (text[end], "\n"))
            ),
        )
        for start, end in spans
    ]
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        spans,
    )
