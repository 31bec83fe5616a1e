"""Tests for the Chosen Path similarity join and bucket clustering against an all-pairs baseline."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    brute_force_components,
    random_words,
    shingles_of,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, measure_shuffle_bytes
from trialmill.llm.arrays import mix64, pack
from trialmill.llm.collisions import find_shared_buckets
from trialmill.llm.linking import cluster_similar_sets
from trialmill.llm.near_duplicates import (
    SIGNATURE_TOKENS,
    _expand_paths,
    drop_near_duplicates,
    find_near_duplicate_groups,
    trees_for_recall,
)
from trialmill.llm.shingles import ShingleSets
from trialmill.llm.texts import Phrases, Words

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


@pytest.fixture(scope="module")
def texts():
    """Generate texts that exercise the similarity threshold.

    Includes a cluster near the threshold, a long transitive chain, pairs just at and below the
    threshold, and singletons.
    """
    rng = Random(5)
    base = random_words(rng, 150)
    chain = random_words(rng, 400)
    corpus = [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(150)]
    corpus += [chain[start : start + 104] for start in range(0, 240, 8)]
    for prefix_len in (89, 88):
        words = random_words(rng, 104)
        corpus += [words, words[:prefix_len]]
    corpus += [base[:60] + random_words(rng, 30) for _ in range(20)]
    rng.shuffle(corpus)
    return [" ".join(words) for words in corpus]


@pytest.mark.parametrize("leaf_size", [512, 8])
def test_groups_match_brute_force(spark, texts, leaf_size):
    sets = dict(enumerate(map(shingles_of, texts)))
    expected = [
        (n, len(sets[n]), root, n == root)
        for n, root in brute_force_components(sets, 85).items()
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), 0.85, leaf_size=leaf_size
    )
    assert_same_rows(groups_df.select(*RESULT_COLUMNS).collect(), expected)


def test_splitting_bucket_into_blocks_preserves_components(spark, texts):
    words = Words(pa.array(texts))
    sets = ShingleSets(
        Phrases(words), words.bounds[:-1], words.bounds[1:], 5
    ).as_batch()
    sets_df = spark.createDataFrame(pa.table(sets))
    members_df = sets_df.selectExpr("0L AS bucket", "key").distinct()
    groups = cluster_similar_sets(members_df, sets_df, 0.85, block_sets=10).toPandas()
    actual = dict(zip(groups.key, groups.groupby("component").key.transform("min")))
    expected = brute_force_components(
        dict(zip(sets["key"].to_pylist(), map(shingles_of, texts))), 85
    )
    assert {key: actual.get(key, key) for key in expected} == expected


def test_handles_edge_case_rows(spark):
    long_doc = random_words(Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO"),
        (5, "one\tTWO"),
    ]
    rows += [
        (None, "one two"),
        (None, "alone"),
        (6, "É"),
        (7, "é"),
        (8, " ".join(long_doc)),
    ]
    rows += [
        (9, " ".join(long_doc[:190_000])),
        (10, " ".join(long_doc[:99_000] + long_doc[:99_000:-1])),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "component_id", "keeper"
    )
    expected = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True)]
    expected += [
        (5, 1, 4, False),
        (5, 1, 4, False),
        (None, 1, 4, False),
        (None, 1, None, True),
    ]
    expected += [
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 199_996, 8, True),
        (9, 189_996, 8, False),
    ]
    expected += [(10, 199_995, 10, True)]
    assert_same_rows(
        find_near_duplicate_groups(docs).select(*RESULT_COLUMNS).collect(), expected
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A B"),
        (None, "a b"),
        (5, None),
        (6, None),
        (None, "c"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_conflicting_columns_preserved(result := deduped_df.collect())
    assert_same_rows(
        [row[:2] for row in result], [(3, "a b"), (5, None), (6, None), (None, "c")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold, depth", [(0.85, 12), (0.4, 4)])
def test_tree_count_achieves_target_recall(threshold, depth):
    rng, n_pairs = np.random.default_rng(3), 1_500
    left, noise = rng.integers(
        1 << 16, size=(2, n_pairs * SIGNATURE_TOKENS), dtype=np.uint16
    )
    right = np.where(rng.random(len(left)) < threshold, left, noise)
    n_trees = trees_for_recall(threshold, 0.9, depth)
    roots = rng.integers(-(2**63), 2**63, size=(n_pairs, n_trees))

    def get_node_entries(tokens):
        signatures = pack(tokens, np.arange(n_pairs + 1) * SIGNATURE_TOKENS)
        columns = {
            "key": np.arange(n_pairs),
            "signature": signatures,
            "nodes": list(roots),
        }
        entries = _expand_paths([pa.record_batch(columns)], depth, threshold)
        return {entry for nodes, keys in entries for entry in zip(nodes, keys)}

    assert (
        0.88
        < len({pair for _, pair in get_node_entries(left) & get_node_entries(right)})
        / n_pairs
        < 0.97
    )


def test_finds_shared_buckets_within_and_across_partitions(spark):
    def assign_buckets(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield mix64(
                np.where(ids % 3 == 0, 0, ids % 2_900 + 1).astype(np.uint64)
            ), ids

    buckets = find_shared_buckets(
        spark.range(3_000, numPartitions=7), assign_buckets, 3_000
    ).toPandas()
    pairs = [[n, n + 2_900] for n in range(100) if n % 3 == 2]
    assert sorted(buckets.groupby("bucket").key.agg(sorted)) == [
        list(range(0, 3_000, 3)),
        *pairs,
    ]


def test_unique_texts_are_not_shuffled(spark):
    rng = Random(8)
    rows = [(doc_id, rng.randbytes(10_000).hex()) for doc_id in range(100)]
    docs = create_documents_df(spark, [*rows, (100, rows[0][1])]).localCheckpoint()
    result = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: result.extend(drop_near_duplicates(docs).collect())
    )
    assert_same_rows([row[:2] for row in result], rows)
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 2
