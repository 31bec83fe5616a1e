"""Test generic operators against brute force. Low thresholds force the hot-key code paths."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
)

from tests.support import assert_same_rows, collect_as_dict, get_physical_plan
from trialmill.operators.chains import with_chain_position
from trialmill.operators.components import connected_components
from trialmill.operators.edits import find_char_edit_edges, find_word_deletion_edges
from trialmill.operators.itemsets import find_frequent_pairs
from trialmill.operators.joins import lookup_join, tiled_join
from trialmill.operators.matching import find_top_matches, subset_keys
from trialmill.operators.ordering import with_running_totals_by_range
from trialmill.operators.quantiles import exact_quantiles
from trialmill.operators.rows import first_per_key, last_per_key
from trialmill.operators.sequences import collapse_runs, with_running_total
from trialmill.operators.set_similarity import find_similar_pairs


@pytest.fixture
def dice():
    return random.Random(7)


def find_reference_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_node.values()))


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_one_intact_row_per_key(spark, partitions):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")]
    df = spark.createDataFrame(rows, "key STRING, n INT, text STRING").repartition(
        partitions
    )
    assert_same_rows(first_per_key(df, ["key"], ["n"]).collect(), [rows[1], rows[3]])
    assert_same_rows(last_per_key(df, ["key"], ["n"]).collect(), [rows[0], rows[2]])


def test_lookup_join_with_aggregate_allows_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 = 0, id, 0) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
    assert len(result_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(result_df)


def test_tiled_join_returns_each_pair_once_and_distributes_hot_key(spark):
    sizes = [("big", 40, 50), ("lopsided", 1, 30), ("small", 2, 2)]
    keys_df = spark.createDataFrame(sizes, "key STRING, n_left INT, n_right INT")
    left_df = keys_df.selectExpr("*", "explode(sequence(0, n_left - 1)) AS a")
    right_df = keys_df.selectExpr("*", "explode(sequence(0, n_right - 1)) AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=4)
    pairs = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [(key, a, b) for key, n, m in sizes for a in range(n) for b in range(m)]
    assert_same_rows([pair[:3] for pair in pairs], expected)
    assert max(Counter(pair.task for pair in pairs).values()) < len(pairs) / 3


def test_running_totals_carry_across_blocks(spark, dice):
    expected = []
    for key in ("a", None):
        positions = sorted(dice.sample(range(-20, 90), 30))
        values = [dice.randrange(5) for _ in positions]
        expected += zip([key] * 30, positions, values, accumulate(values))
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key STRING, at INT, n INT"
    )
    totals_df = with_running_total(df, ["key"], "at", "n", "total", block_rows=7)
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("max_key_rows", [10, 1000])
def test_collapse_runs_is_independent_of_key_splitting(spark, dice, max_key_rows):
    series = {
        "mixed": dice.choices(["x", "y", None], [6, 1, 3], k=200),
        "steady": ["x"] * 150,
        None: [None] * 60 + ["y"] * 60,
        "short": [None, "x", "x"],
    }
    expected = []
    for key, values in series.items():
        runs = [list(run) for _, run in groupby(enumerate(values), lambda row: row[1])]
        next_starts = [run[0] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, len(run), run[0], next_starts[n]) for n, run in enumerate(runs)
        ]
    rows = [(key, *row) for key, values in series.items() for row in enumerate(values)]
    df = spark.createDataFrame(rows + rows[::3], "key STRING, at INT, value STRING")
    actual = collapse_runs(df, ["key"], ["at"], "value", max_key_rows).collect()
    assert Counter(actual) == Counter(expected)


def test_quantiles_interpolate_like_numpy(spark, dice):
    groups = {
        size: [float(dice.randrange(12)) for _ in range(size)]
        for size in (1, 2, 11, 100)
    }
    quantiles = {"low": 0, "third": 0.3, "half": 0.5, "most": 0.9, "high": 1}
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key INT, v DOUBLE"
    )
    probs = list(quantiles.values())
    expected = [
        (size, size, *np.quantile(values, probs).tolist())
        for size, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "v", quantiles).collect(), expected)


@pytest.mark.parametrize("max_task_edges", [0, 60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, dice, max_task_edges
):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1050)]
        + [(-1, -1)]
    )
    edges += [
        (dice.randrange(2000, 2200), dice.randrange(2000, 2200)) for _ in range(100)
    ]
    edges_df = spark.createDataFrame(edges, "node BIGINT, other BIGINT")
    components_df = connected_components(edges_df, max_task_edges)
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(
        map(sorted, find_reference_components(edges))
    )


@pytest.mark.parametrize("max_key_rows", [5, 1000])
def test_chain_positions_are_shortest_path_distances(spark, dice, max_key_rows):
    tokens = [None, *"abcdefghijklmnop"]
    path = [None, *map(str, range(70))]
    graphs = {
        "tangle": [(dice.choice(tokens), dice.choice(tokens)) for _ in range(32)]
        + [(None, "a")],
        "shortcut": [
            *zip(path, path[1:]),
            ("3", "40"),
            ("69", "0"),
            ("x", "y"),
            ("y", "x"),
        ],
        "adrift": [("a", "b"), ("b", None)],
    }
    rows, expected = [], []
    for key, edges in graphs.items():
        distance = {None: 1}
        for depth in range(1, len(edges) + 1):
            distance = {
                b: depth + 1 for a, b in edges if distance.get(a) == depth
            } | distance
        for position_hint, (source, target) in enumerate(edges):
            rows.append((key, source, target, position_hint))
            expected.append((*rows[-1], distance.get(source)))
    df = spark.createDataFrame(
        rows, "key STRING, source STRING, target STRING, guess INT"
    )
    assert_same_rows(
        with_chain_position(df, ["key"], "guess", max_key_rows).collect(), expected
    )


def single_deletion_variants(sequence):
    return [sequence[:n] + sequence[n + 1 :] for n in range(len(sequence))]


def test_char_edit_edges_match_edit_distance_one_components(spark, dice):
    texts = sorted(
        {"".join(dice.choices("ab𝔸é", k=dice.randint(4, 7))) for _ in range(250)}
    )

    def is_one_edit_apart(a, b):
        is_substitution = any(
            x == y
            for x, y in zip(single_deletion_variants(a), single_deletion_variants(b))
        )
        return (
            is_substitution
            or a in single_deletion_variants(b)
            or b in single_deletion_variants(a)
        )

    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if is_one_edit_apart(a, b)
    ]
    df = spark.createDataFrame(enumerate(texts), "node BIGINT, text STRING")
    assert find_reference_components(
        find_char_edit_edges(df, "text").collect()
    ) == find_reference_components(expected)


def test_word_deletion_edges_match_brute_force(spark, dice):
    long_text = tuple(map(str, range(3000)))
    texts = {
        tuple(dice.choices(["a", "b", "ab"], k=dice.randint(1, 7))) for _ in range(300)
    }
    node_ids = {
        words: n
        for n, words in enumerate(
            [*sorted(texts), long_text, long_text[:2900] + long_text[2901:]]
        )
    }
    expected = {
        (node_ids[a], node_ids[b])
        for a in node_ids
        for b in single_deletion_variants(a)
        if b in node_ids and len(b) > 1
    }
    df = spark.createDataFrame(
        enumerate(map(" ".join, node_ids)), "node BIGINT, t STRING"
    )
    assert set(find_word_deletion_edges(df, "t", min_words=2).collect()) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, dice, threshold):
    sets = [dice.choices(range(14), k=dice.randrange(16)) for _ in range(150)] + [
        [90, 91]
    ] * 5
    sets += [list(range(100, 100 + size)) for size in (28, 35, 4000, 5000, 6250, 6251)]
    expected = [
        (i, j, similarity)
        for (i, a), (j, b) in combinations(enumerate(map(set, sets)), 2)
        if a and (similarity := len(a & b) / len(a | b)) >= threshold
    ]
    df = spark.createDataFrame(
        [*enumerate(sets), (-1, None)], "id INT, items ARRAY<BIGINT>"
    )
    pairs_df = find_similar_pairs(df, "id", "items", threshold).select(
        "a.id", "b.id", "similarity"
    )
    assert_same_rows(pairs_df.collect(), expected)


def test_similarity_join_prunes_templated_sets_below_threshold(spark):
    # Sharing 10 of 12 tokens falls just below the threshold. An all-pairs join would not finish.
    templated_df = spark.range(1, 200_000).selectExpr(
        "id", "concat(sequence(1L, 10L), array(-2 * id, -2 * id - 1)) AS items"
    )
    assert find_similar_pairs(templated_df, "id", "items", 0.8).isEmpty()


@pytest.mark.parametrize("long_list", [3, 200])
def test_frequent_pairs_do_not_truncate_large_baskets(spark, dice, long_list):
    baskets = [
        tuple(sorted(dice.sample(range(25), dice.randrange(7)))) for _ in range(80)
    ]
    baskets += [tuple(range(60)), (70, 71), (70, 71), (70, 71)]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    baskets_df = spark.createDataFrame(
        Counter(baskets).items(), "items ARRAY<INT>, support BIGINT"
    )
    actual = find_frequent_pairs(baskets_df, 3, long_list).collect()
    assert_same_rows(actual, [(*pair, n) for pair, n in counts.items() if n >= 3])


def test_top_matches_equal_brute_force_ranking(spark, dice):
    def make_profile(n):
        return (
            n,
            sorted(dice.sample(range(9), dice.randrange(4))),
            sorted(dice.sample(range(4), 2)),
        )

    queries = [make_profile(n) for n in range(40)]
    candidates = [make_profile(n) for n in range(120)]

    def get_top_candidate_ids(query):
        def overlap_sort_key(candidate):
            return [-len(set(a) & set(b)) for a, b in zip(query[1:], candidate[1:])]

        return [
            candidate[0] for candidate in sorted(candidates, key=overlap_sort_key)[:4]
        ]

    matches_df = find_top_matches(
        spark.createDataFrame(
            queries, "seeker INT, major ARRAY<INT>, minor ARRAY<INT>"
        ),
        spark.createDataFrame(
            candidates, "offer INT, major ARRAY<INT>, minor ARRAY<INT>"
        ),
        {"major": subset_keys("major", 3), "minor": subset_keys("minor", 2)},
        ["offer"],
        limit=4,
    )
    ranked_ids = sort_array(collect_list(struct("match_rank", "offer")))["offer"]
    actual = collect_as_dict(
        matches_df.groupBy("seeker").agg(ranked_ids.alias("offers")), "seeker", "offers"
    )
    assert actual == {query[0]: get_top_candidate_ids(query) for query in queries}


def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "if(id % 10 = 0, NULL, 'hot') AS key", "id", "id AS value"
    )
    expected = []
    for key, is_null_key in ((None, True), ("hot", False)):
        ids = [n for n in range(500) if (n % 10 == 0) == is_null_key]
        expected += [(key, n, n, total) for n, total in zip(ids, accumulate(ids))]
    assert_same_rows(
        with_running_totals_by_range(df, ["key"], "id", ["value"]).collect(), expected
    )
