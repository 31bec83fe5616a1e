"""Test exact and approximate vector search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows
from trialmill.llm.multiprobe import HashFamily, LshSettings, generate_perturbations
from trialmill.llm.neighbours import measure_recall, nearest_neighbours
from trialmill.llm.top_products import NormBucket, top_products

NAN, INF = float("nan"), float("inf")
INVALID_EMBEDDINGS = [
    (20, None),
    (21, [1, None]),
    (22, [NAN, 1]),
    (23, [1, -INF]),
    (None, [9, 9]),
]


def create_embeddings_df(spark, rows, element_type=pa.float64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def brute_force_top_k(vectors, query_stride, k):
    expected = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        expected += [
            (query_id, rank + 1, n, scores[n]) for rank, n in enumerate(ranked_ids[:k])
        ]
    return expected


def make_clustered_vectors(rng, n_rows, n_dims=12):
    """Generate tight clusters with widely varying norms, plus many duplicates, zeros and noise."""
    centres = rng.normal(size=(25, n_dims)) ** 3
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = centres[rng.integers(25, size=n_rows)]
    vectors = vectors + rng.normal(scale=0.02, size=vectors.shape)
    vectors *= rng.choice([1, 1, 1, 0.5, 0.05], (n_rows, 1))
    vectors[::3], vectors[7::140] = vectors[0], 0
    vectors[5::50] = rng.normal(scale=0.1, size=vectors[5::50].shape)
    return vectors


@pytest.mark.parametrize(
    "kind, sizes",
    [
        (pa.int64(), {}),
        (pa.int64(), {"shard_rows": 300, "block_rows": 100, "seed_rows": 150}),
        (pa.float64(), {"shard_rows": 700, "seed_rows": 3}),
    ],
)
def test_top_products_match_brute_force(spark, kind, sizes):
    vectors = make_clustered_vectors(np.random.default_rng(1), 2_000)
    vectors = np.floor(vectors * 64).astype(np.int64) if kind == pa.int64() else vectors
    items_df = create_embeddings_df(spark, enumerate(vectors), kind)
    actual_df = top_products(items_df, items_df.filter("vec_id % 7 = 0"), k=5, **sizes)
    assert_same_rows(actual_df.collect(), brute_force_top_k(vectors, 7, 5))


def test_coordinate_ranges_prune_most_rows_without_false_negatives():
    unit_vectors = np.random.default_rng(2).normal(size=(1_000, 6))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    bucket = NormBucket(unit_vectors, np.ones(len(unit_vectors)))
    for direction in unit_vectors[:50]:
        rows = bucket.within_cosine(direction, 0.93)
        assert (
            set(np.flatnonzero(unit_vectors @ direction >= 0.93)) <= set(rows)
            and len(rows) < 150
        )


def test_integer_products_are_exact_beyond_float64_and_saturate_on_overflow(spark):
    rows = [
        (0, [2**31, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**40, 0]),
        (4, [-(2**40), 0]),
    ]
    items_df = create_embeddings_df(spark, rows, pa.int64())
    expected = [(3, 2**63 - 1), (2, 2**61 + 2), (1, 2**61 + 1), (4, -(2**63))]
    actual_df = top_products(items_df, items_df.filter("vec_id = 0"))
    assert [row[2:] for row in sorted(actual_df.collect())] == expected


@pytest.mark.parametrize(
    "search, others",
    [
        (top_products, [(2, 2.0), (3, 2.0), (4, 0.0), (5, 0.0), (6, -3.0)]),
        (nearest_neighbours, [(2, 2.0), (3, 2.0), (6, -3.0)]),
    ],
)
def test_handles_edge_case_rows(spark, search, others):
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (3, [1, 1]),
        (2, [2]),
        (4, [0, 0]),
        (5, []),
        (6, [-1, -2, 5]),
    ]
    items_df = with_conflicting_columns(
        create_embeddings_df(spark, rows + INVALID_EMBEDDINGS),
        "score",
        "query_id",
        "floor",
    )
    actual_df = search(
        items_df, items_df.filter("vec_id = 1 OR vec_id >= 20 OR vec_id IS NULL")
    )
    assert_same_rows(
        actual_df.collect(),
        [(1, n + 1, *neighbour) for n, neighbour in enumerate(others)],
    )


@pytest.mark.parametrize("search", [top_products, nearest_neighbours])
def test_empty_items_or_queries_return_no_rows(spark, search):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert (
        search(empty_df, single_row_df).isEmpty()
        and search(single_row_df, empty_df).isEmpty()
    )


@pytest.mark.parametrize("spread", [0, 0.5])
def test_neighbours_meet_target_recall_with_exact_scores(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3_000, 24)) * rng.lognormal(0, spread, (3_000, 1))
    items_df = create_embeddings_df(spark, enumerate(vectors))
    queries_df = items_df.filter("vec_id % 10 = 0")
    approx_df = nearest_neighbours(
        items_df, queries_df, sample_queries=60, shard_rows=1_000, block_rows=200
    )
    exact_df = spark.createDataFrame(
        brute_force_top_k(vectors, 10, 10), approx_df.schema
    )
    assert 0.9 <= measure_recall(approx_df, exact_df) < 1
    rows = sorted(approx_df.collect())
    assert [row.rank for row in rows] == list(range(1, 11)) * 300
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    dot_products = [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(dot_products)


def test_falls_back_to_exact_search_when_probes_find_too_few_candidates(spark):
    vectors = np.random.default_rng(4).normal(size=(60, 8))
    items_df = create_embeddings_df(spark, enumerate(vectors))
    narrow_settings = LshSettings(tables=1, hashes=12, width=0.01, probes=1)
    actual_df = nearest_neighbours(
        items_df, items_df.filter("vec_id % 10 = 0"), settings=narrow_settings
    )
    assert_same_rows(actual_df.collect(), brute_force_top_k(vectors, 10, 10))


def test_perturbations_cover_each_adjacent_bucket_once():
    masks = generate_perturbations(3, limit=100)
    assert len(np.unique(masks, axis=0)) == len(masks) == 3**3
    assert not (masks * masks[:, ::-1]).any() and not masks[0].any() and masks[1, 0]


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(3_000, 10))
    family = HashFamily(LshSettings(tables=4, hashes=6, width=1.0, probes=64), 10)
    neighbour_keys = family.keys(queries + rng.normal(scale=0.1, size=queries.shape))
    hit_rates = (family.probes(queries) == neighbour_keys[:, :, None]).mean(axis=(0, 1))
    binned_rates = [part.mean() for part in np.split(hit_rates, [1, 2, 4, 8, 16, 32])]
    assert (
        binned_rates == sorted(binned_rates, reverse=True)
        and hit_rates.sum() > 3 * hit_rates[0]
    )
