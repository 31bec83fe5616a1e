"""Tests for source mixing against hand-computed targets and expected sampling properties."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict
from trialmill.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from trialmill.llm.texts import word_count


def create_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight int")


def create_sized_docs_df(spark, sources, sizes):
    pdf = pd.DataFrame({"doc_id": range(len(sizes)), "source": sources, "size": sizes})
    return spark.createDataFrame(pdf)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["B", "a", "a10", "a2", "￿", "𝔸", None]
    weights_df = assign_cyclic_weights(
        create_documents_df(spark, [(1, "", "", s) for s in sources * 2]), (5, 2, 1)
    )
    assert collect_as_dict(weights_df, "source", "weight") == dict(
        zip(sources, [5, 2, 1, 5, 2, 1, 5])
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = create_sized_docs_df(
        spark, ["a"] * 100 + ["b"] * 300 + ["c"] * 600, [10] * 1_000
    )
    weights_df = create_weights_df(spark, [("a", 5), ("b", 2), ("c", 1)])
    plan = plan_mix(
        docs, weights_df, col("size"), total_share=1.5, max_copies=2
    ).toPandas()
    expected = {"a": 2_000, "b": 6_000, "c": 7_000}
    assert plan.groupby("source").target.first().to_dict() == expected
    assert plan.groupby("source").taken.sum().to_dict() == expected
    assert Counter(plan.copies) == {2: 500, 1: 500}


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    sizes = np.random.default_rng(1).integers(1, 200, 30_000)
    docs = create_sized_docs_df(spark, "a", sizes)
    preference = col("doc_id") % 3 / 2
    options = {"total_share": 0.4, "preference": preference, "tolerance": 1.0}
    plan = plan_mix(
        docs, create_weights_df(spark, [("a", 1)]), col("size"), **options
    ).toPandas()
    assert plan.copies.sum() == round(plan.chance.sum())
    assert (plan.chance * plan["size"]).sum() == pytest.approx(0.4 * sizes.sum())
    sampling_rates = plan.groupby("chance").copies.mean()
    assert list(sampling_rates.index) == pytest.approx([0.28, 0.4, 0.52], abs=0.005)
    assert list(sampling_rates) == pytest.approx(list(sampling_rates.index), abs=0.015)


def test_small_sources_are_within_tolerance_and_plan_is_deterministic(spark):
    rng = np.random.default_rng(2)
    sources = [f"s{n}" for n in rng.zipf(1.5, 1_500) % 30]
    docs = create_sized_docs_df(
        spark, sources, rng.lognormal(5, 1.5, 1_500).astype(int)
    )
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))
    plan, repartitioned_plan = (
        plan_mix(df, weights_df, col("size"), 1.5, 2)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for df in (docs, docs.repartition(5))
    )
    assert (
        plan.copies.equals(repartitioned_plan.copies)
        and plan.copies.between(0, 2).all()
    )
    sources = plan.groupby("source")
    targets = sources.target.first()
    assert targets.sum() == pytest.approx(1.5 * plan["size"].sum())
    tolerance = np.maximum(sources["size"].max() / 2, 0.002 * targets)
    assert ((sources.taken.sum() - targets).abs() <= tolerance).all()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "wordless"),
        (2, " ", None, "wordless"),
        (3, "a b", None, "unlisted"),
    ]
    rows += [(None, "a\tb\xa0c", None, None)] * 2 + [
        (4, "word " * 300_000, None, "long")
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "copies", "target"
    )
    weights_df = create_weights_df(
        spark, [("wordless", 1), (None, 1), (None, 1), ("long", 1), ("gone", 1)]
    )
    plan = plan_mix(
        docs, weights_df, word_count("text"), total_share=9, max_copies=2
    ).collect()
    assert_conflicting_columns_preserved(plan)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 0),
        (None, 2, 4),
        (None, 2, 4),
        (4, 300_000, 600_000),
    ]
    assert_same_rows([(row.doc_id, row.size, row.taken) for row in plan], expected)

    mixed_df = mix_sources(
        docs, weights_df, word_count("text"), total_share=9, max_copies=2
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.size) for row in mixed_df.collect()) == {
        (None, "mine"): 4,
        (4, "mine"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert mix_sources(
        docs, assign_cyclic_weights(docs, [1]), word_count("text")
    ).isEmpty()
