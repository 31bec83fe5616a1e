"""Test sketches against exact counts and statistical fits against row-level reference results."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lpad

from tests.support import (
    assert_same_rows,
    column,
    create_input_df,
    raw_row,
    create_trials_df,
    make_update_row,
)
from trialmill.domain import ALL, AREA
from trialmill.functions.trials import enrollment_bucket, is_phased
from trialmill.models import absorption, bootstrap, effects
from trialmill.plans import sketches
from trialmill.plans.conditions import explode_conditions
from trialmill.plans.timelines import follow_up
from trialmill.queries.dataset import Dataset


@pytest.fixture(scope="module", params=["sample_folder", "awkward_folder"])
def trials(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param)).trials()


@pytest.fixture(scope="module")
def long_tailed(spark):
    """Return synthetic trials whose cardinality far exceeds the sketch capacity."""
    return spark.range(300_000, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, 'a', 'b') AS {AREA}",
        "'Phase 1' AS phase_clean",
        "1 AS terminated_flag",
        "make_date(2000 + id % 2, 1, 1) AS start_date_parsed",
        "floor(exp(rand(1) * 14)) * 1D AS enrollment_count",
        "string(enrollment_count) AS lead_sponsor",
        "concat(lead_sponsor, '; x', id) AS conditions",
    )


@pytest.fixture(params=["awkward", "long-tailed"])
def sketched(request, spark, awkward_folder, long_tailed):
    return (
        Dataset(spark, awkward_folder).trials()
        if request.param == "awkward"
        else long_tailed
    )


def test_distinct_sponsors_are_within_five_percent(sketched):
    year = lpad(F.year("start_date_parsed").cast("string"), 4, "0")
    valid_df = sketched.dropna(subset=["lead_sponsor", "start_date_parsed"])
    exact = {}
    for area, start_year, sponsor, n in (
        valid_df.groupBy(AREA, year, "lead_sponsor").count().collect()
    ):
        grains = [
            ("area_year", area, start_year),
            ("area", area, ALL),
            ("year", ALL, start_year),
        ]
        for key in [*grains, ("total", ALL, ALL)]:
            exact.setdefault(key, Counter())[sponsor] += n
    estimates = sketches.distinct_sponsors(
        sketches.sponsor_sketches(sketched)
    ).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        sponsor_counts = exact[row[:3]]
        assert row.n_trials == sponsor_counts.total()
        assert row.approx_sponsors == pytest.approx(
            len(sponsor_counts), rel=0.05, abs=2
        )


def test_enrollment_quantiles_are_observed_values_within_rank_error(sketched):
    grouped_df = sketched.groupBy(AREA, "phase_clean").agg(
        collect_list("enrollment_count")
    )
    values = {
        (area, phase): np.array(sizes)
        for area, phase, sizes in grouped_df.collect()
        if sizes
    }
    estimates = sketches.enrollment_quantiles(sketched).collect()
    assert len(estimates) == 6 * len(values)
    for area, phase, percentile, n, estimate in estimates:
        sizes = values[area, phase]
        assert n == len(sizes) and estimate in sizes
        assert (sizes < estimate).sum() <= (percentile / 100 + 0.005) * n + 1
        assert (sizes <= estimate).sum() >= (percentile / 100 - 0.005) * n - 1


def test_frequent_conditions_include_all_heavy_hitters_and_exclude_rare_items(sketched):
    counts_df = (
        explode_conditions(sketched.filter("terminated_flag = 1"))
        .groupBy(AREA, "condition_name")
        .count()
    )
    exact, totals = {}, Counter()
    for area, name, n in counts_df.collect():
        exact[area, name] = n
        totals[area] += n
    estimates = sketches.frequent_stopped_conditions(sketched).collect()
    frequent = {key for key, n in exact.items() if n >= 0.01 * totals[key[0]]}
    assert frequent and frequent <= {row[:2] for row in estimates}
    for area, name, total, estimate in estimates:
        assert total == totals[area] and exact[area, name] >= 0.005 * total
        assert abs(estimate - exact[area, name]) <= 0.005 * total


def build_design_matrix(trials_df):
    rows = trials_df.withColumn("enrollment_bucket", enrollment_bucket())
    rows = rows.dropna(subset=["enrollment_count"]).collect()
    return rows, np.array(
        [[row[c] == term for term, c in effects.TERMS.items()] for row in rows]
    )


def test_odds_ratio_fit_has_zero_penalized_gradient(trials):
    rows, features = build_design_matrix(trials.filter(is_phased()))
    design = np.column_stack([features, np.ones(len(rows))])
    fitted_df = effects.odds_ratios(trials)
    coefficients = np.log(column(fitted_df, "odds_ratio"))
    residuals = [row.terminated_flag for row in rows] - 1 / (
        1 + np.exp(-design @ coefficients)
    )
    assert residuals @ design == pytest.approx([*coefficients[:-1], 0], abs=1e-7)
    assert column(fitted_df, "n_trials") == design.sum(axis=0).tolist()


def test_hazard_ratio_fit_has_zero_penalized_gradient(trials):
    rows, features = build_design_matrix(follow_up(trials))
    days = np.array([row.day_no for row in rows])
    event_mask = [row.is_stop for row in rows]
    fitted_df = effects.hazard_ratios(trials)
    coefficients = np.log(column(fitted_df, "hazard_ratio"))
    hazards = np.exp(features @ coefficients)
    gradient = sum(
        event_features
        - np.average(features, axis=0, weights=hazards * (days >= event_day))
        for event_features, event_day in zip(features[event_mask], days[event_mask])
    )
    assert gradient == pytest.approx(coefficients, abs=1e-7)
    assert column(fitted_df, "n_trials") == features.sum(axis=0).tolist()
    assert column(fitted_df, "n_stops") == features[event_mask].sum(axis=0).tolist()


def test_no_stopped_trials_gives_null_odds_ratios_and_unit_hazard_ratios(spark):
    row = raw_row(enrollment_count="9", start_date="2020", completion_date="2021")
    assert set(
        column(effects.odds_ratios(create_trials_df(spark, [row])), "odds_ratio")
    ) == {None}
    assert set(
        column(effects.hazard_ratios(create_trials_df(spark, [row])), "hazard_ratio")
    ) == {1}


def test_bootstrap_intervals_match_cluster_resampling_and_are_deterministic(trials):
    cluster_key = coalesce("lead_sponsor", "nct_id")
    clusters = (
        trials.groupBy(AREA, cluster_key)
        .agg(F.count("*"), F.sum("terminated_flag"))
        .collect()
    )
    intervals = bootstrap.area_rate_intervals(trials).collect()
    assert set(intervals) == set(
        bootstrap.area_rate_intervals(trials.repartition(5)).collect()
    )
    for area, total, n_clusters, rate, low, high in intervals:
        counts = np.array([row[2:] for row in clusters if row[0] == area])
        sizes, stops = (
            np.random.default_rng(1).poisson(1, (20_000, len(counts))) @ counts
        ).T
        bounds = np.percentile(
            100 * stops[sizes > 0] / sizes[sizes > 0], [0.5, 6, 94, 99.5]
        )
        assert (total, n_clusters) == (counts[:, 0].sum(), len(counts))
        assert rate == pytest.approx(100 * counts[:, 1].sum() / total)
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def compute_stop_probabilities(spark, paths):
    steps = [
        (str(study), state)
        for study, path in enumerate(paths)
        for state in path.split()
    ]
    updates = [
        make_update_row(n, study, n, overall_status=s)
        for n, (study, s) in enumerate(steps)
    ]
    input_dfs = create_input_df(spark, "trials_raw", []), create_input_df(
        spark, "study_updates", updates
    )
    return absorption.stop_probabilities(*input_dfs).collect()


def test_stop_probabilities_handle_cycles_dead_ends_and_absorbing_states(spark):
    paths = ["A B A COMPLETED A", "B WITHDRAWN", "X Y X", "END"]
    expected = [
        ("A", 1, 1 / 3, 1 / 3),
        ("B", 0, 2 / 3, 0.0),
        ("COMPLETED", 0, 0.0, 0.0),
        ("WITHDRAWN", 1, 1.0, 1.0),
        ("X", 1, 0.0, 0.0),
        ("Y", 0, 0.0, 0.0),
        ("END", 1, 0.0, 0.0),
    ]
    assert_same_rows(compute_stop_probabilities(spark, paths), expected)


def test_large_markov_chain_with_slow_absorption_is_solved_in_few_iterations(
    spark, monkeypatch
):
    common = ["A", "B", "C"]
    rare = [f"misspelt {n}" for n in range(1_100)]
    transitions = [
        ("A", "B", 99_000),
        ("B", "A", 99_000),
        ("A", "TERMINATED", 1_000),
        ("B", "C", 1_000),
    ]
    transitions += [
        ("C", "COMPLETED", 900),
        ("C", "A", 100),
        *zip(rare[:200], rare[1:], [5] * 200),
    ]
    for n, state in enumerate(rare):
        transitions += [(common[n % 3], state, 1 + n % 4), (state, common[n % 2], 1)]
    materialize_spy = Mock(side_effect=absorption.materialize)
    monkeypatch.setattr(absorption, "materialize", materialize_spy)
    result_df = absorption.compute_absorption_probabilities(
        spark.createDataFrame(transitions, ["state", "next_state", "share"])
    )

    state_index = {
        state: n for n, state in enumerate([*common, *rare, "TERMINATED", "COMPLETED"])
    }
    matrix = np.zeros((len(state_index) - 2, len(state_index)))
    for state, next_state, count in transitions:
        matrix[state_index[state], state_index[next_state]] += count
    matrix /= matrix.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(np.eye(len(matrix)) - matrix[:, :-2], matrix[:, -2])
    terminated_df = result_df.filter("next_state = 'TERMINATED'").select(
        "state", "share"
    )
    assert_same_rows(terminated_df.collect(), zip(state_index, probabilities.tolist()))
    assert len(transitions) > 2_000 and materialize_spy.call_count < 24
