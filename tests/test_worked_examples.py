"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    create_input_df,
    raw_row,
    create_trials_df,
    make_update_row,
)
from trialmill.domain import AREA
from trialmill.plans import (
    analysis,
    follow_through,
    history,
    reasons,
    risk,
    sketches,
    sponsors,
    timelines,
)


def make_cohort(stopped, total, **overrides):
    statuses = ["TERMINATED"] * stopped + ["COMPLETED"] * (total - stopped)
    return [raw_row(overall_status=status, **overrides) for status in statuses]


def make_dated_row(nct_id, start, end, status="COMPLETED", **overrides):
    return raw_row(
        nct_id,
        start_date=start,
        completion_date=end,
        overall_status=status,
        **overrides,
    )


@pytest.fixture(scope="module")
def portfolio(spark):
    """Return trials where area confounds the effect of enrollment size.

    Small trials stop 1.5 times as often in both areas, but are concentrated in the higher-risk one.
    """
    small = {"enrollment_count": "49"}
    large = {"enrollment_count": "500"}
    cardiology = {"area": "cardiology", "phase": "PHASE3"}
    rows = make_cohort(6, 8, **small) + make_cohort(1, 2, **large)
    return create_trials_df(
        spark,
        rows
        + make_cohort(1, 4, **small, **cardiology)
        + make_cohort(1, 6, **large, **cardiology),
    )


def test_headline_kpis(portfolio):
    expected = (20, 9, 45.0, "Phase 2", 70.0, "oncology", 70.0, 58.3, 25.0, 7 / 3)
    assert_same_rows(analysis.headline_kpis(portfolio).collect(), [expected])


def test_mantel_haenszel_adjusts_for_confounding(portfolio):
    assert_same_rows(
        risk.enrollment_risk_ratios(portfolio).collect(), [("<50", 12, 2, 7 / 3, 1.5)]
    )


def test_chi_square_for_two_by_two_table(portfolio):
    result_df = risk.factor_associations(portfolio).filter(
        "factor IN ('area', 'start_year')"
    )
    chi_square = 20 * (7 * 8 - 3 * 2) ** 2 / (10 * 10 * 9 * 11)
    expected = [("area", 20, 2, chi_square, (chi_square / 20) ** 0.5)]
    assert_same_rows(result_df.collect(), [*expected, ("start_year", 0, 0, None, None)])


def test_risk_cube_rolls_up_all_dimensions(portfolio):
    cube_df = risk.risk_cube(portfolio).filter("rolled_up IN (14, 15)")
    result_df = cube_df.select(
        "enrollment_bucket", "total_trials", "termination_rate_pct"
    )
    assert_same_rows(
        result_df.collect(), [("<50", 12, 58.3), ("500+", 8, 25.0), ("(all)", 20, 45.0)]
    )


def test_area_rates_are_standardized_by_enrollment_size(portfolio):
    single_phase_df = portfolio.replace("Phase 3", "Phase 2")
    expected_oncology = 8 * 7 / 12 + 2 / 4
    expected_cardiology = 4 * 7 / 12 + 6 / 4
    expected = [
        (
            "oncology",
            10,
            7,
            expected_oncology,
            7 / expected_oncology,
            45 * 7 / expected_oncology,
        ),
        (
            "cardiology",
            10,
            2,
            expected_cardiology,
            2 / expected_cardiology,
            45 * 2 / expected_cardiology,
        ),
    ]
    assert_same_rows(risk.standardized_area_rates(single_phase_df).collect(), expected)


def test_cohort_outcomes_include_wilson_interval(spark):
    rows = make_cohort(5, 10, start_date="2020") + [
        make_dated_row("A", "2020-06", None, "RECRUITING")
    ]
    (result,) = risk.outcomes_by_start_year(create_trials_df(spark, rows)).collect()
    assert result[1:] == pytest.approx(
        (2020, 5, 5, 0, 0, 1, 0.5, 0.2366, 0.7634), abs=1e-4
    )


def test_rate_sensitivity_covers_each_definition(spark):
    statuses = [
        "TERMINATED",
        "WITHDRAWN",
        "SUSPENDED",
        "UNKNOWN",
        None,
        *["COMPLETED"] * 5,
    ]
    result_df = risk.rate_sensitivity(
        create_trials_df(spark, [raw_row(overall_status=s) for s in statuses])
    )
    expected = [
        ("headline", 10, 3, 30.0, 1),
        ("suspensions are not stops", 10, 2, 20.0, 1),
        ("withdrawn trials left out", 9, 2, 22.2, 1),
        ("closed trials only", 8, 3, 37.5, 1),
        ("closed trials, silent ones as stops", 9, 4, 44.4, 1),
    ]
    assert_same_rows(result_df.drop(AREA).collect(), expected)


def test_kaplan_meier_censors_completed_and_running_trials(spark):
    outcomes = [("01-11", "TERMINATED"), ("01-11", "COMPLETED"), ("01-16", "COMPLETED")]
    outcomes += [("01-21", "WITHDRAWN"), ("12-31", "TERMINATED")]
    trials_df = create_trials_df(
        spark,
        [make_dated_row("A", "2020-01-01", f"2020-{day}", s) for day, s in outcomes],
    )
    survival_df = timelines.survival_by_phase(trials_df, cut_off=date(2020, 6, 1))
    assert_same_rows(
        survival_df.collect(), [("Phase 2", 10, 5, 1, 0.8), ("Phase 2", 20, 2, 1, 0.4)]
    )


def test_duration_quantiles_interpolate(spark):
    trials_df = create_trials_df(
        spark,
        [make_dated_row("A", "2020-01-01", f"2020-01-{day}") for day in (1, 11, 31)],
    )
    months = [days / 30.44 for days in (0, 5, 10, 20, 26, 30)]
    expected = [("oncology", "Phase 2", 0, 3, *months)]
    assert_same_rows(timelines.duration_distribution(trials_df).collect(), expected)


def test_starts_trend_fills_missing_years(spark):
    trials_df = create_trials_df(
        spark, [make_dated_row("A", year, None) for year in ("2019", "2019", "2021")]
    )
    expected = [
        (2019, 2, None, 2.0, 2),
        (2020, 0, -100.0, 1.0, 2),
        (2021, 1, None, 1.0, 3),
    ]
    assert_same_rows(timelines.starts_trend(trials_df).drop(AREA).collect(), expected)


def test_active_by_month_includes_start_and_end_months(spark):
    rows = [make_dated_row("A", "2019-12-31", "2020-02-01", enrollment_count="10")]
    rows.append(make_dated_row("B", "2020-01-05", "2020-01-06", "WITHDRAWN"))
    expected = [
        (date(2019, 12, 1), 1, 1, 0, 0, 10.0),
        (date(2020, 1, 1), 2, 1, 1, 1, 10.0),
        (date(2020, 2, 1), 1, 0, 1, 0, 10.0),
    ]
    result_df = timelines.active_by_month(create_trials_df(spark, rows))
    assert_same_rows(result_df.drop(AREA).collect(), expected)


def test_track_record_counts_only_trials_closed_before_start_date(spark):
    spans = [("A", "2018", "2019", "TERMINATED"), ("B", "2019", "2020", "COMPLETED")]
    spans += [
        ("C", "2019-01-02", "2019-06", "RECRUITING"),
        ("D", "2021", None, "COMPLETED"),
    ]
    history_df = sponsors.track_record(
        create_trials_df(
            spark, [make_dated_row(*span, lead_sponsor="S") for span in spans]
        )
    )
    result_df = history_df.select(
        "nct_id", "prior_closed", "prior_stopped", "prior_stop_rate"
    )
    expected = [
        ("A", 0, 0, None),
        ("B", 0, 0, None),
        ("C", 1, 1, 1.0),
        ("D", 2, 1, 0.5),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_sponsor_scorecard_metrics(spark):
    rows = [
        make_dated_row(
            "A", "2020-01-01", "2020-01-11", "WITHDRAWN", why_stopped="No funds"
        )
    ]
    rows += [
        make_dated_row(
            "B", "2020-01-01", "2020-01-31", area="neurology", lead_sponsor_class="NIH"
        )
    ]
    rows += [
        make_dated_row("C", None, None, lead_sponsor_class="NIH", why_stopped="Safety")
    ]
    trials_df = create_trials_df(
        spark, [row | {"lead_sponsor": "S"} for row in rows] + [raw_row()]
    )
    expected = [("S", "NIH", 3, 1, 33.3, 2, 20 / 30.44, "Funding issue")]
    assert_same_rows(sponsors.scorecard(trials_df).collect(), expected)


def test_sponsor_name_variants_resolve_to_one_organisation(spark):
    rows = make_cohort(1, 2, lead_sponsor="Northern Clinic")
    rows += make_cohort(1, 1, lead_sponsor="Nothern Clinic")
    rows += make_cohort(0, 1, lead_sponsor="THE NORTHERN CLINIC") + make_cohort(
        0, 1, lead_sponsor="North"
    )
    result_df = sponsors.termination_by_organisation(create_trials_df(spark, rows))
    assert_same_rows(
        result_df.collect(),
        [("Northern Clinic", 3, 4, 2, 50.0), ("North", 1, 1, 0, 0.0)],
    )


def test_change_report_excludes_reverted_updates(spark):
    updates = [
        make_update_row(1, "A", 1, overall_status="TERMINATED"),
        make_update_row(2, "E", 1),
    ]
    updates += [make_update_row(3, "B", 1, is_removed=True)]
    updates += [make_update_row(4, "C", 1, phase="PHASE3"), make_update_row(5, "C", 2)]
    trials_df = create_trials_df(spark, map(raw_row, "ABCD"))
    expected = [
        (
            "A",
            "modified",
            "overall_status,terminated_flag",
            "COMPLETED",
            "TERMINATED",
            1,
        ),
        ("B", "dropped", None, "COMPLETED", None, 0),
        ("E", "added", None, None, "COMPLETED", 0),
    ]
    result_df = history.change_report(
        trials_df, create_input_df(spark, "study_updates", updates)
    )
    assert_same_rows(result_df.collect(), expected)


def test_termination_rates_distinguish_planned_from_final_enrollment(spark):
    initial_rows = [
        raw_row(nct_id, overall_status="RECRUITING", enrollment_count="100")
        for nct_id in "ABC"
    ]
    updates = [
        make_update_row(1, "A", 1, overall_status="TERMINATED", enrollment_count="7")
    ]
    updates.append(make_update_row(2, "B", 1, enrollment_count="90"))
    inputs = create_trials_df(spark, initial_rows), create_input_df(
        spark, "study_updates", updates
    )
    expected = [("<50", 0, None, 1, 100.0), ("50-199", 2, 50.0, 1, 0.0)]
    assert_same_rows(
        follow_through.termination_by_planned_size(*inputs).collect(), expected
    )


def test_slippage_is_measured_before_termination(spark):
    def make_date_update(update_id, nct_id, end, status="RECRUITING"):
        return make_update_row(
            update_id, nct_id, update_id, completion_date=end, overall_status=status
        )

    initial_rows = [
        make_dated_row(nct_id, "2025", "2027", "RECRUITING") for nct_id in "ABC"
    ]
    updates = [
        make_date_update(1, "A", "2027-10"),
        make_date_update(2, "A", "2026-02", "TERMINATED"),
    ]
    updates += [
        make_date_update(3, "B", "2027"),
        make_date_update(4, "C", "2026-02", "TERMINATED"),
    ]
    inputs = create_trials_df(spark, initial_rows), create_input_df(
        spark, "study_updates", updates
    )
    expected = [("up to a year late", 1, 1, 100.0), ("unchanged", 1, 0, 0.0)]
    assert_same_rows(
        follow_through.termination_by_slippage(*inputs).collect(), expected
    )


def test_label_agreement_uses_latest_label_per_reviewer(spark):
    votes = [
        ("A", "x", "Staff"),
        ("A", "x", "Supply"),
        ("A", "y", "Supply"),
        ("A", "z", "Staff"),
    ]
    votes += [("A", "y", None), ("B", "x", "Site")]
    columns = "nct_id", "reviewer", "category", "label_id", "labeled_at"
    labels = [
        dict(zip(columns, (*vote, n, datetime(2026, 1, n))))
        for n, vote in enumerate(votes, 1)
    ]
    result_df = reasons.label_agreement(create_input_df(spark, "reason_labels", labels))
    expected = [
        ("Supply", 2, 4, 2, 0.5),
        ("Staff", 1, 2, 0, 0.0),
        ("Site", 1, 0, 0, None),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_distinct_sponsors_returns_total_row_without_sponsors(spark):
    result_df = sketches.distinct_sponsors(
        sketches.sponsor_sketches(create_trials_df(spark, [raw_row()]))
    )
    assert_same_rows(result_df.collect(), [("total", "(all)", "(all)", 0, 0)])
