"""Test report ordering, edge cases and physical plans."""

import re

import pytest

from tests.support import (
    collect_as_dict,
    column,
    get_physical_plan,
    raw_row,
    create_trials_df,
)
from trialmill.domain import AREA
from trialmill.plans import analysis, reasons, sponsors, studies
from trialmill.queries.dataset import Dataset


@pytest.fixture(scope="module")
def data(spark, sample_folder):
    return Dataset(spark, sample_folder)


@pytest.mark.parametrize("name", analysis.REPORTS)
def test_report_is_sorted_and_matches_declared_schema(data, name):
    report = analysis.REPORTS[name]
    result_df = report.run(data.trials())
    row_numbers = column(result_df, "row_no")
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert result_df.dtypes == [
        (field, dtype.lower()) for field, dtype in report.schema.items()
    ]


@pytest.mark.parametrize("name", analysis.REPORTS)
def test_report_uses_single_pruned_scan_with_pushdown_and_no_python_udfs(
    data, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(analysis.REPORTS[name].run(data.trials()))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") <= 5
    assert re.search(r"PushedFilters: .*\(study_type,INTERVENTIONAL\)", plan)
    assert "Python" not in plan


def test_cleaning_does_not_shuffle(data):
    assert "Exchange" not in get_physical_plan(data.trials())


def test_duration_filter_parses_each_date_once(data):
    assert (
        get_physical_plan(analysis.duration_by_area_phase(data.trials())).count("RLIKE")
        == 2
    )


def test_capped_study_ids_prunes_unused_nested_fields(data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(studies.capped_study_ids(data.table("study_pages")))
    assert "nctId" in plan and "briefTitle" not in plan


def test_top_sponsors_applies_window_group_limit_before_shuffle(data):
    plan = get_physical_plan(sponsors.top_by_area(data.trials()))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_rates_round_half_up_and_break_ties_by_name(spark):
    statuses = ["SUSPENDED"] + ["RECRUITING"] * 15
    rows = [
        raw_row(area=area, overall_status=s)
        for area in ("b", "NA", "a")
        for s in statuses
    ]
    rates_df = analysis.termination_by_area(create_trials_df(spark, rows))
    assert column(rates_df, AREA) == [None, "a", "b"]
    assert column(rates_df, "termination_rate_pct") == [6.3] * 3


def test_negation_requires_whole_word_and_is_scoped_to_clause(spark):
    expected = {
        "Business reasons, no safety concern": "Business/sponsor decision",
        "NOT safety\nfutility": "Lack of efficacy",
        "x_without funds": "Other/unspecified",
        "no\rsafety": "Other/unspecified",
    }
    unchanged = [
        "nothing adverse",
        "éno safety",
        "𝔸no safety",
        "no2 safety",
        "no funds; funds",
    ]
    rows = [
        raw_row(overall_status="WITHDRAWN", why_stopped=reason)
        for reason in [*expected, *unchanged]
    ]
    result_df = reasons.denied_keywords(create_trials_df(spark, rows))
    assert collect_as_dict(result_df, "why_stopped", "revised_category") == expected
