"""Test batch job outputs and behavior on failures, reruns and invalid usage."""

import json

import pytest

from tests.support import (
    collect_as_dict,
    column,
    failing_once,
    make_nested_study,
    raw_row,
    make_response_row,
    write_file,
)
from trialmill.errors import EmptyCollectionError, MissingInputError
from trialmill.jobs import clean, collect, refresh
from trialmill.jobs.summary import update_monthly_summary
from trialmill.plans.analysis import termination_by_area
from trialmill.plans.cleaning import cleaning_audit
from trialmill.queries.dataset import Dataset
from trialmill.schemas import RAW_TRIALS, TRIALS
from trialmill.sources.exchange import read_table, write_table


@pytest.fixture
def responses(spark, tmp_path):
    """Write API responses with two studies (one duplicated) and a synthetic malformed body."""
    studies = [
        make_nested_study("A", status="TERMINATED"),
        make_nested_study("B"),
        make_nested_study("A"),
    ]
    rows = [
        make_response_row(1, 1, studies, "next"),
        *[make_response_row(2, 2, body="<html>")] * 2,
    ]
    return write_file(tmp_path / "responses.parquet", "api_responses", rows)


@pytest.fixture
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


def test_collection_writes_audit_quarantines_bad_responses_and_rejects_empty_output(
    spark, responses, tmp_path
):
    output_dir = tmp_path / "out"
    collect.collect_studies(spark, responses, str(output_dir))
    with pytest.raises(EmptyCollectionError):
        collect.collect_studies(spark, responses, str(output_dir), areas=["cardiology"])

    raw_df = read_table(spark, str(output_dir / collect.RAW), RAW_TRIALS, "csv")
    assert collect_as_dict(raw_df, "nct_id", "overall_status") == {
        "A": "TERMINATED",
        "B": "COMPLETED",
    }
    quarantined_df = spark.read.parquet(str(output_dir / collect.BAD_RESPONSES))
    assert quarantined_df.select("body", "verdict").collect() == [
        ("<html>", "corrupt_body")
    ]
    audit = (
        spark.read.json(str(output_dir / collect.INGEST_AUDIT))
        .filter("area = 'oncology'")
        .first()
    )
    assert (audit.n_collected, audit.n_unique) == (3, 2)


def test_collection_from_json_page_files_stops_at_pagination_gap(spark, tmp_path):
    for page_no, nct_id in ((1, "A"), (2, "B"), (4, "beyond a gap")):
        partition_dir = (
            tmp_path / "in" / "area=oncology" / "pull_id=1" / f"page_no={page_no}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "page.json").write_text(
            make_response_row(1, 1, [make_nested_study(nct_id)], "t")["body"]
        )
    collect.collect_studies(
        spark, str(tmp_path / "in"), str(tmp_path), from_page_files=True
    )
    raw_df = read_table(spark, str(tmp_path / collect.RAW), RAW_TRIALS, "csv")
    assert sorted(column(raw_df, "nct_id")) == ["A", "B"]


def test_cleaning_overwrites_output_and_writes_summary(spark, tmp_path):
    for ids in ("ABC", "D"):
        rows = [*map(raw_row, ids), raw_row("X", study_type="OBSERVATIONAL")]
        source_path = write_file(tmp_path / f"{ids}.parquet", "trials_raw", rows)
        clean.clean_raw_table(
            spark, source_path, str(tmp_path), source_format="parquet"
        )
    assert column(
        read_table(spark, str(tmp_path / clean.CLEAN), TRIALS, "csv"), "nct_id"
    ) == ["D"]
    assert (
        json.loads((tmp_path / clean.CLEANING_AUDIT).read_text())["pct_rows_retained"]
        == 50
    )
    assert (
        "| Non interventional dropped | 1 |"
        in (tmp_path / clean.QUALITY_REPORT).read_text()
    )


def test_single_stage_run_requires_completed_upstream_stages(
    spark, responses, tmp_path
):
    output_dir = str(tmp_path / "out")
    with pytest.raises(MissingInputError, match="collect has not finished"):
        refresh.full_refresh(spark, responses, output_dir, stage="clean")
    assert refresh.full_refresh(spark, responses, output_dir, stage="collect") == [
        "collect"
    ]
    with failing_once(clean, "clean_raw_table"):
        refresh.full_refresh(spark, responses, output_dir, stage="clean")
    with pytest.raises(MissingInputError, match="clean has not finished"):
        refresh.full_refresh(spark, responses, output_dir, stage="load")
