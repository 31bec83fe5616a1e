"""Test that each stream matches its batch query despite out-of-order input and restarts."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_as_dict,
    make_nested_study,
    make_response_row,
    run_reference_sql,
    make_update_row,
    write_file,
)
from trialmill.queries.dataset import Dataset
from trialmill.sources.trials_table import TrialsTable
from trialmill.streaming import alerts, collection, monitors, suspensions, trials
from trialmill.streaming.feed import (
    StreamSource,
    checkpoint_path,
    published,
    result_path,
)


def start_upsert(feed, data, output):
    table = TrialsTable(feed.spark, result_path(output))
    if not table.exists():
        table.load(data.trials())
    return trials.start_upsert_stream(feed, table.location, checkpoint_path(output))


def start_alerts(feed, data, output):
    watchlists_df = data.table("watchlists")
    raw_df = data.table("trials_raw")
    return alerts.start_stop_alert_stream(feed, watchlists_df, raw_df, output)


def adapt_feed_only_stream(start_stream):
    return lambda feed, _, output: start_stream(feed, output)


STREAMS = {
    "stream_collect_studies": (
        adapt_feed_only_stream(collection.collect_continuously),
        collection.collected_so_far,
    ),
    "stream_clean_updates": (
        adapt_feed_only_stream(trials.log_clean_updates),
        trials.clean_log,
    ),
    "stream_upsert_trials": (
        start_upsert,
        lambda spark, output: TrialsTable(
            spark, result_path(output)
        ).trials_with_version(),
    ),
    "stream_termination_by_area": (
        lambda feed, data, output: trials.start_headline_rates_stream(
            feed, data.trials(), output
        ),
        trials.live_headline,
    ),
    "stream_stop_alerts": (
        start_alerts,
        lambda *args: alerts.get_alerts_table(*args).read(),
    ),
    "stream_suspension_outcomes": (
        adapt_feed_only_stream(suspensions.follow_suspensions),
        suspensions.suspensions,
    ),
    "stream_weekly_stop_reasons": (
        adapt_feed_only_stream(monitors.weekly_stop_reasons),
        published,
    ),
    "stream_cleaning_audit": (
        adapt_feed_only_stream(monitors.daily_feed_quality),
        published,
    ),
    "stream_request_health": (
        adapt_feed_only_stream(monitors.request_health),
        published,
    ),
}
RESPONSE_STREAMS = {"stream_collect_studies", "stream_request_health"}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_query_after_restart_and_replay(
    spark, awkward_folder, tmp_path, name
):
    start_stream, read_result = STREAMS[name]
    data = Dataset(spark, awkward_folder)
    input_dir = tmp_path / "in"
    output = tmp_path / "out"
    rows = pq.read_table(
        data.path("api_responses" if name in RESPONSE_STREAMS else "study_updates")
    )
    input_dir.mkdir()

    def ingest_parts(*parts):
        for part in parts:
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                input_dir / f"{part}.parquet",
            )
        query = start_stream(
            StreamSource(spark, str(input_dir), files_per_batch=1), data, str(output)
        )
        query.awaitTermination()
        return [progress["batchId"] for progress in query.recentProgress]

    assert ingest_parts(0, 1) == [0, 1]
    assert not read_result(spark, str(output)).isEmpty()
    # Delete the second batch's commit log entry to simulate a crash after its output was written.
    for commit_file in ("1", ".1.crc"):
        (output / "progress" / "commits" / commit_file).unlink()
    assert ingest_parts(2)[0] == 1
    ingest_parts()
    assert_same_rows(
        read_result(spark, str(output)).collect(),
        run_reference_sql(awkward_folder, name)[1],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new input file and runs the stream to completion."""

    def ingest_file(start_stream, table, rows):
        write_file(
            tmp_path / "in" / f"{len(list(tmp_path.glob('in/*')))}.parquet", table, rows
        )
        start_stream(
            StreamSource(spark, str(tmp_path / "in")), str(tmp_path)
        ).awaitTermination()

    return ingest_file


def test_pages_are_buffered_until_contiguous_and_can_be_replaced(
    spark, tmp_path, deliver
):
    def ingest_and_get_titles(*rows):
        deliver(collection.collect_continuously, "api_responses", rows)
        return collect_as_dict(
            collection.collected_so_far(spark, str(tmp_path)), "nct_id", "brief_title"
        )

    second_page = make_response_row(
        8, 2, [make_nested_study("A", "tumour"), make_nested_study("B", "only here")]
    )
    cardiology_page = make_response_row(
        9, 1, [make_nested_study("A", "heart")], area="cardiology"
    )
    failed_page = make_response_row(1, 1, http_status=503)
    assert ingest_and_get_titles(second_page, cardiology_page, failed_page) == {
        "A": "heart"
    }
    assert ingest_and_get_titles(make_response_row(5, 1, [], "next"), failed_page) == {
        "A": "tumour",
        "B": "only here",
    }
    assert ingest_and_get_titles(make_response_row(4, 1, [], None)) == {"A": "heart"}
    quarantined_df = collection.read_quarantined_responses(spark, str(tmp_path))
    assert quarantined_df.select("response_id", "verdict").collect() == [
        (1, "http_error")
    ]


def test_suspensions_become_overdue_and_are_corrected_by_late_updates(
    spark, tmp_path, deliver
):
    def ingest_and_get_outcomes(*rows):
        deliver(suspensions.follow_suspensions, "study_updates", rows)
        return collect_as_dict(
            suspensions.suspensions(spark, str(tmp_path)), "update_id", "outcome"
        )

    def make_status_update(update_id, day, status):
        return make_update_row(update_id, "A", day, overall_status=status)

    assert ingest_and_get_outcomes(
        make_status_update(1, 10, "SUSPENDED"), make_update_row(2, "B", 40)
    ) == {1: "pending"}
    assert ingest_and_get_outcomes(make_update_row(3, "B", 40.01)) == {1: "overdue"}
    assert ingest_and_get_outcomes(make_status_update(4, 5, "SUSPENDED")) == {
        4: "overdue"
    }
    assert ingest_and_get_outcomes(make_status_update(5, 7, "RECRUITING")) == {
        4: "resumed",
        1: "overdue",
    }


def make_update_batch(batch_id, n_studies):
    ids = range(batch_id * 1_000, batch_id * 1_000 + n_studies)
    return [
        make_update_row(n, f"NCT{n}", batch_id / 10, overall_status="SUSPENDED")
        for n in ids
    ]


def make_response_batch(batch_id, n_studies):
    ids = range(batch_id * 1_000, batch_id * 1_000 + n_studies)
    pages = [(n, n % 1_000 + 1, [make_nested_study(f"NCT{n}")], "next") for n in ids]
    return [make_response_row(*page, pull_id=batch_id) for page in pages]
