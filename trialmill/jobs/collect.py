"""Jobs that ingest landed API responses into the raw table."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from trialmill.concurrency import run_together
from trialmill.domain import AREA, AREAS
from trialmill.errors import EmptyCollectionError
from trialmill.plans import changes, responses
from trialmill.schemas import API_RESPONSES, STUDIES, STUDY_IDS
from trialmill.sources import files
from trialmill.sources.exchange import (
    FileFormat,
    read_table,
    write_and_read_back,
    write_table,
)
from trialmill.sources.page_files import read_page_files
from trialmill.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Output paths, relative to the job's output directory.
RAW = "raw"
PAGES = "pages"
BAD_RESPONSES = "bad_responses"
INGEST_AUDIT = "ingest_audit.json"
RESTART_POINTS = "restart_points"
CHANGE_FEED = "feed"


def collect_studies(
    spark: SparkSession,
    source: str,
    output: str,
    areas: Sequence[str] = AREAS,
    page_cap: int | None = None,
    file_format: FileFormat = "csv",
    from_page_files: bool = False,
) -> None:
    """Write one raw row per study, counts before and after deduplication, and invalid responses.

    `source` is the collector's response log or, if `from_page_files` is set, a landing directory
    with one JSON file per page. The job fails before writing output if no studies were collected.
    """
    with scratch_scope():
        if from_page_files:
            pages_df = responses.pages_to_responses(read_page_files(spark, source))
            decoded_df = materialize(pages_df, "decoded")
        else:
            decoded_df = _decode(spark, source, STUDIES)
        accepted_df = materialize(
            responses.select_accepted_pages(decoded_df, areas, page_cap), "accepted"
        )
        audit_rows = require_studies(responses.collected_counts(accepted_df, areas))
        count_exprs = [
            count_if(col(AREA) == row["area"]).alias(row["area"]) for row in audit_rows
        ]
        observation = Observation()
        studies_df = responses.build_raw_studies(
            decoded_df, accepted_df, areas
        ).observe(observation, *count_exprs)
        run_together(
            spark,
            lambda: write_table(studies_df, files.join(output, RAW), file_format),
            lambda: _quarantine(decoded_df, output),
        )
    for row in audit_rows:
        row["n_unique"] = observation.get[row["area"]]
        row["n_duplicates"] = row["n_collected"] - row["n_unique"]
    log.info("%d studies left after deduplication", sum(observation.get.values()))
    audit_jsonl = "".join(json.dumps(row) + "\n" for row in audit_rows)
    files.write_text(spark, files.join(output, INGEST_AUDIT), audit_jsonl)


def capture_changes(
    spark: SparkSession,
    source: str,
    raw_df: DataFrame,
    output: str,
    areas: Sequence[str] = AREAS,
) -> DataFrame:
    """Write and return a change feed of new and updated studies for downstream upserts.

    Each run rebuilds the feed from all responses, since a late-arriving page can alter which
    records count as changes. Invalid responses are quarantined.
    """
    with scratch_scope():
        decoded_df = _decode(spark, source, STUDIES)
        snapshots_df = changes.get_study_snapshots(
            decoded_df, responses.select_accepted_pages(decoded_df, areas), areas
        )
        feed_df = changes.build_change_feed(
            materialize(snapshots_df, "sightings"), raw_df
        )
        saved_df, _ = run_together(
            spark,
            lambda: write_and_read_back(feed_df, files.join(output, CHANGE_FEED)),
            lambda: _quarantine(decoded_df, output),
        )
    return saved_df


def build_collection_audit(
    spark: SparkSession,
    source: str,
    areas: Sequence[str] = AREAS,
    page_cap: int | None = None,
) -> DataFrame:
    """Return per-area counts for a dry run of `collect_studies`, as input to `require_studies`."""
    decoded_df = _decode(spark, source, STUDY_IDS)
    accepted_df = materialize(
        responses.select_accepted_pages(decoded_df, areas, page_cap), "accepted"
    )
    return responses.ingest_audit(decoded_df, accepted_df, areas)


def require_studies(audit_df: DataFrame) -> list[dict]:
    """Log and return the audit rows, or raise to block publishing if no studies were collected."""
    audit_rows = [row.asDict() for row in audit_df.collect()]
    n_collected = sum(row["n_collected"] for row in audit_rows)
    if not n_collected:
        raise EmptyCollectionError(
            "no area collected a study; earlier output is left as it was"
        )
    log.info("%d studies collected: %s", n_collected, audit_rows)
    return audit_rows


def validate_responses(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write valid responses as typed pages and quarantine the rest.

    Returns the validation result for every response.
    """
    with scratch_scope():
        decoded_df = _decode(spark, source, STUDIES)
        valid_df, invalid_df = run_together(
            spark,
            lambda: write_and_read_back(
                responses.get_valid_pages(decoded_df), files.join(output, PAGES)
            ),
            lambda: _quarantine(decoded_df, output),
        )
    results_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return results_df.select("response_id", "verdict", "n_studies", "next_page_token")


def write_restart_points(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write and return the point at which the next run should resume paginating each search."""
    with scratch_scope():
        pagination_df = responses.summarize_responses(
            read_table(spark, source, API_RESPONSES)
        )
        restart_points_df = responses.restart_points(
            materialize(pagination_df, "paging")
        )
        return write_and_read_back(
            restart_points_df, files.join(output, RESTART_POINTS)
        )


def _decode(spark: SparkSession, source: str, studies_schema: str) -> DataFrame:
    decoded_df = responses.decode_responses(
        read_table(spark, source, API_RESPONSES), studies_schema
    )
    return materialize(responses.drop_valid_bodies(decoded_df), "decoded")


def _quarantine(decoded_df: DataFrame, output: str) -> DataFrame:
    return write_and_read_back(
        responses.get_invalid_responses(decoded_df), files.join(output, BAD_RESPONSES)
    )
