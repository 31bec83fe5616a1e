"""Incrementally update the deduplicated raw table as API responses arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from trialmill.concurrency import run_together
from trialmill.domain import AREA, AREAS
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import first_per_key
from trialmill.plans import responses
from trialmill.plans.studies import (
    ARRIVAL_ORDER,
    SEARCH_KEYS,
    as_raw_rows,
    hit_order,
    explode_study_hits,
)
from trialmill.schemas import RAW_TRIALS
from trialmill.sources import files
from trialmill.sources.scratch import materialize
from trialmill.sources.stored import KeyedTable
from trialmill.streaming.feed import (
    BatchLog,
    StreamSource,
    checkpoint_path,
    result_path,
)


def collect_continuously(
    feed: StreamSource, output: str, areas: Sequence[str] = AREAS
) -> StreamingQuery:
    """Update the raw table after each micro-batch to match a batch run over all responses.

    Decoded responses are logged by pull, since a page is accepted only once the preceding pages
    have arrived. For each affected search, the job compares the accepted pages before and after
    the batch and upserts only the studies on pages whose acceptance changed. A second log maps
    studies to pulls, to find a fallback when a study's source page is no longer accepted.
    """
    decoded = responses.drop_valid_bodies(responses.decode_responses(feed.responses()))
    response_log = BatchLog(
        feed.spark, files.join(output, "responses"), decoded.schema, "pull_id"
    )
    study_index = BatchLog(
        feed.spark,
        files.join(output, "seen"),
        _extract_study_pull_ids(decoded).schema,
        "nct_id",
    )
    table = _get_result_table(feed.spark, output)
    table.create_if_absent(_extract_study_hits(decoded).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = response_log.write(batch_df, batch_id)
        invalid = responses.get_invalid_responses(incoming)
        searches = incoming.select(*SEARCH_KEYS).distinct()
        affected = lookup_join(
            response_log.read_keys(incoming), searches, SEARCH_KEYS, "left_semi"
        )
        page_changes, *_ = run_together(
            feed.spark,
            lambda: materialize(
                _get_page_acceptance_changes(affected, batch_id, areas), "page-moves"
            ),
            lambda: invalid.write.parquet(_quarantine_path(output), mode="append"),
            lambda: study_index.write(_extract_study_pull_ids(incoming), batch_id),
        )
        candidates = _extract_study_hits(
            responses.get_pages_for_responses(affected, page_changes.filter("gained"))
        )
        retracted = page_changes.filter("NOT gained")
        if not retracted.isEmpty():
            retracted_ids = (
                _extract_study_pull_ids(
                    responses.get_pages_for_responses(affected, retracted)
                )
                .select("nct_id")
                .distinct()
            )
            fallback_hits = _find_fallback_hits(
                materialize(retracted_ids, "orphans"), response_log, study_index, areas
            )
            candidates = candidates.unionByName(fallback_hits)
        candidates = materialize(_deduplicate_hits(candidates, areas), "contenders")
        existing = lookup_join(
            table.read_keys(candidates), retracted, ["response_id"], "left_anti"
        )
        table.put(_compute_upserts(existing, candidates, areas))

    return feed.for_each_batch(decoded, process_batch, checkpoint_path(output))


def collected_so_far(spark: SparkSession, output: str) -> DataFrame:
    """Return the raw table with each row's source `response_id`."""
    df = _get_result_table(spark, output).read().filter(col("response_id").isNotNull())
    return df.selectExpr(*RAW_TRIALS, "response_id")


def read_quarantined_responses(spark: SparkSession, output: str) -> DataFrame:
    """Return each invalid response received so far, with its body and verdict."""
    return spark.read.parquet(_quarantine_path(output)).dropDuplicates(["response_id"])


def _get_result_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, result_path(output), ["nct_id"])


def _quarantine_path(output: str) -> str:
    return files.join(output, "bad_responses")


def _extract_study_hits(pages: DataFrame) -> DataFrame:
    return as_raw_rows(
        explode_study_hits(pages, drop_copies=False),
        after=["response_id", *ARRIVAL_ORDER],
    )


def _extract_study_pull_ids(pages: DataFrame) -> DataFrame:
    return explode_study_hits(pages, ["nct_id"], drop_copies=False).select(
        "nct_id", "pull_id"
    )


def _get_page_acceptance_changes(
    log_df: DataFrame, batch_id: int, areas: Sequence[str]
) -> DataFrame:
    """Return the responses that became accepted (`gained`) or were retracted in this batch."""
    current = responses.select_accepted_pages(log_df, areas)
    previous = responses.select_accepted_pages(
        log_df.filter(col("batch") < batch_id), areas
    )
    return (
        current.selectExpr("response_id", "1 AS change")
        .union(previous.selectExpr("response_id", "-1"))
        .groupBy("response_id")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .selectExpr("response_id", "change > 0 AS gained")
    )


def _find_fallback_hits(
    study_ids: DataFrame,
    response_log: BatchLog,
    study_index: BatchLog,
    areas: Sequence[str],
) -> DataFrame:
    """Return each study's hits on accepted pages, plus a tombstone in case none remain."""
    pulls = response_log.read_keys(
        materialize(study_index.read_keys(study_ids), "pulls")
    )
    hits = _extract_study_hits(
        responses.get_pages_for_responses(
            pulls, responses.select_accepted_pages(pulls, areas)
        )
    )
    return lookup_join(hits, study_ids, ["nct_id"], "left_semi").unionByName(
        study_ids, True
    )


def _deduplicate_hits(
    hits: DataFrame, areas: Sequence[str], *tiebreakers: str
) -> DataFrame:
    order_by = [isnull("response_id"), *hit_order(areas, AREA), *tiebreakers]
    return first_per_key(hits, ["nct_id"], order_by)


def _compute_upserts(
    existing: DataFrame, candidates: DataFrame, areas: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert. A null `response_id` is a tombstone for a study with no hits."""
    combined = existing.withColumn("is_new", lit(False))
    combined = combined.unionByName(candidates.withColumn("is_new", lit(True)))
    return _deduplicate_hits(combined, areas, "is_new").filter("is_new").drop("is_new")
