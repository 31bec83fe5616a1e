"""Track the eventual outcome of suspensions, which the rate metrics count as stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    make_dt_interval,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trialmill import domain
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import first_per_key
from trialmill.operators.sequences import collapse_runs
from trialmill.plans.history import VERSION_ORDER
from trialmill.sources import files
from trialmill.sources.scratch import materialize
from trialmill.sources.stored import KeyedTable
from trialmill.streaming.feed import (
    BatchLog,
    StreamSource,
    checkpoint_path,
    result_path,
)

_SCHEMA = (
    "update_id BIGINT, nct_id STRING, suspended_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,"
    " outcome STRING"
)


def follow_suspensions(
    feed: StreamSource, output: str, overdue_hours: int = 720
) -> StreamingQuery:
    """Maintain one row per run of consecutive suspended versions, with its outcome.

    The next version determines the outcome. A run without one is `pending`, or `overdue` once the
    feed's event time is more than `overdue_hours` past its start. A late version can split, extend
    or end a run, so the job logs a few columns of every version and recomputes the runs of each
    study affected by a batch from that history.
    """
    versions = feed.updates().select(
        "nct_id", *VERSION_ORDER, _classify_suspension_status().alias("meaning")
    )
    versions = versions.withColumn("day", to_date("changed_at"))
    log = BatchLog(
        feed.spark, files.join(output, "versions"), versions.schema, "nct_id"
    )
    table = _get_result_table(feed.spark, output)
    table.create_if_absent(StructType.fromDDL(_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = log.write(batch_df, batch_id)
        prev_event_time = table.notes.get("clock")
        max_changed_at = greatest(
            F.max("changed_at"), _timestamp_literal(prev_event_time)
        )
        event_time = incoming.agg(max_changed_at.cast("string")).first()[0]
        timeout = make_dt_interval(hours=lit(overdue_hours))
        prev_cutoff = _timestamp_literal(prev_event_time) - timeout
        cutoff = _timestamp_literal(event_time) - timeout
        # The log is roughly date-ordered, so statistics prune the scan for newly overdue rows.
        in_cutoff_range = col("day").between(
            prev_cutoff.cast("date"), cutoff.cast("date")
        )
        overdue_candidates = log.read().filter(_is_suspended() & in_cutoff_range)
        affected_ids = materialize(
            incoming.unionByName(overdue_candidates).select("nct_id").distinct(),
            "touched",
        )
        history = materialize(log.read_keys(affected_ids).drop("batch"), "versions")
        table.put(
            _compute_upserts(table.read_keys(affected_ids), history, cutoff),
            clock=event_time,
        )

    return feed.for_each_batch(versions, process_batch, checkpoint_path(output))


def suspensions(spark: SparkSession, output: str) -> DataFrame:
    """Read the suspensions written by `follow_suspensions` as of its latest micro-batch."""
    return _get_result_table(spark, output).read().filter(col("outcome").isNotNull())


def _get_result_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, result_path(output), ["nct_id", "update_id"])


def _timestamp_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")


def _classify_suspension_status() -> Column:
    """Map a version's status to the outcome it implies for a preceding suspension."""
    status = col("overall_status")
    return (
        when(col("is_removed"), "removed")
        .when(status == domain.SUSPENDED, "suspended")
        .when(status.isin(*domain.FINAL_STOP_STATUSES), "stopped")
        .when(status == domain.COMPLETED, "completed")
        .when(status.isin(*domain.RUNNING_STATUSES), "resumed")
        .otherwise("other")
    )


def _is_suspended() -> Column:
    return col("meaning") == "suspended"


def _compute_upserts(
    existing: DataFrame, history: DataFrame, cutoff: Column
) -> DataFrame:
    """Return the rows to upsert, with null-outcome tombstones for versions that start no run."""
    suspended_ids = history.filter(_is_suspended()).select("nct_id").distinct()
    history = lookup_join(history, suspended_ids, ["nct_id"], "left_semi")
    open_outcome = when(col("suspended_at") < cutoff, "overdue").otherwise("pending")
    current = (
        collapse_runs(history, ["nct_id"], VERSION_ORDER, "meaning")
        .filter(col("first.meaning") == "suspended")
        .selectExpr(
            "first.update_id",
            "nct_id",
            "first.changed_at AS suspended_at",
            "next.changed_at AS ended_at",
            "next.meaning AS outcome",
        )
        .withColumns(
            {"outcome": coalesce("outcome", open_outcome), "precedence": lit(1)}
        )
    )
    tombstones = existing.withColumns({"outcome": lit(None), "precedence": lit(2)})
    combined = current.unionByName(tombstones)
    return first_per_key(combined, ["update_id"], ["precedence"]).drop("precedence")
