"""Alert each watchlist once when one of its trials is reported as stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trialmill.domain import STOPPED_STATUSES
from trialmill.functions.trials import is_stopped, stop_reason_category
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import first_per_key
from trialmill.plans.cleaning import clean_trials
from trialmill.plans.history import VERSION_ORDER
from trialmill.plans.watchlists import normalize_watchlist_ids
from trialmill.sources.scratch import materialize
from trialmill.sources.stored import KeyedTable
from trialmill.streaming.feed import StreamSource, checkpoint_path, result_path


def get_alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table written by `start_stop_alert_stream`, keyed by trial and watchlist."""
    return KeyedTable(spark, result_path(output), ["nct_id", "watchlist_id"])


def start_stop_alert_stream(
    feed: StreamSource, watchlists: DataFrame, snapshot: DataFrame, output: str
) -> StreamingQuery:
    """Write an alert for each watched trial's earliest stop report, even if it later resumed.

    Studies already stopped in the raw `snapshot` are excluded. A late-arriving earlier report
    updates the alert; later reports are ignored. The watchlists are read once, when the job
    starts.
    """
    stopped_ids = snapshot.filter(col("overall_status").isin(*STOPPED_STATUSES)).select(
        "nct_id"
    )
    watched = lookup_join(
        normalize_watchlist_ids(watchlists), stopped_ids, ["nct_id"], "left_anti"
    )
    watched = materialize(watched, "watched")
    versions = clean_trials(feed.updates().filter(~col("is_removed")), VERSION_ORDER)
    stop_reports = versions.filter(is_stopped()).select(
        "nct_id",
        "update_id",
        "changed_at",
        "overall_status",
        stop_reason_category().alias("stop_reason_category"),
    )
    table = get_alerts_table(feed.spark, output)
    table.create_if_absent(lookup_join(watched, stop_reports, ["nct_id"]).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        earliest_reports = first_per_key(batch_df, ["nct_id"], VERSION_ORDER)
        table.merge_earliest(
            lookup_join(watched, earliest_reports, ["nct_id"]), VERSION_ORDER
        )

    return feed.for_each_batch(stop_reports, process_batch, checkpoint_path(output))
