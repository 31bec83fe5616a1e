"""Streaming feed metrics. Each job overwrites its small result table after every micro-batch."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    make_dt_interval,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from trialmill.domain import AREA
from trialmill.plans.cleaning import audit_predicates, clean_trials, normalize_and_parse
from trialmill.plans.reasons import CATEGORY_COLUMN, classified_stops
from trialmill.plans.responses import summarize_responses
from trialmill.streaming.feed import StreamSource, deduplicate_stream


def weekly_stop_reasons(feed: StreamSource, output: str) -> StreamingQuery:
    """Count stop reports and distinct trials by week of change, area and reason.

    Streaming doesn't support distinct aggregations, so each report is unpivoted into a report id
    row and a trial id row, which are deduplicated and then counted.
    """
    group_cols = ["week_start", AREA, CATEGORY_COLUMN]
    versions = clean_trials(
        feed.updates().filter(~col("is_removed")), ["update_id", "changed_at"]
    )
    unpivoted = classified_stops(versions).selectExpr(
        "trunc(CAST(changed_at AS DATE), 'week') AS week_start",
        AREA,
        CATEGORY_COLUMN,
        "stack(2, update_id, NULL, NULL, nct_id) AS (report, trial)",
    )
    counts = deduplicate_stream(unpivoted, unpivoted.columns).groupBy(*group_cols)
    counts = counts.agg(
        count("report").alias("n_reports"), count("trial").alias("n_trials")
    )
    return feed.publish(counts, output)


def daily_feed_quality(
    feed: StreamSource, output: str, late_after_hours: int = 24
) -> StreamingQuery:
    """Count duplicates, late updates, removals and cleaning audit matches by arrival date."""
    is_removed = col("is_removed")
    delay = col("pulled_at") - col("changed_at")
    checks = {
        "n_late": delay > make_dt_interval(hours=lit(late_after_hours)),
        "n_removed": is_removed,
        **{
            name: ~is_removed & predicate
            for name, predicate in audit_predicates().items()
        },
    }
    deliveries = normalize_and_parse(feed.updates()).select(
        col("pulled_at").cast("date").alias("pull_date"),
        "update_id",
        *[predicate.alias(name) for name, predicate in checks.items()],
    )
    # Union one row per distinct update, with its check results, and one null-id row per delivery.
    combined = deduplicate_stream(deliveries, ["update_id"]).unionByName(
        deliveries.select("pull_date"), allowMissingColumns=True
    )
    n_delivered = count_if(isnull("update_id"))
    counts = combined.groupBy("pull_date").agg(
        n_delivered.alias("n_delivered"),
        (n_delivered - count("update_id")).alias("n_repeats"),
        *[count_if(name).alias(name) for name in checks],
    )
    return feed.publish(counts, output)


def request_health(
    feed: StreamSource, output: str, length: str = "24 hours", slide: str = "6 hours"
) -> StreamingQuery:
    """Count the collector's responses, failures and fetched studies by sliding window and area."""

    def count_verdict(verdict: str) -> Column:
        return count_if(col("verdict") == verdict)

    responses = summarize_responses(feed.responses()).select(
        "response_id", "requested_at", "area", "verdict", "n_studies"
    )
    counts = (
        deduplicate_stream(responses, ["response_id"])
        .groupBy(
            window("requested_at", length, slide)["start"].alias("window_start"), "area"
        )
        .agg(
            count("*").alias("n_responses"),
            count_verdict("network_error").alias("n_network_errors"),
            count_verdict("http_error").alias("n_http_errors"),
            count_verdict("corrupt_body").alias("n_corrupt"),
            F.sum(zeroifnull("n_studies")).alias("n_studies"),
        )
    )
    return feed.publish(counts, output)
