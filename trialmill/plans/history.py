"""Study history built from the raw snapshot and the change feed of later versions.

Versions are ordered by `changed_at`, then `update_id`, regardless of ingestion time. Snapshot rows
have neither, so they sort first. Feed rows with the same `update_id` are duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from trialmill.domain import AREA, MISSING_TOKENS
from trialmill.functions.labels import first_match
from trialmill.functions.parsing import null_if_in
from trialmill.functions.trials import summed_counts, termination_rate, trial_counts
from trialmill.operators.rows import last_per_key
from trialmill.operators.sequences import collapse_runs
from trialmill.plans.cleaning import is_interventional, standardize
from trialmill.schemas import TRIALS
from trialmill.sources.scratch import materialize

VERSION_ORDER = ["changed_at", "update_id"]

# Sentinel states for studies removed from the registry and studies with no status.
REMOVED = "REMOVED"
MISSING = "MISSING"


def clean_versions(
    updates: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Standardize every update. `is_trial` is false for removed or non-interventional studies."""
    is_trial = (~col("is_removed") & is_interventional()).alias("is_trial")
    return standardize(
        updates, [*passthrough_cols, "update_id", "changed_at", is_trial]
    )


def change_report(trials: DataFrame, updates: DataFrame) -> DataFrame:
    """Report trials added, dropped or modified by merging the updates, and their changed columns.

    Changes that are normalized away by cleaning or reverted by a later version are excluded.
    """
    value_cols = [name for name in TRIALS if name != "nct_id"]
    latest = last_per_key(clean_versions(updates), ["nct_id"], VERSION_ORDER)
    # An outer join can't broadcast its preserved side; this semi-join can, avoiding a big shuffle.
    updated_trials = trials.join(_updated_ids(updates), "nct_id", "left_semi")
    row = struct(*value_cols)
    joined = latest.select("nct_id", when(col("is_trial"), row).alias("after")).join(
        updated_trials.select("nct_id", row.alias("before")), "nct_id", "left"
    )
    before, after = col("before"), col("after")
    diffs = [
        expr(f"if(before.{name} <=> after.{name}, NULL, '{name}')")
        for name in value_cols
    ]
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .otherwise("modified")
    )
    flag_change = zeroifnull(after["terminated_flag"]) - zeroifnull(
        before["terminated_flag"]
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "nct_id",
        change_type.alias("change_type"),
        when(change_type == "modified", concat_ws(",", *diffs)).alias(
            "changed_columns"
        ),
        before["overall_status"].alias("status_before"),
        after["overall_status"].alias("status_after"),
        flag_change.alias("flag_change"),
    )


def status_runs(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `status_history` rows with each period's `next_state`."""
    status = coalesce(null_if_in(col("overall_status"), MISSING_TOKENS), lit(MISSING))
    state = when(col("is_removed"), REMOVED).otherwise(status)
    snapshot = raw.select("nct_id", status.alias("state"))
    updated_ids = _updated_ids(updates)
    versions = updates.select(
        "nct_id", *VERSION_ORDER, state.alias("state")
    ).unionByName(
        snapshot.join(updated_ids, "nct_id", "left_semi"), allowMissingColumns=True
    )
    versions = materialize(versions, "versions")
    periods = collapse_runs(versions, ["nct_id"], VERSION_ORDER, "state").selectExpr(
        "nct_id",
        "CAST(run_no AS INT) AS period_no",
        "first.state",
        "first.changed_at AS valid_from",
        "next.changed_at AS valid_to",
        "n_rows AS n_versions",
        "next.state AS next_state",
    )
    # Most studies have no update, and their single period needs no sorting.
    unchanged = snapshot.join(updated_ids, "nct_id", "left_anti")
    unchanged = unchanged.selectExpr("*", "1 AS period_no", "1L AS n_versions")
    return periods.unionByName(unchanged, allowMissingColumns=True)


def status_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each study's states and their validity periods (SCD Type 2), for all study types."""
    return status_runs(raw, updates).drop("next_state")


def status_transitions(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Count transitions between states, with the average days spent in the previous state."""
    days = (col("valid_to") - col("valid_from")).cast("decimal(20, 6)").cast(
        "double"
    ) / 86_400
    share = col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_state"))
    return (
        status_runs(raw, updates)
        .filter(col("next_state").isNotNull())
        .groupBy(col("state").alias("from_state"), col("next_state").alias("to_state"))
        .agg(
            count("*").alias("n_moves"),
            count_distinct("nct_id").alias("n_studies"),
            avg(days).alias("avg_days_before_move"),
        )
        .withColumn("share", share)
        .select(
            "from_state",
            "to_state",
            "n_moves",
            "n_studies",
            "share",
            "avg_days_before_move",
        )
    )


def termination_by_area_as_of(
    trials: DataFrame, updates: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute point-in-time termination rates by area as of the start of each date.

    Each version is aggregated once for the range of dates on which it was current, so the cost
    doesn't grow with the number of dates.
    """
    dates = sorted(set(dates))
    day = col("changed_at").cast("date")
    first_date_idx = first_match(
        ((day < as_of, i) for i, as_of in enumerate(dates)), len(dates)
    )
    trial_cols = ["nct_id", AREA, "terminated_flag"]
    versions = (
        clean_versions(updates)
        .select(*trial_cols, *VERSION_ORDER, "is_trial", first_date_idx.alias("since"))
        .filter(col("since") < len(dates))
    )
    spans = last_per_key(versions, ["nct_id", "since"], VERSION_ORDER).drop(
        *VERSION_ORDER
    )
    spans = spans.unionByName(
        trials.selectExpr(*trial_cols, "true AS is_trial", "-1 AS since")
    )
    until = lead("since", default=len(dates)).over(
        Window.partitionBy("nct_id").orderBy("since")
    )
    since = greatest("since", lit(0))
    effective_dates = F.slice(lit(dates), since + 1, col("until") - since)
    return (
        spans.withColumn("until", until)
        .filter("is_trial")
        .groupBy(AREA, "since", "until")
        .agg(*trial_counts())
        .withColumn("as_of_date", explode(effective_dates))
        .groupBy("as_of_date", AREA)
        .agg(*summed_counts())
        .select("*", termination_rate())
    )


def _updated_ids(updates: DataFrame) -> DataFrame:
    return updates.select("nct_id").distinct()
