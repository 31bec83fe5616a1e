"""Change data capture from pulls that contain full study snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, md5, struct, to_json

from trialmill.domain import AREA, AREAS, MISSING_TOKENS
from trialmill.functions.parsing import null_if_in, parse_number
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import first_per_key
from trialmill.operators.sequences import collapse_runs
from trialmill.plans.studies import (
    PAGE_KEYS,
    as_raw_rows,
    hit_order,
    explode_study_hits,
)
from trialmill.schemas import RAW_TRIALS
from trialmill.sources.scratch import materialize

_NON_KEY_COLUMNS = [name for name in RAW_TRIALS if name != "nct_id"]


def get_study_snapshots(
    decoded: DataFrame, accepted: DataFrame, areas: Sequence[str] = AREAS
) -> DataFrame:
    """Return the first hit per study and pull as a raw row with `pull_id` and `pulled_at`.

    Hits without a study ID are dropped.
    """
    pages = decoded.selectExpr(
        "response_id", *PAGE_KEYS, "requested_at AS pulled_at", "studies"
    )
    pages = lookup_join(
        pages, accepted.select("response_id"), ["response_id"], "left_semi"
    )
    hits = explode_study_hits(pages, drop_copies=False).filter(
        ~col("nct_id").isin(*MISSING_TOKENS)
    )
    first_hits = first_per_key(hits, ["nct_id", "pull_id"], hit_order(areas))
    return as_raw_rows(first_hits, before=["pull_id", "pulled_at"])


def build_change_feed(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """Return a study update for each snapshot that is `new` or `changed` from its prior version.

    A study's baseline is its row in `raw`, if any. The comparison ignores the area and normalizes
    missing values and number formats. Absence from a pull is not a change. The registry has no
    change timestamp, so `changed_at` is the pull time plus one microsecond per earlier change,
    which keeps simultaneous pulls in order.
    """
    baseline = raw.select(*RAW_TRIALS).join(
        snapshots.select("nct_id").distinct(), "nct_id", "left_semi"
    )
    versions = snapshots.unionByName(baseline, allowMissingColumns=True).withColumn(
        "content", _content_hash()
    )
    versions = materialize(versions, "versions")
    runs = collapse_runs(versions, ["nct_id"], ["pulled_at", "pull_id"], "content")
    return runs.filter(col("first.pull_id").isNotNull()).selectExpr(
        "xxhash64(nct_id, first.pull_id) AS update_id",
        "timestampadd(MICROSECOND, run_no - 1, first.pulled_at) AS changed_at",
        "false AS is_removed",
        "first.pull_id",
        "first.pulled_at",
        "if(run_no = 1, 'new', 'changed') AS change_type",
        "nct_id",
        *[f"first.{name}" for name in _NON_KEY_COLUMNS],
    )


def _content_hash() -> Column:
    """Hash the normalized columns used for change detection."""
    tracked_cols = {
        name: null_if_in(col(name), MISSING_TOKENS)
        for name in _NON_KEY_COLUMNS
        if name != AREA
    }
    # Adding zero normalizes -0.0 to 0.0, so both hash the same.
    tracked_cols["enrollment_count"] = (
        parse_number(tracked_cols["enrollment_count"]) + 0.0
    )
    return md5(
        to_json(struct(*[expr.alias(name) for name, expr in tracked_cols.items()]))
    )
