"""Sponsor metrics and entity resolution. All plans pre-aggregate to handle skew by sponsor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    dense_rank,
    inline,
    length,
    lit,
    min_by,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from trialmill.domain import AREA
from trialmill.functions.text import wording
from trialmill.functions.trials import (
    is_closed,
    is_stopped,
    stop_reason_category,
    summed_counts,
    termination_rate,
    trial_counts,
)
from trialmill.operators.components import assign_node_ids, assign_group_names
from trialmill.operators.edits import find_char_edit_edges
from trialmill.operators.joins import lookup_join
from trialmill.operators.quantiles import exact_quantiles
from trialmill.operators.rows import drop_nulls_without_pushdown, top_per_key
from trialmill.plans.analysis import termination_rates

SPONSOR_COLUMN = "lead_sponsor"

# Shorter names that differ by one character may belong to different organisations.
MIN_TYPO_LENGTH = 12


def scorecard(trials: DataFrame) -> DataFrame:
    """Summarize trials by exact sponsor name.

    Includes counts, termination rate, median duration, and the most common class and stop reason.
    """
    sponsored = _drop_null_sponsors(trials)
    reason = when(is_stopped(), stop_reason_category()).alias("reason")

    def count_trials_by(column: str) -> Column:
        return F.sum("total_trials").over(Window.partitionBy(SPONSOR_COLUMN, column))

    def get_mode(column: str, count_col: str) -> Column:
        return min_by(
            column, when(col(column).isNotNull(), struct(-col(count_col), column))
        )

    profiles = (
        sponsored.groupBy(SPONSOR_COLUMN, AREA, "lead_sponsor_class", reason)
        .agg(*trial_counts())
        .withColumn(
            "area_no",
            dense_rank().over(Window.partitionBy(SPONSOR_COLUMN).orderBy(AREA)),
        )
        .withColumn("n_class", count_trials_by("lead_sponsor_class"))
        .withColumn("n_reason", count_trials_by("reason"))
        .groupBy(SPONSOR_COLUMN)
        .agg(
            get_mode("lead_sponsor_class", "n_class").alias("usual_class"),
            *summed_counts(),
            F.max("area_no").alias("n_areas"),
            get_mode("reason", "n_reason").alias("top_stop_reason"),
        )
    )
    with_duration = drop_nulls_without_pushdown(sponsored, "duration_months")
    medians = exact_quantiles(
        with_duration,
        [SPONSOR_COLUMN],
        "duration_months",
        {"median_duration_months": 0.5},
    )
    return profiles.join(medians, SPONSOR_COLUMN, "left").select(
        SPONSOR_COLUMN,
        "usual_class",
        "total_trials",
        "terminated_trials",
        termination_rate(),
        "n_areas",
        "median_duration_months",
        "top_stop_reason",
    )


def top_by_area(trials: DataFrame, limit: int = 10) -> DataFrame:
    """Return each area's top sponsors by stopped trials, with their share of the area's stops."""
    stops = col("terminated_trials")
    rates = termination_rates(_drop_null_sponsors(trials), AREA, SPONSOR_COLUMN).filter(
        stops > 0
    )
    top_sponsors = top_per_key(
        rates,
        [AREA],
        [stops.desc(), "total_trials", SPONSOR_COLUMN],
        limit,
        "sponsor_rank",
    )
    area_stops = trials.groupBy(AREA).agg(F.sum("terminated_flag").alias("area_stops"))
    share = (stops / col("area_stops")).alias("share_of_area_stops")
    return lookup_join(top_sponsors, area_stops, [AREA]).select(
        AREA, "sponsor_rank", *rates.columns[1:], share
    )


def track_record(trials: DataFrame) -> DataFrame:
    """Compute the sponsor's closed and stopped counts as of the day before each trial started.

    Uses running totals per sponsor and day to avoid a self-join on each sponsor's trials.
    """
    started = drop_nulls_without_pushdown(
        _drop_null_sponsors(trials), "start_date_parsed"
    )
    closed_flag = (is_closed() & col("duration_months").isNotNull()).cast("int")
    effective_date = when(closed_flag == 1, date_add("completion_date_parsed", 1))

    def build_event(day: Column, closed: Column) -> Column:
        stopped = closed * col("terminated_flag")
        return struct(
            day.alias("day"), closed.alias("closed"), stopped.alias("stopped")
        )

    start = col("start_date_parsed")
    events = array(
        build_event(start, lit(0)),
        build_event(coalesce(effective_date, start), closed_flag),
    )
    running_window = Window.partitionBy(SPONSOR_COLUMN).orderBy("day")
    running_totals = (
        started.select(SPONSOR_COLUMN, inline(events))
        .groupBy(SPONSOR_COLUMN, "day")
        .agg(F.sum("closed").alias("closed"), F.sum("stopped").alias("stopped"))
        .select(
            SPONSOR_COLUMN,
            col("day").alias("start_date_parsed"),
            F.sum("closed").over(running_window).alias("prior_closed"),
            F.sum("stopped").over(running_window).alias("prior_stopped"),
        )
    )
    trial_starts = started.select("nct_id", SPONSOR_COLUMN, start, "terminated_flag")
    rate = try_divide("prior_stopped", "prior_closed")
    return lookup_join(
        trial_starts, running_totals, [SPONSOR_COLUMN, "start_date_parsed"]
    ).withColumn("prior_stop_rate", rate)


def resolve_names(
    trials: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each sponsor name to a canonical name, its organisation's most frequent variant.

    Names match if they are equal ignoring case, punctuation, whitespace and a leading "the".
    Normalized names of at least `min_typo_length` characters also match if they differ by one
    character. Matching is transitive.
    """
    variants = _group_name_variants(trials, min_typo_length).drop("terminated_trials")
    return variants.withColumnsRenamed(
        {"total_trials": "n_trials", "group_weight": "organisation_trials"}
    )


def termination_by_organisation(
    trials: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Compute the termination rate per canonical sponsor, as matched by `resolve_names`."""
    organisations = _group_name_variants(trials, min_typo_length).groupBy(
        "canonical_sponsor", "n_spellings"
    )
    return organisations.agg(*summed_counts()).select("*", termination_rate())


def _group_name_variants(trials: DataFrame, min_typo_length: int) -> DataFrame:
    """Return each sponsor name with its trial counts and canonical sponsor."""
    normalized_name = regexp_replace(
        wording(col(SPONSOR_COLUMN)), r"\Athe(?![^ ])| ", ""
    )
    counts = _drop_null_sponsors(trials).groupBy(SPONSOR_COLUMN).agg(*trial_counts())
    nodes = assign_node_ids(counts.withColumn("plain", normalized_name))

    non_empty_names = nodes.filter(col("plain") != "").select("plain", "node")
    distinct_names = non_empty_names.groupBy("plain").agg(F.min("node").alias("node"))
    exact_edges = lookup_join(
        non_empty_names, distinct_names.withColumnRenamed("node", "other"), ["plain"]
    )
    exact_edges = exact_edges.filter(col("node") != col("other")).select(
        "node", "other"
    )
    fuzzy_edges = find_char_edit_edges(
        distinct_names.filter(length("plain") >= min_typo_length), "plain"
    )

    edges = exact_edges.unionByName(fuzzy_edges)
    return assign_group_names(
        nodes.drop("plain"), edges, SPONSOR_COLUMN, "total_trials"
    ).withColumnsRenamed(
        {"group_name": "canonical_sponsor", "group_size": "n_spellings"}
    )


def _drop_null_sponsors(trials: DataFrame) -> DataFrame:
    return trials.filter(col(SPONSOR_COLUMN).isNotNull())
