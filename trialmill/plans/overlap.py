"""Reports on what ingestion loses by keeping only each study's first hit and first phase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
)

from trialmill import domain
from trialmill.domain import AREA, AREAS
from trialmill.functions.arrays import join_or_default
from trialmill.functions.labels import flag_in, recode
from trialmill.functions.rates import percent
from trialmill.functions.trials import summed_counts, termination_rate, trial_counts
from trialmill.operators.itemsets import explode_item_pairs
from trialmill.operators.joins import lookup_join
from trialmill.plans.cleaning import is_interventional
from trialmill.plans.studies import (
    ARRIVAL_ORDER,
    PAGE_KEYS,
    as_raw_rows,
    deduplicate_hits,
    hit_order,
    filter_by_areas,
    explode_study_hits,
)
from trialmill.schemas import RAW_TRIALS
from trialmill.sources.scratch import materialize


def duplicate_conflicts(pages: DataFrame, areas: Sequence[str] = AREAS) -> DataFrame:
    """Report columns where a study's hits conflict, the kept value, and how many hits differ."""
    value_cols = [name for name in RAW_TRIALS if name not in ("nct_id", AREA)]
    hits = as_raw_rows(
        explode_study_hits(filter_by_areas(pages, areas)), before=ARRIVAL_ORDER
    )
    variants = materialize(
        hits.filter(col("nct_id").isNotNull())
        .groupBy("nct_id", *value_cols)
        .agg(
            count("*").alias("n_hits"),
            F.min(struct(*hit_order(areas, AREA))).alias("first"),
        ),
        "variants",
    )
    conflicting_ids = variants.groupBy("nct_id").count().filter(col("count") > 1)
    value_counts = (
        lookup_join(variants, conflicting_ids, ["nct_id"], "left_semi")
        .unpivot(["nct_id", "n_hits", "first"], value_cols, "column_name", "value")
        .groupBy("nct_id", "column_name", "value")
        .agg(F.sum("n_hits").alias("n_hits"), F.min("first").alias("first"))
    )
    return (
        value_counts.groupBy("nct_id", "column_name")
        .agg(
            count("*").alias("n_values"),
            min_by("value", "first").alias("kept_value"),
            (F.sum("n_hits") - min_by("n_hits", "first")).alias("n_overruled"),
        )
        .filter(col("n_values") > 1)
    )


def area_overlap(pages: DataFrame) -> DataFrame:
    """For each pair of search terms, count the studies matched by each term and by both.

    Studies are pre-aggregated by their set of matching terms, so pairs are generated per set
    rather than per study.
    """
    memberships = materialize(
        explode_study_hits(
            pages.select("area", "studies"), ["nct_id"], drop_copies=False
        )
        .filter(col("nct_id").isNotNull())
        .groupBy("nct_id")
        .agg(sort_array(collect_set("area")).alias("areas"))
        .groupBy("areas")
        .count(),
        "memberships",
    )
    intersection_sizes = (
        explode_item_pairs(memberships, "areas", "area_a", "area_b")
        .groupBy("area_a", "area_b")
        .agg(F.sum("count").alias("n_both"))
    )
    area_sizes = (
        memberships.select(explode("areas").alias("area"), "count")
        .groupBy("area")
        .agg(F.sum("count").alias("n"))
        .agg(sort_array(collect_list(struct("area", "n"))).alias("areas"))
    )
    union_size = col("n_a") + col("n_b") - col("n_both")
    return (
        explode_item_pairs(area_sizes, "areas", "a", "b")
        .selectExpr("a.area AS area_a", "b.area AS area_b", "a.n AS n_a", "b.n AS n_b")
        .join(intersection_sizes, ["area_a", "area_b"], "left")
        .fillna({"n_both": 0})
        .withColumn("jaccard", col("n_both") / union_size)
    )


def termination_by_any_area(
    pages: DataFrame, areas: Sequence[str] = AREAS
) -> DataFrame:
    """Compare each area's termination rate for its first-hit trials and for all its matches."""
    area_flags = {
        f"found_{i}": bool_or(col("area") == area) for i, area in enumerate(areas)
    }
    hits = _get_hit_outcomes(pages, areas).filter(col("nct_id").isNotNull())
    trials = deduplicate_hits(hits, areas, **area_flags).filter("is_trial")

    def build_metrics(prefix: str, in_area: Column) -> tuple[Column, Column]:
        total = count_if(in_area)
        rate = percent(count_if(in_area & (col("terminated_flag") == 1)), total)
        return total.alias(f"{prefix}_trials"), rate.alias(f"{prefix}_rate_pct")

    rows = [
        struct(
            lit(area).alias("area"),
            *build_metrics("first", col("area") == area),
            *build_metrics("any", col(flag_col)),
        )
        for area, flag_col in zip(areas, area_flags)
    ]
    return trials.agg(array(*rows).alias("rows")).select(inline("rows"))


def termination_by_phase_combination(
    pages: DataFrame, areas: Sequence[str] = AREAS
) -> DataFrame:
    """Compute termination rates by each trial's full set of phases, such as `Phase 1/Phase 2`."""
    trials = deduplicate_hits(
        _get_hit_outcomes(pages, areas, "phase_list"), areas
    ).filter("is_trial")
    labels = transform(
        "phase_list", lambda code: recode(code, domain.PHASE_LABELS, domain.NO_PHASE)
    )
    phases = sort_array(array_except(labels, lit([domain.NO_PHASE])))
    return (
        trials.groupBy("phase_list")
        .agg(*trial_counts())
        .groupBy(
            join_or_default(phases, "/", domain.NO_PHASE).alias("phase_combination")
        )
        .agg(*summed_counts())
        .select("*", termination_rate())
    )


def _get_hit_outcomes(
    pages: DataFrame, areas: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Project hits to their keys, `extra_cols`, `is_trial` and `terminated_flag`."""
    fields = ["nct_id", "study_type", "overall_status", *extra_cols]
    return explode_study_hits(
        filter_by_areas(pages, areas), fields, drop_copies=False
    ).select(
        *PAGE_KEYS,
        "pos",
        "nct_id",
        *extra_cols,
        is_interventional().alias("is_trial"),
        flag_in(col("overall_status"), domain.STOPPED_STATUSES).alias(
            "terminated_flag"
        ),
    )
