"""Analyses by medical condition and condition family, a finer grain than therapeutic area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from trialmill.domain import AREA
from trialmill.functions.trials import (
    condition_names,
    summed_counts,
    termination_rate,
    trial_counts,
)
from trialmill.operators.components import assign_node_ids, assign_group_names
from trialmill.operators.itemsets import find_frequent_pairs, compute_item_support
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import (
    drop_nulls_without_pushdown,
    filter_without_pushdown,
)
from trialmill.sources.scratch import materialize

CONDITION_COLUMN = "condition_name"


def explode_conditions(trials: DataFrame) -> DataFrame:
    """Return one row per trial and distinct condition, adding `condition_name`."""
    return trials.withColumn(CONDITION_COLUMN, explode(condition_names()))


def termination_by_condition(trials: DataFrame) -> DataFrame:
    """Compute the termination rate and number of therapeutic areas per condition."""
    return (
        explode_conditions(trials)
        .groupBy(CONDITION_COLUMN, AREA)
        .agg(*trial_counts())
        .groupBy(CONDITION_COLUMN)
        .agg(*summed_counts(), count("*").cast("int").alias("n_areas"))
        .select(
            CONDITION_COLUMN,
            "total_trials",
            "terminated_trials",
            termination_rate(),
            "n_areas",
        )
    )


def condition_pairs(trials: DataFrame, min_trials: int = 3) -> DataFrame:
    """Return co-occurring condition pairs with their support, lift and stopped trial count."""
    baskets = _build_condition_baskets(trials)
    total_support = baskets.agg(F.sum("support")).scalar()
    pairs = find_frequent_pairs(baskets.drop("node"), min_trials).withColumnRenamed(
        "support", "n_both"
    )
    support = compute_item_support(baskets)
    pairs = lookup_join(
        lookup_join(pairs, support.toDF("a", "n_a"), ["a"]),
        support.toDF("b", "n_b"),
        ["b"],
    )
    return pairs.select(
        col("a").alias("condition_a"),
        col("b").alias("condition_b"),
        "n_a",
        "n_b",
        "n_both",
        col("stops").alias("terminated_both"),
        (col("n_both") / col("n_a") * total_support / col("n_b")).alias("lift"),
    )


def condition_families(
    trials: DataFrame, min_trials: int = 3, min_jaccard: float = 0.05
) -> DataFrame:
    """Group conditions into families (connected components), with total and stopped trial counts.

    Two conditions share an edge if they co-occur in at least `min_trials` trials and their trial
    sets have a Jaccard similarity of at least `min_jaccard`. A trial counts once per family.
    """
    baskets = _build_condition_baskets(trials)
    nodes = assign_node_ids(compute_item_support(baskets))
    pairs = find_frequent_pairs(baskets.select("items", "support"), min_trials)
    pairs = lookup_join(pairs, nodes.toDF("a", "n_a", "node"), ["a"])
    pairs = lookup_join(pairs, nodes.toDF("b", "n_b", "other"), ["b"])
    pair_support = col("support")
    edges = pairs.filter(
        pair_support / (col("n_a") + col("n_b") - pair_support) >= min_jaccard
    )
    families = assign_group_names(nodes, edges, "item", "support").selectExpr(
        f"item AS {CONDITION_COLUMN}",
        "group_name AS family_name",
        "group_size AS family_size",
    )
    families = materialize(families, "families")

    basket_items = baskets.select(
        "node", "support", "stops", explode("items").alias(CONDITION_COLUMN)
    )
    totals = (
        lookup_join(basket_items, families, [CONDITION_COLUMN])
        .select("family_name", "node", "support", "stops")
        .distinct()
        .groupBy("family_name")
        .agg(
            F.sum("support").alias("family_trials"),
            F.sum("stops").alias("family_terminated"),
        )
    )
    return lookup_join(families, totals, ["family_name"])


def competition_at_start(trials: DataFrame) -> DataFrame:
    """Per trial and condition, count the condition's other trials active on the start date.

    Uses a running sum over daily start and end events to avoid a self-join on condition.
    """
    trial_conditions = explode_conditions(
        drop_nulls_without_pushdown(trials, "duration_months")
    )
    date_col = "start_date_parsed"
    events = array(
        struct(date_col, lit(1).alias("change")),
        struct(
            date_add("completion_date_parsed", 1).alias(date_col),
            lit(-1).alias("change"),
        ),
    )
    event_keys = [CONDITION_COLUMN, "phase_clean", date_col]

    def count_competitors(*keys: str) -> Column:
        return F.sum("change").over(Window.partitionBy(*keys).orderBy(date_col)) - 1

    competitor_counts = (
        trial_conditions.select(CONDITION_COLUMN, "phase_clean", inline(events))
        .groupBy(*event_keys)
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("has_start"))
        .withColumn("n_competitors", count_competitors(CONDITION_COLUMN))
        .withColumn("n_same_phase", count_competitors(CONDITION_COLUMN, "phase_clean"))
        .filter("has_start")
    )
    return lookup_join(trial_conditions, competitor_counts, event_keys).select(
        "nct_id", CONDITION_COLUMN, "terminated_flag", "n_competitors", "n_same_phase"
    )


def _build_condition_baskets(trials: DataFrame) -> DataFrame:
    """Count trials (`support`) and stopped trials (`stops`) per distinct condition set (`items`)."""
    baskets = trials.groupBy(sort_array(condition_names()).alias("items")).agg(
        count("*").alias("support"), F.sum("terminated_flag").alias("stops")
    )
    return assign_node_ids(filter_without_pushdown(baskets, array_size("items") > 0))
