"""Estimate final study outcomes from observed state transitions with an absorbing Markov chain."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from trialmill.domain import COMPLETED, FINAL_STOP_STATUSES
from trialmill.functions.labels import flag_in
from trialmill.operators.joins import lookup_join
from trialmill.plans.history import REMOVED, status_runs
from trialmill.sources.scratch import materialize, materialize_steps

ABSORBING_STATES = (*FINAL_STOP_STATUSES, COMPLETED, REMOVED)


def stop_probabilities(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each state's current study count and probability of ending terminated or withdrawn.

    Uses an absorbing Markov chain. Statuses are free text, so the number of states is unbounded.
    """
    period_counts = status_runs(raw, updates).groupBy("state", "next_state").count()
    period_counts = materialize(period_counts, "periods")
    is_current = isnull("next_state")
    n_current = F.sum(when(is_current, col("count")).otherwise(0))
    transitions = period_counts.filter(
        ~is_current & ~col("state").isin(*ABSORBING_STATES)
    )

    def compute_stop_probs() -> DataFrame:
        absorption_probs = compute_absorption_probabilities(
            transitions.withColumnRenamed("count", "share")
        )
        stops = absorption_probs.filter(col("next_state").isin(*FINAL_STOP_STATUSES))
        return stops.groupBy("state").agg(
            least(F.sum("share"), lit(1.0)).alias("chance")
        )

    default_prob = flag_in(col("state"), FINAL_STOP_STATUSES).cast("double")
    return (
        period_counts.groupBy("state")
        .agg(n_current.alias("n_current"))
        .join(
            materialize_steps(raw.sparkSession, "chances", compute_stop_probs),
            "state",
            "left",
        )
        .select(
            "state",
            "n_current",
            coalesce("chance", default_prob).alias("stop_probability"),
        )
        .withColumn("expected_stops", col("n_current") * col("stop_probability"))
    )


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Reduce (`state`, `next_state`, `share`) transitions until all lead to an absorbing state.

    Implements Gaussian elimination with joins. Each iteration selects an independent set of states
    and redirects their incoming transitions to their successors. The result is exact even for
    cycles with a low exit probability, and rare status variants adjacent to a few common states
    are all eliminated in one iteration.
    """
    for seed in count():
        transitions = materialize(_remove_self_loops(transitions), "moves")
        transient_edges = transitions.filter(~col("next_state").isin(*ABSORBING_STATES))
        if transient_edges.isEmpty():
            return transitions
        # A state with no outgoing transitions never leads to a stop, so treat it as completed.
        successors = (
            _select_independent_states(transient_edges, seed)
            .join(transitions, "state", "left")
            .select(
                col("state").alias("next_state"),
                coalesce("next_state", lit(COMPLETED)).alias("beyond"),
                col("share").alias("onward"),
            )
        )
        transitions = lookup_join(
            transitions, successors, ["next_state"], "left"
        ).selectExpr(
            "state",
            "coalesce(beyond, next_state) AS next_state",
            "share * nvl(onward, 1) AS share",
        )


def _remove_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption, and normalize each state's outgoing weights."""
    return (
        transitions.filter("state != next_state")
        .repartition("state")
        .groupBy("state", "next_state")
        .agg(F.sum("share").alias("share"))
        .withColumn(
            "share", col("share") / F.sum("share").over(Window.partitionBy("state"))
        )
    )


def _select_independent_states(transient_edges: DataFrame, seed: int) -> DataFrame:
    """Select the target states with a lower in-degree than every adjacent target state.

    Ties are broken by a seeded hash.
    """
    priority = struct(F.count("*"), xxhash64(lit(seed), "next_state"), "next_state")
    priorities = transient_edges.groupBy("next_state").agg(priority.alias("turn"))
    edges = lookup_join(transient_edges, priorities, ["next_state"], "left")
    edges = lookup_join(edges, priorities.toDF("state", "own_turn"), ["state"])
    deferred_states = edges.select(
        greatest("turn", "own_turn")["next_state"].alias("state")
    )
    return priorities.select(col("next_state").alias("state")).join(
        deferred_states, "state", "anti"
    )
