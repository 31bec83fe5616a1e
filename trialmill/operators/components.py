"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from trialmill.operators.joins import lookup_join
from trialmill.sources.scratch import materialize, materialize_steps

# Contract until at most this many edges remain (under 2 MB), then finish in a single task.
MAX_TASK_EDGES = 100_000


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique long `node` id to each row, and materialize the result to keep the ids stable."""
    return materialize(df.withColumn("node", monotonically_increasing_id()), "nodes")


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return the `component` of every `node` in `edges`, given as long ids `node` and `other`.

    Each iteration merges every node into the neighbour with the lowest random priority. That
    shrinks any graph by a constant factor on average, so a long chain takes O(log n) iterations.
    """
    compute_labels = partial(
        _contract_and_label, edges.select("node", "other"), max_task_edges
    )
    return materialize_steps(edges.sparkSession, "components", compute_labels)


def assign_group_names(
    nodes: DataFrame, edges: DataFrame, name_col: str, weight_col: str
) -> DataFrame:
    """Add the `group_name`, `group_size` and `group_weight` of each node's connected component.

    `nodes` is the output of `assign_node_ids`. A group is named after its highest-weighted member;
    ties go to the first name in code point order.
    """
    members = nodes.join(connected_components(edges), "node", "left")
    groups = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            min_by(name_col, struct(-col(weight_col), name_col)).alias("group_name"),
            count("*").alias("group_size"),
            F.sum(weight_col).alias("group_weight"),
        )
    )
    members = members.withColumn("component", coalesce("component", "node"))
    singleton_defaults = {
        "group_name": col(name_col),
        "group_size": lit(1),
        "group_weight": col(weight_col),
    }
    return (
        lookup_join(members, groups, ["component"], "left")
        .withColumns(
            {
                column: coalesce(column, default)
                for column, default in singleton_defaults.items()
            }
        )
        .drop("node", "component")
    )


def _contract_and_label(edges: DataFrame, max_task_edges: int) -> DataFrame:
    edges = materialize(edges, "edges")
    leader_history = []
    while edges.count() > max_task_edges:
        leaders = materialize(
            _elect_leaders(edges, seed=len(leader_history)), "leaders"
        )
        edges = materialize(_contract_edges(edges, leaders), "edges")
        leader_history.append(leaders)

    labels = _label_with_union_find(edges)
    for leaders in reversed(leader_history):
        leader_labels = materialize(labels, "components").withColumnRenamed(
            "node", "leader"
        )
        component = coalesce("component", "leader").alias("component")
        labels = lookup_join(leaders, leader_labels, ["leader"], "left").select(
            "node", component
        )
    return labels


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    preferred_endpoint = when(priority("node") < priority("other"), col("node"))
    candidates = edges.select(
        explode(array("node", "other")).alias("node"),
        preferred_endpoint.otherwise(col("other")).alias("leader"),
    )
    return candidates.groupBy("node").agg(
        min_by("leader", priority("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    half_contracted = lookup_join(edges, leaders, ["node"]).selectExpr(
        "other AS node", "leader AS other"
    )
    return (
        lookup_join(half_contracted, leaders, ["node"])
        .filter(col("leader") != col("other"))
        .selectExpr("least(leader, other) AS node", "greatest(leader, other) AS other")
        .distinct()
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        edge_arrays = [
            np.stack([batch["node"], batch["other"]]) for batch in batches if len(batch)
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})

    return edges.coalesce(1).mapInArrow(union_find, "node BIGINT, component BIGINT")
