"""Connected components of a graph represented as a DataFrame of ``(left, right)`` edges."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.lookup import Lookup
from hireloom.settings import EDGES_PER_TASK
from hireloom.storage.scratch import materialize


def edges_by_shared_key(df: DataFrame, key: str) -> DataFrame:
    """Build edges that connect the ``node`` values of all rows with the same non-null key.

    Each node is linked to its key's minimum node, so a group of n nodes yields n - 1 edges rather than O(n^2).
    """
    non_null_df = df.where(F.isnotnull(key))
    groups = non_null_df.groupBy(key).agg(
        F.min("node").alias("right"), F.max("node").alias("greatest")
    )
    min_nodes = materialize(
        groups.where(F.col("right") != F.col("greatest")).drop("greatest")
    )
    return (
        Lookup(min_nodes, [key])
        .join(non_null_df, "inner")
        .select(F.col("node").alias("left"), "right")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node. Each component is labelled with one of its nodes.

    The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each iteration removes a constant fraction of the nodes regardless of
    topology, so even a long chain needs only O(log n) iterations. The remaining graph is labelled in
    memory once its edge count is small enough for a single task.
    """
    max_edges = EDGES_PER_TASK.get(edges.sparkSession)
    edges = materialize(edges.where(F.col("left") != F.col("right")))
    contractions = []
    while edges.count() > max_edges:
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        edges = materialize(_contract(edges, leaders))
        contractions.append(leaders)

    labels = materialize(_label_remainder(edges))
    for leaders in reversed(contractions):
        labelled = Lookup(labels.toDF("leader", "component"), ["leader"]).join(leaders)
        labels = materialize(
            labelled.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def with_cluster_totals(
    df: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``cluster_size`` and ``aggregates``, computed over all rows whose ``node`` is in the same component.

    Most clusters usually have a single row. Their aggregates are left null to keep the cluster table small.
    """
    components = Lookup(connected_components(edges), ["node"])
    members = (
        components.join(df)
        .withColumn("cluster", F.coalesce("component", "node"))
        .drop("component", "node")
    )
    if not components.is_small:
        members = materialize(members)
    clusters = (
        members.groupBy("cluster")
        .agg(F.count("*").alias("cluster_size"), *aggregates)
        .where("cluster_size > 1")
    )
    return (
        Lookup(materialize(clusters), ["cluster"])
        .join(members)
        .drop("cluster")
        .fillna(1, "cluster_size")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""
    edge_min = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("leader"))
            for col in edges.columns
        )
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), edge_min.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    leader_lookup = Lookup(leaders, ["node"])
    left_mapped = leader_lookup.join(edges.toDF("node", "other")).selectExpr(
        "other AS node", "leader AS other"
    )
    return (
        leader_lookup.join(left_mapped)
        .where("leader != other")
        .select(
            F.least("leader", "other").alias("left"),
            F.greatest("leader", "other").alias("right"),
        )
        .distinct()
    )


def _label_remainder(edges: DataFrame) -> DataFrame:
    def label_components(batches):
        batches = list(batches)
        if not batches:
            return
        codes, nodes = pd.factorize(pd.concat(batches).to_numpy().ravel())
        endpoints = codes.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pd.DataFrame({"node": nodes, "component": nodes[parent]})

    return edges.coalesce(1).mapInPandas(
        label_components, edges.toDF("node", "component").schema
    )
