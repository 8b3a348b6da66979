"""Connected components: a distributed join-based algorithm, and a local union-find to prune edges before a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.steps import materialize_shared
from scorebook.operators.joins import balanced_join


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's component ``root`` and ``component_id``, the minimum ``first_id`` in the component.

    Args:
        nodes: A materialized DataFrame with a unique numeric ``node`` and a nullable, non-unique ``first_id``.
        edges: ``node`` and ``other`` pairs, in either direction. Duplicates are allowed.
    """
    stars = _contract_to_stars(edges)
    members = stars.select(
        F.explode(F.array("child", "parent")).alias("node"),
        F.col("parent").alias("root"),
    )
    connected_nodes = materialize_shared(
        members.distinct().join(nodes.select("node", "first_id"), "node")
    )
    component_ids = materialize_shared(
        connected_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    assignments = balanced_join(
        connected_nodes.drop("first_id"), component_ids, ["root"]
    )
    singleton_defaults = {
        "root": F.coalesce("root", "node"),
        "component_id": F.coalesce("component_id", "first_id"),
    }
    return nodes.join(assignments, "node", "left").withColumns(singleton_defaults)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each edge's endpoints in place. ``roots`` maps each node to its component's minimum, before and after."""
    while True:
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        if not needs_merge.any():
            return
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_stars(input_edges: DataFrame) -> DataFrame:
    """Return one row per non-root node, with the node as ``child`` and its component's minimum node as ``parent``.

    In each iteration, a node's edge to its minimum parent is redirected to its grandparent, and every other edge moves
    to the minimum parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows and path lengths halve,
    so few iterations are needed.
    """
    edges = materialize_shared(
        _orient_edges(input_edges.withColumn("moved", F.lit(True)))
    )
    while not edges.where("moved").isEmpty():
        min_parents = materialize_shared(
            edges.groupBy("child").agg(F.min("parent").alias("own_least"))
        )
        joined = balanced_join(edges, min_parents, ["child"])
        joined = balanced_join(
            joined,
            min_parents.toDF("parent", "grandparent"),
            ["parent"],
            "left",
            left_keys_from=edges,
        )
        is_min_parent = F.col("parent") == F.col("own_least")
        updated_edges = joined.select(
            F.when(is_min_parent, F.col("child"))
            .otherwise(F.col("own_least"))
            .alias("node"),
            F.coalesce("grandparent", "parent").alias("other"),
            (~is_min_parent | F.col("grandparent").isNotNull()).alias("moved"),
        )
        edges = materialize_shared(_orient_edges(updated_edges))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("child"), F.least(
        "node", "other"
    ).alias("parent")
    return (
        edges.where("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
