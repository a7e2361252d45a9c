"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to the workspace, so lineage stays short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.lookup import lookup_join
from clickmill.workspace import Workspace


def find_roots(parents: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each node's root by pointer jumping, given one (`node`, `parent`) row per node.

    Returns `node`, `parent`, `root` and `depth`; the last two are null if the path leads into a cycle.
    Each iteration doubles the distance covered. If it resolves no nodes, all remaining paths lead into cycles.
    """
    current, counts = workspace.save_counted(
        parents.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS root",
            "IF(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS settled",
        ),
        nodes="true",
        pending="NOT settled",
    )
    num_nodes = counts["nodes"]
    num_pending = counts["pending"]
    resolved_dfs: list[DataFrame] = []
    while num_pending:
        next_hops = reduce(DataFrame.unionByName, resolved_dfs, current).selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "settled AS next_settled",
        )
        updated = lookup_join(
            current.filter("NOT settled"), next_hops, ["root"], dimension_rows=num_nodes
        ).selectExpr(
            "node",
            "parent",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_settled, true) AS settled",
        )
        resolved_dfs.append(current.filter("settled"))
        current, counts = workspace.save_counted(updated, pending="NOT settled")
        if counts["pending"] == num_pending:
            break
        num_pending = counts["pending"]
    return reduce(DataFrame.unionByName, resolved_dfs, current).selectExpr(
        "node",
        "parent",
        "IF(settled, root, NULL) AS root",
        "IF(settled, depth, NULL) AS depth",
    )


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each `node` in the two-column `edge_list` with its `component`: the smallest node connected to it.

    A node's parent is its smallest neighbour with a lower id. Each iteration moves a node's edge from its parent to
    its grandparent, and moves every other edge to the parents of its endpoints, until only star graphs remain
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"). The edge count never
    grows, and no adjacency list is collected in a single task. Self-loops are ignored.
    """
    edges, counts = _save_edges(
        edge_list.toDF("one", "other").withColumn("moved", F.lit(True)), workspace
    )
    while counts["moved"]:
        edges = edges.filter("high <> low").drop("moved")
        parents = edges.groupBy("high").agg(F.min("low"))
        for endpoint in ("high", "low"):
            edges = lookup_join(
                edges,
                parents.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                dimension_rows=counts["edges"],
            )
        updated_edges = edges.selectExpr(
            "IF(low = high_parent, high, high_parent) AS one",
            "coalesce(low_parent, low) AS other",
            "low <> high_parent OR low_parent IS NOT NULL AS moved",
        )
        edges, counts = _save_edges(updated_edges, workspace)
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").unionByName(roots)


def _save_edges(
    edges: DataFrame, workspace: Workspace
) -> tuple[DataFrame, dict[str, int]]:
    endpoints = (
        F.greatest("one", "other").alias("high"),
        F.least("one", "other").alias("low"),
    )
    return workspace.save_counted(
        edges.groupBy(*endpoints).agg(F.max("moved").alias("moved")),
        edges="true",
        moved="moved",
    )
