"""Connected components of a graph partitioned into independent subgraphs, such as sites."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.skew import (
    TASK_ROWS,
    process_by_group_size,
    find_skewed_keys,
    look_up,
)
from gaugelake.sources.workspace import materialize, store


def connected_components(links: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Label each linked node with the minimum node of its component: (`part`, `node`, `root`).

    `links` is an edge list with string columns `part`, `node` and `other`; edges never cross parts.
    Parts whose edges fit in one task use union-find, and larger parts use iterative joins.
    """
    links = materialize(links.filter(F.col("node") != F.col("other")))
    skewed_keys = find_skewed_keys(links, ["part"], task_rows)
    return process_by_group_size(
        links, skewed_keys, _components_in_task, components_by_joins
    )


def _components_in_task(links: DataFrame) -> DataFrame:
    return links.groupBy("part").applyInArrow(
        _union_find, "part string, node string, root string"
    )


def _union_find(links: pa.Table) -> pa.Table:
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in zip(links["node"].to_pylist(), links["other"].to_pylist()):
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    nodes = list(parent)
    part = pa.repeat(links["part"][0], len(nodes))
    return pa.table({"part": part, "node": nodes, "root": list(map(find_root, nodes))})


def components_by_joins(links: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014) until only stars remain.

    The iteration count grows with the logarithm of a component's size, not with its diameter. Nodes
    may be of any orderable type. A high-degree node's edges are never collected into a single task.
    """
    node, other = F.col("node"), F.col("other")
    while True:
        symmetric_edges = links.unionByName(
            links.select("part", other.alias("node"), node.alias("other"))
        )
        large_star = _with_min_neighbour(symmetric_edges).filter(other > node)
        edges_to_min = large_star.select(
            "part", other.alias("node"), F.col("least").alias("other")
        )
        small_star = _with_min_neighbour(edges_to_min).select(
            "part",
            F.explode(F.array(node, other)).alias("node"),
            F.col("least").alias("other"),
        )
        links = store(small_star.filter(node != other).distinct())
        components = links.select(
            "part", F.explode(F.array(node, other)).alias("node"), other.alias("root")
        ).distinct()
        if (
            components.groupBy("part", "node")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            return components


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("part", "node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return look_up(links, store(min_neighbours), ["part", "node"])
