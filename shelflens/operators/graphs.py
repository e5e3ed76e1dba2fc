"""Connected components and PageRank over edge DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.operators.joins import salted_join
from shelflens.runtime import map_batches, materialize, ship_package

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node that an edge ``(a, b)`` connects to another node.

    Each component is identified by one of its nodes. The graph is reduced by randomized contraction
    (Bögeholz, Brand and Todor, 2020), in a number of rounds logarithmic in its size regardless of its
    diameter. Once at most ``max_edges_per_task`` edges remain, they are processed in a single task.
    """
    edges = materialize(edges.filter("a != b"))
    contractions: list[DataFrame] = []
    while edges.count() > max_edges_per_task:
        parents = materialize(_choose_parents(edges, seed=len(contractions)))
        contractions.append(parents)
        for endpoint in ("a", "b"):
            relabeled = salted_join(
                edges, parents.withColumnRenamed("node", endpoint), endpoint
            ).withColumn(endpoint, F.col("parent"))
            edges = (
                materialize(relabeled.select("a", "b"))
                if endpoint == "a"
                else relabeled
            )
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    node_type = edges.schema["a"].dataType
    schema = StructType().add("node", node_type).add("component", node_type)
    components = map_batches(edges.coalesce(1), _label_local_components, schema)
    for parents in reversed(contractions):
        joined = salted_join(
            parents, components.withColumnRenamed("node", "parent"), "parent", "left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(component, parent) AS component")
        )
    return components


def summarize_components(members: DataFrame, id_col: str) -> DataFrame:
    """Replace ``component`` with its minimum ``id_col`` value (``first_member``) and its size (``n_members``)."""
    members = materialize(members.select(id_col, "component"))
    summaries = members.groupBy("component").agg(
        F.min(id_col).alias("first_member"), F.expr("count(*) AS n_members")
    )
    return salted_join(members, summaries, "component").drop("component")


def component_labels(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node ``0 .. n_nodes - 1`` with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbors."""
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    hash_a = f"xxhash64({seed}, a)"
    hash_b = f"xxhash64({seed}, b)"
    parent_expr = (
        f"min_by(if({hash_a} < {hash_b}, a, b), least({hash_a}, {hash_b})) AS parent"
    )
    return endpoints.groupBy("node").agg(F.expr(parent_expr))


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in ("a", "b") for batch in batches]
        ).dictionary_encode()
        labels = component_labels(
            len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "component": endpoints.dictionary.take(labels),
            }
        )


def page_rank(
    edges: DataFrame,
    keys: Sequence[str],
    iterations: int,
    damping: float,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute PageRank as ``(node, value)`` over edges ``(source, target)``, with one graph per value of ``keys``.

    Every node must have a small, nonzero out-degree. Graphs with at most ``max_edges_per_task`` edges
    are processed in a single task; larger ones require a join and an aggregation per iteration.
    """
    edges = materialize(
        edges.selectExpr(
            f"to_json(struct({', '.join(keys)})) AS graph", "source", "target"
        )
    )
    large_graphs = (
        edges.groupBy("graph").count().filter(f"count > {max_edges_per_task}")
    )
    if large_graphs.isEmpty():
        return _page_rank_in_tasks(edges, iterations, damping)
    edges = materialize(salted_join(edges, large_graphs, "graph", "left"))
    small, large = (
        edges.filter(f"count IS {null_check}").drop("count")
        for null_check in ("NULL", "NOT NULL")
    )
    return _page_rank_in_tasks(small, iterations, damping).unionByName(
        _page_rank_with_joins(large, iterations, damping)
    )


def _page_rank_in_tasks(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    def rank_graph(graph):
        nodes = pc.unique(graph["source"])
        sources, targets = (
            pc.index_in(graph[endpoint], nodes).to_numpy()
            for endpoint in ("source", "target")
        )
        weights = 1 / np.bincount(sources)[sources]
        ranks = np.full(len(nodes), 1 / len(nodes))
        for _ in range(iterations):
            ranks = (1 - damping) / len(nodes) + damping * np.bincount(
                targets, ranks[sources] * weights, len(nodes)
            )
        return pa.table({"node": nodes, "value": ranks})

    ship_package(edges.sparkSession)
    schema = (
        StructType().add("node", edges.schema["source"].dataType).add("value", "double")
    )
    return edges.groupBy("graph").applyInArrow(rank_graph, schema)


def _page_rank_with_joins(
    edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank with joins. Ranks stay scaled by the graph's node count, so it is only needed at the end."""
    nodes = materialize(
        edges.groupBy("graph", F.expr("source AS node")).agg(
            F.expr("collect_list(target) AS targets")
        )
    )
    ranks = nodes.withColumn("value", F.lit(1.0))
    for _ in range(iterations):
        contributions = (
            ranks.selectExpr(
                "explode(targets) AS node", "value / size(targets) AS share"
            )
            .groupBy("node")
            .agg(F.expr("sum(share) AS inflow"))
        )
        rank_expr = f"{1 - damping!r}D + {damping!r}D * coalesce(inflow, 0) AS value"
        ranks = nodes.join(contributions, "node", "left").selectExpr(
            "graph", "node", "targets", rank_expr
        )
    with_node_counts = salted_join(
        materialize(ranks.drop("targets")), nodes.groupBy("graph").count(), "graph"
    )
    return with_node_counts.selectExpr("node", "value / count AS value")
