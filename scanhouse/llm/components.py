"""Distributed connected components for graphs of any size and topology."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.relational import LookupTable
from scanhouse.llm.tasks import ship_library
from scanhouse.runtime import eager_checkpoint

MAX_EDGES_PER_TASK = 10_000


def connected_components(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``links`` (``a``, ``b``) with its smallest reachable node as ``component``.

    While the graph has more than ``max_edges_per_task`` edges, each node is merged into the neighbour with the
    smallest hash, reseeded on each iteration (randomised contraction; Bögeholz, Brand and Todor, 2020).
    This shrinks any graph by a constant factor, so even path graphs need only a logarithmic number of
    iterations. The remaining graph is labelled in a single task.
    """
    ship_library(links.sparkSession)
    links = _deduplicate_edges(links)
    contractions = []
    while links.count() > max_edges_per_task:
        contractions.append(leaders := _select_leaders(links, seed=len(contractions)))
        for endpoint, other in (("a", "b"), ("b", "a")):
            links = leaders.join(
                links.withColumnRenamed(endpoint, "node"), other
            ).select(F.col("leader").alias(endpoint), other)
        links = _deduplicate_edges(links)
    labels = links.groupBy().applyInArrow(_label_in_task, "node long, component long")
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        joined = LookupTable(labels.withColumnRenamed("node", "leader"), "leader").join(
            leaders.rows, "node", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    labels = eager_checkpoint(labels)
    min_nodes = LookupTable(
        labels.groupBy("component").agg(F.min("node").alias("smallest")), "component"
    )
    return min_nodes.join(labels, "node").select(
        "node", F.col("smallest").alias("component")
    )


def label_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges (``a``, ``b``) and the smallest node reachable from each."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    parents, (a, b) = np.arange(len(nodes)), np.split(endpoint_indices, 2)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
    return nodes, nodes[parents]


def spanning_edges(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Return a minimal set of edges (``a``, ``b``) with the same connectivity as the input."""
    nodes, components = label_components(a, b)
    return {"a": components[nodes != components], "b": nodes[nodes != components]}


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    canonical_edges = links.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return eager_checkpoint(canonical_edges.distinct())


def _select_leaders(links: DataFrame, seed: int) -> LookupTable:
    min_hash_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
                F.col(endpoint).alias("end"),
            )
            for endpoint in "ab"
        )
    )
    candidates = links.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return LookupTable(
        candidates.groupBy("node").agg(
            F.min_by("offer.end", "offer.hash").alias("leader")
        ),
        "node",
    )


def _label_in_task(links: pa.Table) -> pa.Table:
    return pa.table(
        list(label_components(links["a"].to_numpy(), links["b"].to_numpy())),
        ["node", "component"],
    )
