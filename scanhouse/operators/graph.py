"""Compute PageRank and shortest paths over an edge list using iterative joins.

Edges have ``source`` and ``target`` columns, with at most one edge per ordered pair, and are read
several times. Each loop runs several iterations between checkpoints, which keeps query plans small
without a write per iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scanhouse.operators.skew import get_max_broadcast_rows
from scanhouse.runtime import eager_checkpoint

_RANK_ITERATIONS_PER_CHECK = 6
_HOPS_PER_CHECK = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges with a positive ``weight``.

    Scores sum to 1. A dangling node (no outgoing edges) distributes its score uniformly to all nodes.
    Iteration stops when the L1 change in scores between two checkpoints is below ``tolerance``.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    nodes = eager_checkpoint(nodes.join(out_weights, "node", "left"))
    node_count = nodes.count()
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    if node_count == 0:
        return scores

    transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    # A zero-weight self-loop keeps a node in the result even if it has no incoming edges.
    links = eager_checkpoint(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )
    target_node = F.col("target").alias("node")
    incoming_score = F.sum(F.col("score") * F.col("share"))
    teleport_prob = F.when(F.col("out_weight").isNull(), 1.0).otherwise(1 - damping)
    metric_exprs = [
        F.sum("score").alias("total"),
        F.sum(F.col("score") * teleport_prob).alias("spread"),
        F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved"),
    ]

    # The teleport score is recomputed only at checkpoints. Holding it constant in between gives
    # the same fixed point up to scale and avoids a global aggregation per iteration.
    teleport_score = 1 - damping
    while True:
        prev_scores = scores.withColumnRenamed("score", "before")
        next_score = (incoming_score + teleport_score).alias("score")
        for _ in range(_RANK_ITERATIONS_PER_CHECK):
            scores = scores.join(links, "node").groupBy(target_node).agg(next_score)
        observation = Observation()
        joined = (
            scores.join(prev_scores, "node")
            .join(nodes, "node")
            .observe(observation, *metric_exprs)
        )
        scores = eager_checkpoint(joined.select("node", "score"))
        metrics = observation.get
        if metrics["moved"] < tolerance * metrics["total"]:
            return scores.withColumn("score", F.col("score") / metrics["total"])
        teleport_score = metrics["spread"] / node_count


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path's ``cost``, ``hops`` and ``first_hop`` for every reachable pair of distinct nodes.

    Edges must have a non-negative ``cost``. Ties are broken by fewest hops, so the search also
    terminates on zero-cost cycles. Each iteration extends only the paths found in the previous one.
    If the edge list is small enough to broadcast, paths stay partitioned by source and the
    iterations need no shuffle.
    """
    spark = edges.sparkSession
    # A zero-hop self-loop on each node carries the known paths over to the next iteration.
    one_hop_edges = edges.select("source", "target", "cost", F.lit(1))
    self_loops = (
        edges.select("target")
        .distinct()
        .select("target", "target", F.lit(0.0), F.lit(0))
    )
    legs = eager_checkpoint(
        one_hop_edges.union(self_loops).toDF(
            "target", "leg_end", "leg_cost", "leg_hops"
        )
    )
    if legs.count() <= get_max_broadcast_rows(spark):
        legs = F.broadcast(legs)

    endpoints = F.col("source"), F.col("leg_end").alias("target")
    min_cost_path = F.expr(
        "min(struct(cost + leg_cost AS cost, hops + leg_hops AS hops, first_hop)) AS path"
    )
    paths = edges.selectExpr(
        "source", "target", "cost", "1 AS hops", "target AS first_hop"
    )
    depth = 1
    while True:
        paths = paths.repartition(spark.sparkContext.defaultParallelism, "source")
        for _ in range(_HOPS_PER_CHECK):
            extended = paths.join(legs, "target").filter(
                f"leg_end <> source AND (leg_hops = 0 OR hops = {depth})"
            )
            paths = (
                extended.groupBy(*endpoints)
                .agg(min_cost_path)
                .selectExpr("source", "target", "path.*")
            )
            depth += 1
        observation = Observation()
        paths = eager_checkpoint(
            paths.observe(
                observation, F.count_if(F.col("hops") == depth).alias("paths")
            )
        )
        if not observation.get["paths"]:
            return paths
