"""Iterative graph algorithms as DataFrame joins.

Graphs are given as edge DataFrames.  Every iteration is a join of the
current node state with the edges plus an aggregate, so vertices and edges
stay distributed; the driver only loops and reads one convergence number
per round.  Lineage is cut by writing the round's state as a Parquet table
in the session's shared work folder, so long runs neither grow their plans
without bound nor lose state with an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripstar.sources.store import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "graph-state")


def shortest_hops(edges: DataFrame, origin, max_rounds: int = 10_000,
                  checkpoint_every: int = 4) -> DataFrame:
    """Fewest edges from ``origin`` to every reachable node (breadth-first).

    ``edges`` has columns ``src, dst``.  Returns ``node, hops``; the origin
    has hops 0 and unreachable nodes are absent.
    """
    edges = _cut(edges.select("src", "dst").distinct())
    spark = edges.sparkSession
    reached = spark.range(1).select(F.lit(origin).cast("long").alias("node"),
                                    F.lit(0).alias("hops"))
    frontier = reached.select("node")
    for depth in range(1, max_rounds + 1):
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .select(F.col("dst").alias("node")).distinct()
                .join(reached.select("node"), "node", "left_anti"))
        step = _cut(step) if depth % checkpoint_every == 0 else step.cache()
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("hops", F.lit(depth)))
        if depth % checkpoint_every == 0:
            reached = _cut(reached)
        frontier = step
    else:
        raise RuntimeError(f"nodes were still being reached after {max_rounds} rounds")
    return reached


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_rounds: int = 1000) -> DataFrame:
    """PageRank with weighted edges, uniform teleport and uniform dangling mass.

    ``edges`` has ``src, dst, weight``; nodes are the edges' endpoints.  A
    node's outgoing weights are normalised to transition probabilities; the
    rank of nodes without outgoing edges is spread evenly.  Each round's
    ranks (one row per node) are written to the shared folder, since the next
    round reads them twice (flow along edges and dangling mass); the change
    per round is observed during that write.  Iteration stops when no node's
    rank moves by more than ``tolerance`` relative to its value in one round;
    with contraction factor ``damping`` the remaining error is then below
    ``tolerance * damping / (1 - damping)`` relative.  Returns ``node, rank``
    summing to 1.
    """
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = _cut(edges.join(out_weight, "src")
                       .select("src", "dst", (F.col("weight") / F.col("total")).alias("p")))
    nodes = _cut(edges.select(F.col("src").alias("node"))
                 .union(edges.select(F.col("dst").alias("node"))).distinct()
                 .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                       "node", "left")
                 .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = _cut(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    for round_ in range(1, max_rounds + 1):
        dangling = ranks.where(~F.col("has_out")).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (ranks.join(transitions, ranks["node"] == transitions["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        updated = (nodes.join(flow, "node", "left")
                   .join(ranks.select("node", F.col("rank").alias("previous")), "node")
                   .select("node", "has_out", "previous",
                           (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                                            + dangling / F.lit(n)))
                           .alias("rank")))
        watch = Observation(f"pagerank-round-{round_}")
        updated = _cut(updated.observe(watch, F.max(
            F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("moved")))
        moved = watch.get["moved"]
        ranks = updated.select("node", "has_out", "rank")
        if moved is None or moved < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still moved after {max_rounds} rounds")
    return ranks.select("node", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000,
                         checkpoint_every: int = 4) -> DataFrame:
    """Undirected components by smallest-label propagation.

    ``nodes`` has ``node``; ``edges`` has ``src, dst``.  Each round every
    node takes the smallest label among itself and its neighbours, until no
    label changes.  Returns ``node, component`` (the component's smallest
    node id).
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"),
                                                         F.col("src").alias("dst")))
    links = _cut(both.where(F.col("src") != F.col("dst")).distinct())
    labels = _cut(nodes.select("node", F.col("node").alias("label")).distinct())
    for round_ in range(1, max_rounds + 1):
        offers = (labels.join(links, labels["node"] == links["src"])
                  .select(F.col("dst").alias("node"), F.col("label").alias("offer")))
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = (labels.join(best, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                           (F.col("offer") < F.col("label")).alias("moved")))
        updated = _cut(updated) if round_ % checkpoint_every == 0 else updated.cache()
        settled = updated.where("moved").isEmpty()
        labels = updated.select("node", "label")
        if settled:
            break
    else:
        raise RuntimeError(f"labels still changed after {max_rounds} rounds")
    return labels.select("node", F.col("label").alias("component"))
