"""Sums over all subtrees of a forest by parallel tree contraction.

Walking a tree level by level takes as many rounds as it is deep.  Here each round
does two things everywhere at once: it rakes all leaves, whose totals are known, into
their parents, and it compresses chains by taking out nodes with a single child, no
two of them neighbours.  The number of rounds therefore grows with the logarithm of
the number of nodes, however deep the tree.  Then the rounds are undone in reverse
order, which gives the nodes taken out their totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.sources.store import materialize


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """Each node with the sum of every value over its subtree, itself included.

    ``tree`` has one row for each ``node`` with its ``parent`` (null for a root) and
    whole numbers in ``values``; nulls count as 0.
    """
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_inner"))
    # ``up_*`` is what a node hands to its parent beside its own total.
    live = materialize(tree.join(children, "node", "left").select(
        "node", "parent", F.coalesce("n_inner", F.lit(0)).alias("n_inner"),
        *(F.coalesce(v, F.lit(0)).cast("long").alias(v) for v in values),
        *(F.lit(0).cast("long").alias(f"up_{v}") for v in values)), "tree")
    rounds: list[tuple[DataFrame, DataFrame]] = []
    while not live.where("n_inner > 0").isEmpty():
        leaves = live.where("n_inner = 0")
        leaf = F.col("n_inner") == 0
        received = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("n_left"),
            F.min(F.when(~leaf, F.struct("node", *(f"up_{v}" for v in values)))).alias("child"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(f"up_{v}"))), F.lit(0)).alias(f"new_{v}")
              for v in values))
        rank = lambda node: F.xxhash64(node, F.lit(len(rounds)))
        inner = live.where("n_inner > 0").join(received, "node").select(
            "node", "parent", F.col("n_left").alias("n_inner"), "child",
            *((F.col(v) + F.col(f"new_{v}")).alias(v) for v in values), *(f"up_{v}" for v in values),
            F.coalesce((F.col("n_left") == 1) & F.col("parent").isNotNull()
                       & (rank("node") > rank("parent")) & (rank("node") > rank("child.node")),
                       F.lit(False)).alias("taken"))
        inner = materialize(inner, "raked-tree")
        taken = inner.where("taken")
        rounds.append((leaves.select("node", *values), taken.select(
            "node", F.col("child.node").alias("child"),
            *((F.col(v) + F.col(f"child.up_{v}")).alias(v) for v in values))))
        # The only child of a node taken out moves up to its parent.
        above = taken.select(F.col("child.node").alias("node"), F.col("parent").alias("new_parent"),
                             *((F.col(v) + F.col(f"up_{v}")).alias(f"new_{v}") for v in values))
        live = materialize(inner.where("not taken").join(above, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "n_inner", *values,
            *((F.col(f"up_{v}") + F.coalesce(f"new_{v}", F.lit(0))).alias(f"up_{v}") for v in values)),
            "tree")
    known = [live.select("node", *values)]
    for leaves, taken in reversed(rounds):
        totals = reduce(DataFrame.union, known).select(
            F.col("node").alias("child"), *(F.col(v).alias(f"child_{v}") for v in values))
        opened = taken.join(totals, "child").select(
            "node", *((F.col(v) + F.col(f"child_{v}")).alias(v) for v in values))
        known += [materialize(opened, "reopened-tree"), leaves]
    return reduce(DataFrame.union, known)
