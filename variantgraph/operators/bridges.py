"""Links that alone hold a component together.

A spanning tree is grown in every component, from its vertex with the most neighbours. Every link outside
the trees gets a random label, which both its ends carry. Labels are combined by exclusive or over each
subtree: a link inside the subtree cancels itself out, one that leaves it doesn't. So what is left is 0
where no other link leads out of the subtree, and the tree link above it is a bridge.

Labels could cancel out by chance. The result is checked: with the bridges taken out, there must be exactly
one component more for each of them, which holds for bridges alone. Otherwise other labels are drawn.

Growing the trees takes as many rounds as the longest way from a root; summing up the subtrees takes the
logarithm of that, since each vertex passes its sum on to ancestors twice as far away in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.operators.components import component_labels
from variantgraph.operators.graph import Graph
from variantgraph.operators.skew import rekeyed
from variantgraph.session import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other"))
    )


def spanning_trees(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, up)``: every linked vertex with its parent in its component's tree; null for the root.

    ``links`` has each pair ``(a, b)`` once; ``labels`` are the components of their ends.
    """
    ways = _both_ways(links).checkpoint()
    degrees = ways.groupBy("id").agg(F.count("*").alias("n")).join(labels, "id")
    roots = degrees.groupBy("component").agg(F.max_by("id", F.struct("n", "id")).alias("id"))
    before = links.sparkSession.createDataFrame([], "id long")
    level = roots.select("id", F.lit(None).cast("long").alias("up")).checkpoint()
    levels = [level]
    while True:
        # Neighbours of a level lie in it, in the level before, or in the next one.
        reached = ways.join(rekeyed(level.select("id"), "id"), "id").groupBy("other").agg(F.min("id").alias("up"))
        known = level.select("id").unionByName(before)
        found = reached.withColumnRenamed("other", "id").join(known, "id", "left_anti").checkpoint()
        if found.isEmpty():
            break
        before, level = level.select("id"), found
        levels.append(level)
    trees = levels[0]
    for level in levels[1:]:
        trees = trees.unionByName(level)
    return trees.checkpoint()


def _subtree_sums(trees: DataFrame, links: DataFrame, seed: int) -> DataFrame:
    """``(id, x, n)``: for each vertex the combined labels of links outside the trees and the size of its subtree."""
    up = trees.where("up IS NOT NULL").select(F.least("id", "up").alias("a"), F.greatest("id", "up").alias("b"))
    others = links.select("a", "b").join(up, ["a", "b"], "left_anti")
    own = _both_ways(others).groupBy("id").agg(F.bit_xor(F.xxhash64(F.lit(seed), F.least("id", "other"), F.greatest("id", "other"))).alias("x"))
    sums = trees.join(own, "id", "left").select("id", "up", F.coalesce("x", F.lit(0).cast("long")).alias("x"), F.lit(1).cast("long").alias("n"))
    sums = sums.checkpoint()
    while not sums.where("up IS NOT NULL").isEmpty():
        # ``up`` is 1, 2, 4, ... steps above; sums reach just as far down.
        below = sums.where("up IS NOT NULL").groupBy("up").agg(F.bit_xor("x").alias("more_x"), F.sum("n").alias("more_n"))
        further = sums.select(F.col("id").alias("up"), F.col("up").alias("next"))
        sums = (
            sums.join(below.select(F.col("up").alias("id"), "more_x", "more_n"), "id", "left")
            .join(rekeyed(further, "up"), "up", "left")
            .select(
                "id", F.col("next").alias("up"), F.col("x").bitwiseXOR(F.coalesce("more_x", F.lit(0))).alias("x"),
                (F.col("n") + F.coalesce("more_n", F.lit(0))).alias("n"),
            )
        )
        sums = written(sums, "subtree-sums")
    return sums.select("id", "x", "n")


def bridge_relations(graph: Graph) -> DataFrame:
    """``(a, b, n_edges, size_a, size_b)``: pairs of vertices whose links alone hold a component together.

    Direction and repeated edges don't matter; self-loops link nothing. ``n_edges`` counts the edges between
    the two, ``size_a`` and ``size_b`` the vertices that stay with each of them if these are taken out.
    """
    links = (
        graph.edges.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.count("*").alias("n_edges")).checkpoint()
    )
    ends = _both_ways(links).select("id").distinct()
    labels = component_labels(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).checkpoint()
    trees = spanning_trees(links, labels)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    n_components, seed = sizes.count(), 0
    while True:
        below = _subtree_sums(trees, links, seed).where("x = 0").join(trees.where("up IS NOT NULL"), "id")
        found = below.select("id", "n", F.least("id", "up").alias("a"), F.greatest("id", "up").alias("b")).checkpoint()
        rest = links.join(found, ["a", "b"], "left_anti").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        parts = component_labels(ends, rest).where("id = component").count()
        if parts == n_components + found.count():
            break
        seed += 1
    placed = found.join(labels, "id").join(sizes, "component").join(links, ["a", "b"])
    here = F.col("id") == F.col("a")
    return placed.select(
        "a", "b", "n_edges", F.when(here, F.col("n")).otherwise(F.col("size") - F.col("n")).alias("size_a"),
        F.when(here, F.col("size") - F.col("n")).otherwise(F.col("n")).alias("size_b"),
    )
