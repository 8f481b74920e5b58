"""Families of closely related classes that stay apart where a few wrong relations link them.

A grouping pays for every linked pair that it splits and for every unlinked pair that it joins. Starting
from single classes, each round finds every change that lowers the cost: two families merge, a class moves
to a linked family, or it leaves for one of its own. A change is made if none touching the same families
saves more, so all changes of a round hold together and the cost falls until nothing is left to gain. A
family that came apart on the way is split, which also saves.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.operators.components import component_labels
from variantgraph.operators.graph import Graph, undirected_pairs
from variantgraph.operators.skew import rekeyed
from variantgraph.session import written


def _gains(ways: DataFrame, members: DataFrame, split_cost: int) -> DataFrame:
    """``(gain, a, b, id)``: changes that lower the cost. Class ``id`` goes from family ``a`` to ``b`` (null: alone), or,
    without an id, ``a`` joins ``b``. ``a`` and ``b`` are family labels."""
    sizes = members.groupBy("family").agg(F.count("*").alias("size"))
    own = members.join(sizes, "family")
    to = members.select(F.col("id").alias("nbr"), F.col("family").alias("to"))
    near = ways.join(rekeyed(to, "nbr"), "nbr").groupBy("id", "to").agg(F.count("*").alias("links")).join(own, "id")
    near = written(near, "linked-families")
    # A linked pair is worth split_cost together; each unlinked pair costs 1.
    worth = F.col("links") * (split_cost + 1)
    inside = near.where("to = family").select("id", worth.alias("inside"))
    stay = F.coalesce("inside", F.lit(0)) - F.col("size") + 1
    placed = own.join(inside, "id", "left").select("id", "family", stay.alias("stay"), "size")
    others = near.where("to <> family").join(sizes.select(F.col("family").alias("to"), F.col("size").alias("to_size")), "to")
    moves = others.join(placed.select("id", "stay"), "id").select((worth - F.col("to_size") - F.col("stay")).alias("gain"), "family", "to", "id")
    leaves = placed.where("size > 1").select((-F.col("stay")).alias("gain"), "family", F.lit(None).cast(members.schema["family"].dataType).alias("to"), "id")
    merges = (
        others.where("family < to").groupBy("family", "to", "size", "to_size").agg(F.sum("links").alias("links"))
        .select((worth - F.col("size") * F.col("to_size")).alias("gain"), "family", "to", F.lit(None).cast("long").alias("id"))
    )
    return moves.unionByName(leaves).unionByName(merges).where("gain > 0").toDF("gain", "a", "b", "id")


def _best_apart(gains: DataFrame) -> DataFrame:
    """The changes that are the best for every family they touch."""
    touched = gains.select(F.struct("gain", "a", "b", "id").alias("change"), F.explode(F.array_compact(F.array("a", "b"))).alias("family"))
    best = touched.groupBy("family").agg(F.max("change").alias("change"))
    families = F.when(F.col("change.b").isNull(), 1).otherwise(2)
    return best.groupBy("change").agg(F.count("*").alias("n")).where(F.col("n") == families).select("change.*")


def class_families(graph: Graph, split_cost: int = 9) -> DataFrame:
    """``(id, family)``: every vertex with the least id of its family.

    Vertices are linked by any edge between them. A split linked pair costs ``split_cost``, an unlinked pair inside a
    family 1. No single move, departure or merger lowers the cost further, and every family is
    connected by links among its members.
    """
    ways = written(undirected_pairs(graph.edges, keep_self_loops=False), "links")
    # A label is a class and the round in which it founded the family, so labels are never used twice.
    members = ways.select("id").distinct().select("id", F.struct("id", F.lit(0).alias("round")).alias("family"))
    # Written tables tell their true size. Sizes estimated from round to round would grow without bound.
    members = written(members, "family-members")
    for n in count(1):
        changes = written(_best_apart(_gains(ways, members, split_cost)), "changes")
        if changes.isEmpty():
            labels = members.select("id", F.col("family").alias("of"))
            within = ways.join(labels, "id").join(labels.select(F.col("id").alias("nbr"), F.col("of").alias("to")), "nbr").where("of = to")
            parts = component_labels(members, within.select(F.col("id").alias("src"), F.col("nbr").alias("dst"))).checkpoint()
            if parts.select("component").distinct().count() == members.select("family").distinct().count():
                break
            members = parts.select("id", F.struct(F.col("component").alias("id"), F.lit(n).alias("round")).alias("family"))
            members = written(members, "family-members")
            continue
        alone = F.struct("id", F.lit(n).alias("round"))
        moved = changes.where("id IS NOT NULL").select("id", F.coalesce("b", alone).alias("moved"))
        joined = changes.where("id IS NULL").select(F.col("a").alias("family"), F.col("b").alias("joined"))
        members = members.join(moved, "id", "left").join(joined, "family", "left").select(
            "id", F.coalesce("moved", "joined", "family").alias("family")
        )
        members = written(members, "family-members")
    return graph.vertices.select("id").join(parts, "id", "left").select("id", F.coalesce("component", "id").alias("family"))
