"""Subsets, triangles, cliques and connected vertex sets.

Sets are rows holding a sorted array. The clique and triangle operators work on the simple
undirected graph with vertices ordered by (degree, id) and each edge pointing to the later
end: a vertex then has at most about sqrt(2m) later neighbours, so no array holds a hub's
whole neighbourhood and wedge joins stay O(m^1.5) (Chiba and Nishizeki, 1985).

Subsets and connected sets are exponential in number by nature; they are produced as rows, so a
large answer takes time and disk, not the memory of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantgraph.operators.graph import Graph
from variantgraph.operators.skew import rekeyed
from variantgraph.session import checkpoint_root


# ---------------------------------------------------------------- subsets


def _selections(groups: DataFrame, key: str, items: Column) -> DataFrame:
    """``(key, _s)``: every selection of each group's items, in their order.

    Items are added one by one: each step yields every selection without and with the next item,
    as rows, so no row ever holds more than one selection.
    """
    listed = groups.select(key, items.alias("_i"))
    longest = listed.agg(F.max(F.size("_i"))).first()[0] or 0
    rows = listed.withColumn("_s", F.array().cast(listed.schema["_i"].dataType))
    for i in range(longest):
        both = F.array("_s", F.concat("_s", F.array(F.get("_i", F.lit(i)))))
        rows = rows.select(key, "_i", F.explode(F.when(F.size("_i") > i, both).otherwise(F.array("_s"))).alias("_s"))
    return rows.select(key, "_s")


def subsets_all(groups: DataFrame, key: str, items: str) -> DataFrame:
    """Every subset of each group's distinct items, the empty one included: ``(key, subset)``."""
    return _selections(groups, key, F.array_sort(F.array_distinct(items))).withColumnRenamed("_s", "subset")


def subsets_at_least(groups: DataFrame, key: str, items: str, min_size: int = 2) -> DataFrame:
    """Subsets of each group's distinct items with at least ``min_size`` elements."""
    return subsets_all(groups, key, items).where(F.size("subset") >= min_size)


def subsequences(groups: DataFrame, key: str, items: str, reverse: bool = False) -> DataFrame:
    """Every subsequence by position of each group's item list; repeats are kept."""
    found = _selections(groups, key, F.col(items))
    return found.select(key, (F.reverse("_s") if reverse else F.col("_s")).alias("subsequence"))


def subsets_up_to(pairs: DataFrame, key: str, item: str, length: int = 2) -> DataFrame:
    """Non-empty subsets of at most ``length`` items per group: ``(key, items)`` sorted.

    Built by self-joins on the group key that only add a larger item, one level per size, so
    each subset is produced once and no power set is formed.
    """
    base = pairs.select(key, item).where(F.col(item).isNotNull()).distinct()
    level = base.select(key, F.array(F.col(item)).alias("items"), F.col(item).alias("_last"))
    out = level.select(key, "items")
    for _ in range(max(length, 1) - 1):
        level = level.join(base, key).where(F.col(item) > F.col("_last")).select(
            key, F.concat("items", F.array(F.col(item))).alias("items"), F.col(item).alias("_last")
        )
        out = out.unionByName(level.select(key, "items"))
    return out


# ---------------------------------------------------------------- triangles


def simple_undirected(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with a < b: each pair of distinct vertices joined by any edge, once."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def oriented(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orient simple pairs from the earlier to the later end in (degree, id) order.

    Returns ``(forward(u, v), rank(id, deg))``; ``forward`` keeps further columns of ``pairs``.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    deg = ends.groupBy("id").agg(F.count("*").alias("deg"))
    da = deg.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    with_deg = pairs.join(rekeyed(da, "a"), "a").join(rekeyed(db, "b"), "b")
    a_first = F.struct("da", "a") < F.struct("db", "b")
    forward = with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        *[c for c in pairs.columns if c not in ("a", "b")],
    )
    return forward, deg


def triangles(edges: DataFrame) -> DataFrame:
    """``(x, y, z)``: each triangle of the simple undirected graph once."""
    forward, _ = oriented(simple_undirected(edges))
    return triangles_of(forward.checkpoint(eager=True))


def triangles_of(forward: DataFrame) -> DataFrame:
    """The triangles of a graph given by its written, :func:`oriented` pairs."""
    f1 = forward.select(F.col("u").alias("x"), F.col("v").alias("y"))
    f2 = forward.select(F.col("u").alias("x"), F.col("v").alias("z"))
    wedges = f1.join(f2, "x").where(F.col("y") != F.col("z"))
    closing = forward.select(F.col("u").alias("y"), F.col("v").alias("z"))
    return wedges.join(closing, ["y", "z"], "left_semi").select("x", "y", "z")


def triangle_count(graph: Graph, edges: DataFrame | None = None) -> DataFrame:
    """Per vertex, the triangles containing it (0 when none)."""
    tri = triangles(graph.edges if edges is None else edges)
    per_vertex = tri.select(F.explode(F.array("x", "y", "z")).alias("id")).groupBy("id").agg(
        F.count("*").alias("triangles")
    )
    return graph.vertices.select("id").join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles")
    )


def mutual_neighbor_weight(graph: Graph) -> DataFrame:
    """Per linked pair a < b: common neighbours (the triangles through the pair) and
    weight = floor(1000 / (common + 1))."""
    pairs = simple_undirected(graph.edges)
    tri = triangles(graph.edges)
    sides = tri.select(
        F.explode(F.array(
            F.struct(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")),
            F.struct(F.least("x", "z").alias("a"), F.greatest("x", "z").alias("b")),
            F.struct(F.least("y", "z").alias("a"), F.greatest("y", "z").alias("b")),
        )).alias("_p")
    ).select("_p.a", "_p.b")
    common = sides.groupBy("a", "b").agg(F.count("*").alias("common"))
    return pairs.join(common, ["a", "b"], "left").select(
        "a", "b", F.coalesce("common", F.lit(0).cast("long")).alias("common"),
    ).withColumn("weight", F.floor(F.lit(1000) / (F.col("common") + 1)).cast("long"))


# ---------------------------------------------------------------- cliques


def maximal_cliques(graph: Graph) -> DataFrame:
    """All maximal cliques of the simple undirected graph: ``(members, size)``.

    Each clique is searched from its earliest member v in (degree, id) order, inside v's
    later neighbours P(v), by Bron-Kerbosch rounds with a pivot (Tomita et al., 2006):
    a search state is a row ``(seed, R, P)``. Adjacency inside P(v) comes from the triangles
    through v, so every array is bounded by v's later-neighbour count. A state with an empty P
    is a candidate; it is kept when no vertex outside it is adjacent to all its members, which
    is checked from the candidate's lowest-degree member only. Isolated vertices are cliques of one.
    """
    checkpoint_root(graph.vertices.sparkSession)
    pairs = simple_undirected(graph.edges).checkpoint(eager=True)
    forward, deg = oriented(pairs)
    forward = forward.checkpoint(eager=True)
    # Later neighbours of every vertex, and each vertex's neighbours inside P(seed).
    later = forward.groupBy("u").agg(F.collect_list("v").alias("P"))
    tri = triangles_of(forward)
    local = (
        tri.select(F.col("x").alias("seed"), F.explode(F.array(
            F.struct(F.col("y").alias("w"), F.col("z").alias("n")),
            F.struct(F.col("z").alias("w"), F.col("y").alias("n")),
        )).alias("_t")).select("seed", "_t.w", "_t.n")
        .groupBy("seed", "w").agg(F.collect_list("n").alias("N"))
        .checkpoint(eager=True)
    )
    vertices = graph.vertices.select(F.col("id").alias("seed"))
    states = vertices.join(later.withColumnRenamed("u", "seed"), "seed", "left").select(
        "seed", F.array(F.col("seed")).alias("R"),
        F.coalesce("P", F.array().cast("array<bigint>")).alias("P"),
    ).checkpoint(eager=True)
    candidates = states.where(F.size("P") == 0).select("seed", "R")
    active = states.where(F.size("P") > 0)
    while not active.isEmpty():
        # Pivot: the member of P with most neighbours in P (ties by id).
        exploded = active.select("seed", "R", "P", F.explode("P").alias("w"))
        scored = exploded.join(local, ["seed", "w"], "left").select(
            "seed", "R", "P", "w",
            F.coalesce(F.array_intersect(F.col("N"), F.col("P")), F.array().cast("array<bigint>")).alias("NP"),
        )
        pivots = scored.groupBy("seed", "R", "P").agg(
            F.max_by(F.struct("NP", "w"), F.struct(F.size("NP"), F.negative("w"))).alias("_pv")
        )
        branches = pivots.select(
            "seed", "R", "P", F.array_except("P", F.col("_pv.NP")).alias("B")
        ).select("seed", "R", "P", "B", F.posexplode("B").alias("i", "w"))
        children = branches.join(local, ["seed", "w"], "left").select(
            "seed",
            F.concat("R", F.array("w")).alias("R"),
            F.array_intersect(
                F.array_except("P", F.slice("B", 1, F.col("i"))),
                F.coalesce("N", F.array().cast("array<bigint>")),
            ).alias("P"),
        ).checkpoint(eager=True)
        candidates = candidates.unionByName(children.where(F.size("P") == 0).select("seed", "R"))
        active = children.where(F.size("P") > 0)
    cand = candidates.select(F.array_sort("R").alias("members")).distinct().checkpoint(eager=True)
    return _keep_maximal(cand, pairs, deg)


def _keep_maximal(cand: DataFrame, pairs: DataFrame, deg: DataFrame) -> DataFrame:
    both = pairs.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        pairs.select(F.col("b").alias("x"), F.col("a").alias("y"))
    )
    members = cand.select("members", F.explode("members").alias("id")).join(deg, "id", "left").select(
        "members", "id", F.coalesce("deg", F.lit(0).cast("long")).alias("deg")
    )
    pick = members.groupBy("members").agg(F.min(F.struct("deg", "id")).alias("_w")).select(
        "members", F.col("_w.id").alias("w")
    )
    outside = pick.join(both.withColumnRenamed("x", "w"), "w").where(
        ~F.array_contains("members", F.col("y"))
    ).select("members", "w", F.col("y").alias("ext"))
    others = outside.select("members", "w", "ext", F.explode("members").alias("m")).where(F.col("m") != F.col("w"))
    hits = others.join(both.select(F.col("x").alias("ext"), F.col("y").alias("m")), ["ext", "m"], "left_semi")
    hit_counts = hits.groupBy("members", "ext").agg(F.count("*").alias("_h"))
    extenders = outside.join(hit_counts, ["members", "ext"], "left").where(
        F.coalesce("_h", F.lit(0)) == F.size("members") - 1
    ).select("members").distinct()
    return cand.join(extenders, "members", "left_anti").select(
        "members", F.size("members").cast("int").alias("size")
    )


def maximum_cliques(cliques: DataFrame) -> DataFrame:
    """The maximal cliques of the greatest size."""
    largest = cliques.select(F.max("size")).scalar()
    return cliques.where(F.col("size") == largest)


# ---------------------------------------------------------------- connected sets


def connected_sets(graph: Graph, max_size: int | None = None) -> DataFrame:
    """Every vertex set of two or more whose induced subgraph is weakly connected:
    ``(members)`` as sorted id arrays.

    Sets grow by one neighbour of a member per round, so only connected sets are formed.
    The number of such sets is exponential in general; ``max_size`` bounds the set size where
    that is part of the question asked.
    """
    checkpoint_root(graph.vertices.sparkSession)
    pairs = simple_undirected(graph.edges)
    both = pairs.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        pairs.select(F.col("b").alias("x"), F.col("a").alias("y"))
    ).checkpoint(eager=True)
    level = pairs.select(F.array("a", "b").alias("members")).checkpoint(eager=True)
    out = level
    size = 2
    while max_size is None or size < max_size:
        grown = (
            level.select("members", F.explode("members").alias("x"))
            .join(both, "x")
            .where(~F.array_contains("members", F.col("y")))
            .select(F.array_sort(F.concat("members", F.array("y"))).alias("members"))
            .distinct()
            .checkpoint(eager=True)
        )
        if grown.isEmpty():
            break
        out = out.unionByName(grown)
        level = grown
        size += 1
    return out


def score_sets(graph: Graph, sets: DataFrame) -> DataFrame:
    """Score vertex sets like components: k, m_color, and type densities of the edges inside.

    Membership is a table ``(members, id)``; an edge is inside a set when both ends are, found
    by two joins on ``(members, end)``.
    """
    membership = sets.select("members", F.explode("members").alias("id"))
    sizes = membership.join(graph.vertices, "id").groupBy("members").agg(
        F.count("*").alias("k"), F.count_distinct("program").alias("m_color")
    )
    inside = (
        graph.edges.join(membership.withColumnRenamed("id", "src"), "src")
        .join(membership.withColumnRenamed("id", "dst"), ["members", "dst"])
    )
    counts = inside.groupBy("members").agg(
        *[F.count_if(F.col("type") == F.lit(t)).alias(f"n_{t}") for t in ("parametric", "subtyping", "overloading", "none")]
    )
    zero = F.lit(0).cast("long")

    def dens(c: str) -> Column:
        return F.try_divide(F.lit(2.0) * F.coalesce(F.col(c), zero), (F.col("k") * (F.col("k") - 1)).cast("double"))

    return sizes.join(counts, "members", "left").select(
        "members", "k", "m_color",
        dens("n_parametric").alias("ps"), dens("n_subtyping").alias("ss"),
        dens("n_overloading").alias("os"), dens("n_none").alias("ns"),
    )
