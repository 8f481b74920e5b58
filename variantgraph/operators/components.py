"""Weak connected components and the operators built on them.

Components use the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). The edge set is rewritten each
round until every component is a star around its least id; that needs O(log^2 n) rounds, not
the graph's diameter as label propagation would. Each round is a few aggregations and joins
on the edge table, and is checkpointed into the session's shared checkpoint folder so lineage
stays short and a lost executor only repeats the current round. A hub with many neighbours is
a skewed join key: its minimum is partially aggregated, and its join is one that adaptive
execution can split (see ``skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.functions.ids import nullable_key_id
from variantgraph.operators.graph import Graph
from variantgraph.operators.mining import oriented
from variantgraph.operators.ordering import number_rows
from variantgraph.operators.skew import rekeyed
from variantgraph.session import checkpoint_root


def _star_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected simple edges as ``(hi, lo)`` with hi > lo."""
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .distinct()
    )


# Both steps de-duplicate on the whole pair, so a hub's edges spread over all tasks; the
# per-vertex minima are map-side combined, and the joins on a hub key are split by adaptive
# skew handling. Keeping the edges partitioned on one end would save an exchange per step but
# put every edge of a hub into one task.


def _large_star(e: DataFrame) -> DataFrame:
    # Each vertex's least neighbour-or-self; every larger neighbour is re-linked to it.
    least = e.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "lo")
    # Pairs can come out several times; the small star that follows drops repeats.
    return e.join(rekeyed(least, "lo"), "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo"))


def _small_star(e: DataFrame) -> DataFrame:
    # Each vertex and its smaller neighbours are linked to the least of them.
    least = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(rekeyed(least, "hi"), "hi")
    leaves = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centres = least.select("hi", F.col("m").alias("lo"))
    return leaves.unionByName(centres).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one smaller neighbour and that one has none."""
    ends = F.explode(F.array(F.struct(F.col("hi").alias("id"), F.lit(2).alias("as")), F.struct(F.col("lo").alias("id"), F.lit(1).alias("as"))))
    # 2 for each smaller neighbour, and 1 more if it is itself one.
    weight = F.sum(F.when(F.col("as") == 2, 2).otherwise(0)) + F.max(F.when(F.col("as") == 1, 1).otherwise(0))
    return e.select(ends.alias("v")).select("v.*").groupBy("id").agg(weight.alias("w")).where("w > 2").isEmpty()


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: every node id labelled with the least id of its weak component.

    ``nodes`` has a column ``id``, each id once; ``edges`` has ``src`` and ``dst`` (direction
    ignored). Edge endpoints must be nodes. Rounds go on until every component is a star.
    """
    checkpoint_root(nodes.sparkSession)
    # The first round reads the edges directly; every round's result is written.
    e = _small_star(_large_star(_star_edges(edges))).checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    parent = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return nodes.select("id").join(parent, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def connected_components(graph: Graph, edges: DataFrame | None = None) -> DataFrame:
    """``(id, component)`` over the graph's edges, or over ``edges`` if given."""
    return component_labels(graph.vertices, graph.edges if edges is None else edges)


def component_sizes(graph: Graph, labels: DataFrame) -> DataFrame:
    """Per component: ``k`` vertices and ``m_color`` distinct non-null programs."""
    return labels.join(graph.vertices, "id").groupBy("component").agg(
        F.count("*").alias("k"), F.count_distinct("program").alias("m_color")
    )


def component_edge_counts(graph: Graph, labels: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Per component: its edges, by type. Both ends of an edge share a label, so one join."""
    e = graph.edges if edges is None else edges
    placed = e.join(rekeyed(labels.withColumnRenamed("id", "src"), "src"), "src")
    return placed.groupBy("component").agg(
        F.count("*").alias("n_edges"),
        F.count_if(F.col("type") == F.lit("parametric")).alias("n_parametric"),
        F.count_if(F.col("type") == F.lit("subtyping")).alias("n_subtyping"),
        F.count_if(F.col("type") == F.lit("overloading")).alias("n_overloading"),
        F.count_if(F.col("type") == F.lit("none")).alias("n_none"),
    )


def component_of_vertex(graph: Graph, labels: DataFrame, seeds: DataFrame) -> DataFrame:
    """For each seed id that is a vertex: its component label, vertex and edge counts."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("n_vertices"))
    edge_counts = component_edge_counts(graph, labels).select("component", "n_edges")
    seeded = seeds.select(F.col("seed").alias("id")).distinct().join(labels, "id")
    return (
        seeded.join(sizes, "component")
        .join(edge_counts, "component", "left")
        .select(
            F.col("id").alias("seed"), "component", "n_vertices",
            F.coalesce("n_edges", F.lit(0).cast("long")).alias("n_edges"),
        )
    )


def component_by_id(labels: DataFrame, requested: DataFrame) -> DataFrame:
    """``(label, id)`` members of each requested id that is a component label."""
    wanted = requested.select(F.col("label").alias("component")).distinct()
    return labels.join(wanted, "component", "left_semi").select(F.col("component").alias("label"), "id")


def ego_network(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Per seed vertex: members (itself and its neighbours either way) and edges among them.

    Membership is a table ``(seed, id)``. Parallel edges are counted per vertex pair first, and each
    pair looks up the seeds around its end with fewer neighbours, then whether the other end is a
    member too. So the many edges of a hub never meet all seeds around that hub.
    """
    seed_ids = seeds.select(F.col("seed").alias("id")).distinct().join(graph.vertices.select("id"), "id", "left_semi")
    seed_ids = seed_ids.withColumnRenamed("id", "seed")
    pairs = graph.edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count("*").alias("n")
    ).checkpoint(eager=True)
    linked = pairs.where("a <> b")
    around = linked.select("a", "b").unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
    members = (
        seed_ids.join(around, seed_ids["seed"] == around["a"]).select("seed", F.col("b").alias("id"))
        .unionByName(seed_ids.select("seed", F.col("seed").alias("id")))
        .checkpoint(eager=True)
    )
    n_members = members.groupBy("seed").agg(F.count("*").alias("n_members"))
    forward, _ = oriented(linked)
    near = members.select("seed", F.col("id").alias("u"))
    half = forward.join(near, "u").select("seed", "v", "n")
    inside = half.join(members.withColumnRenamed("id", "v"), ["seed", "v"]).select("seed", "n")
    loops = pairs.where("a = b").join(near, F.col("a") == F.col("u")).select("seed", "n")
    n_edges = inside.unionByName(loops).groupBy("seed").agg(F.sum("n").alias("n_edges"))
    return n_members.join(n_edges, "seed", "left").select(
        "seed", "n_members", F.coalesce("n_edges", F.lit(0).cast("long")).alias("n_edges")
    )


def is_connected(graph: Graph, labels_within_groups: DataFrame, group_col: str = "program") -> DataFrame:
    """Per group of vertices: true when its induced subgraph has an edge and one component.

    ``labels_within_groups`` are component labels computed over edges inside groups only.
    """
    per_group = graph.vertices.where(F.col(group_col).isNotNull()).join(labels_within_groups, "id")
    ids = graph.vertices.where(F.col(group_col).isNotNull()).select("id", group_col)
    inner = (
        graph.edges.join(ids.withColumnRenamed("id", "src"), "src")
        .join(ids.select(F.col("id").alias("dst"), F.col(group_col).alias("_g2")), "dst")
        .where(F.col(group_col) == F.col("_g2"))
        .groupBy(group_col)
        .agg(F.count("*").alias("_n_edges"))
    )
    stats = per_group.groupBy(group_col).agg(F.count_distinct("component").alias("_n_comp"))
    return stats.join(inner, group_col, "left").select(
        group_col,
        ((F.col("_n_comp") == 1) & (F.coalesce("_n_edges", F.lit(0)) > 0)).alias("connected"),
    )


def edges_within_groups(graph: Graph, group_col: str = "program") -> DataFrame:
    """Edges whose two ends are vertices of the same non-null group."""
    ids = graph.vertices.where(F.col(group_col).isNotNull()).select("id", group_col)
    return (
        graph.edges.join(ids.withColumnRenamed("id", "src"), "src")
        .join(ids.select(F.col("id").alias("dst"), F.col(group_col).alias("_g2")), "dst")
        .where(F.col(group_col) == F.col("_g2"))
        .select("src", "dst", "type")
    )


# ---------------------------------------------------------------- link tables


def link_groups(links: DataFrame, left: str = "node_l", right: str = "node_r") -> DataFrame:
    """``(node, group_id)`` for a two-column link table; null is an item of its own.

    Groups are numbered 1..n by their least item (null lowest, text by code point). Items get
    64-bit ids (a collision fails the job), components run on the ids, and the numbering is
    a distributed ordering of one row per group.
    """
    items = (
        links.select(F.explode(F.array(F.col(left), F.col(right))).alias("node"))
        .select("node", nullable_key_id("node").alias("id"))
    )
    keyed = items.groupBy("id").agg(
        F.min(F.struct(F.col("node").isNotNull().alias("_present"), F.col("node"))).alias("_lo"),
        F.max(F.struct(F.col("node").isNotNull().alias("_present"), F.col("node"))).alias("_hi"),
    )
    nodes = keyed.select(
        "id",
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo"))
        .otherwise(F.raise_error(F.lit("item id collision")))
        .alias("_item"),
    ).select("id", F.col("_item.node").alias("node"), F.col("_item").alias("_order"))
    pair_edges = links.select(
        nullable_key_id(left).alias("src"), nullable_key_id(right).alias("dst")
    )
    labels = component_labels(nodes, pair_edges)
    placed = nodes.join(labels, "id")
    least = placed.groupBy("component").agg(F.min("_order").alias("_least"))
    numbered = number_rows(least, [F.col("_least").asc()], name="group_id")
    return placed.join(numbered.select("component", "group_id"), "component").select("node", "group_id")


def group_members(groups: DataFrame) -> DataFrame:
    """``(group_id, n_items, members)``: items sorted as text with null shown as NULL, comma-joined."""
    shown = groups.select("group_id", F.coalesce(F.col("node"), F.lit("NULL")).alias("_t"))
    return shown.groupBy("group_id").agg(
        F.count("*").alias("n_items"),
        F.array_join(F.array_sort(F.collect_list("_t")), ",").alias("members"),
    )
