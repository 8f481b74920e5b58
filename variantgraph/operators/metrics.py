"""Similarity of components and variability of programs.

A component's similarity degree is the number of programs it spans (its colours) and, for
each relation type, the density 2 * edges / (k * (k - 1)). A program's variability degrees
add up the typed degrees of its classes whose component spans at least ``m`` programs, per
class of the program; its share of product-specific classes counts classes alone in their
program or related to other programs only by untyped relations.

Everything is computed for all components and all programs at once: one components run, then
a fixed number of joins and aggregations. Per-program aggregates use partial aggregation, so
a program holding a large share of the classes does not load one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantgraph.functions.labels import is_not_none_type
from variantgraph.operators.components import (
    component_edge_counts,
    component_labels,
    component_sizes,
)
from variantgraph.operators.graph import Graph, typed_degree_counts
from variantgraph.operators.ordering import number_rows
from variantgraph.operators.skew import rekeyed


def density(n_edges: str, k: str = "k") -> Column:
    """2 * n / (k * (k - 1)); null for a single vertex."""
    return F.try_divide(F.lit(2.0) * F.col(n_edges), (F.col(k) * (F.col(k) - 1)).cast("double"))


def similarity_degree(graph: Graph, labels: DataFrame) -> DataFrame:
    """Per component: k, m_color and the four type densities (ps, ss, os, ns)."""
    sizes = component_sizes(graph, labels)
    counts = component_edge_counts(graph, labels)
    zero = F.lit(0).cast("long")
    joined = sizes.join(counts, "component", "left").select(
        "component", "k", "m_color",
        *[F.coalesce(c, zero).alias(c) for c in ("n_edges", "n_parametric", "n_subtyping", "n_overloading", "n_none")],
    )
    return joined.select(
        F.col("component").alias("group_id"), "k", "m_color",
        density("n_parametric").alias("ps"), density("n_subtyping").alias("ss"),
        density("n_overloading").alias("os"), density("n_none").alias("ns"),
        "n_edges", "n_parametric", "n_subtyping", "n_overloading", "n_none",
    )


def subgraph_summary(graph: Graph, labels: DataFrame) -> DataFrame:
    """Per component: its edges as one text, ``Edge(src,dst,type)`` sorted by src, dst, type."""
    placed = graph.edges.join(labels.withColumnRenamed("id", "src"), "src")
    listed = placed.groupBy("component").agg(
        F.array_sort(F.collect_list(F.struct("src", "dst", "type"))).alias("_e")
    )
    text = F.array_join(
        F.transform(
            "_e",
            lambda e: F.concat(
                F.lit("Edge("), e["src"].cast("string"), F.lit(","), e["dst"].cast("string"), F.lit(","),
                F.coalesce(e["type"], F.lit("null")), F.lit(")"),
            ),
        ),
        "",
    )
    all_groups = labels.select("component").distinct()
    return all_groups.join(listed.select("component", text.alias("edges")), "component", "left").select(
        F.col("component").alias("group_id"), F.coalesce("edges", F.lit("")).alias("edges")
    )


# ---------------------------------------------------------------- variability


def class_profile(graph: Graph, component_edges: DataFrame | None = None,
                  labels: DataFrame | None = None) -> DataFrame:
    """Per vertex: program, class, component, colours of the component and typed degrees.

    Components run over ``component_edges`` (default: all edges) unless ``labels`` are given;
    degrees count all edges.
    """
    if labels is None:
        labels = component_labels(graph.vertices, graph.edges if component_edges is None else component_edges)
    colours = labels.join(graph.vertices, "id").groupBy("component").agg(
        F.count_distinct("program").alias("colors")
    )
    degrees = typed_degree_counts(graph.edges)
    zero = F.lit(0).cast("long")
    return (
        graph.vertices.join(labels, "id")
        .join(rekeyed(colours, "component"), "component")
        .join(degrees, "id", "left")
        .select(
            "id", "program", "class", "component", "colors",
            *[F.coalesce(c, zero).alias(c) for c in ("n_parametric", "n_subtyping", "n_overloading")],
        )
    )


def _untyped(profile_cols=("n_parametric", "n_subtyping", "n_overloading")) -> Column:
    return (F.col(profile_cols[0]) == 0) & (F.col(profile_cols[1]) == 0) & (F.col(profile_cols[2]) == 0)


def variability_from_profile(
    profile: DataFrame, m: int | Column = 2, alone_at_most_one: bool = False, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """``(program, k, pv, sv, ov, psv)`` from a class profile, for minimum span ``m``."""
    qualifies = F.col("colors") >= (m if isinstance(m, Column) else F.lit(m))
    alone = (F.col("colors") <= 1) if alone_at_most_one else (F.col("colors") == 1)
    specific = alone | (qualifies & _untyped())

    def q_sum(c):
        return F.sum(F.when(qualifies, F.col(c)).otherwise(F.lit(0)))

    agg = profile.groupBy(*extra_keys, "program").agg(
        F.count("*").alias("k"),
        q_sum("n_parametric").alias("_p"),
        q_sum("n_subtyping").alias("_s"),
        q_sum("n_overloading").alias("_o"),
        F.count_if(specific).alias("_spec"),
    )
    k = F.col("k").cast("double")
    return agg.select(
        *extra_keys, "program", "k",
        (F.col("_p") / k).alias("pv"), (F.col("_s") / k).alias("sv"),
        (F.col("_o") / k).alias("ov"), (F.col("_spec") / k).alias("psv"),
    )


def typed_component_labels(graph: Graph) -> DataFrame:
    """Component labels over the edges not typed exactly 'none'."""
    return component_labels(graph.vertices, graph.edges.where(is_not_none_type("type")))


def variability_degree(graph: Graph, m: int = 2, none_connects: bool = False,
                       labels: DataFrame | None = None) -> DataFrame:
    """Per program of the graph: k, pv, sv, ov, psv.

    Components run over edges not typed exactly 'none', unless ``none_connects``; precomputed
    ``labels`` may be passed instead.
    """
    if labels is None:
        labels = component_labels(graph.vertices, graph.edges) if none_connects else typed_component_labels(graph)
    return variability_from_profile(class_profile(graph, labels=labels), m)


def variability_by_min_span(graph: Graph, spans: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Variability for several minimum spans in one aggregation (profile rows exploded by m)."""
    profile = class_profile(graph, graph.edges.where(is_not_none_type("type")))
    spread = profile.withColumn("m", F.explode(F.array(*[F.lit(int(s)) for s in spans])))
    return variability_from_profile(spread, F.col("m"), extra_keys=["m"]).select(
        "m", "program", "k", "pv", "sv", "ov", "psv"
    )


def specific_classes(graph: Graph, m: int = 2) -> DataFrame:
    """The classes counted in psv, with the reason: 'alone' or 'untyped'."""
    profile = class_profile(graph, graph.edges.where(is_not_none_type("type")))
    reason = (
        F.when(F.col("colors") == 1, F.lit("alone"))
        .when((F.col("colors") >= m) & _untyped(), F.lit("untyped"))
    )
    return profile.select("program", "class", reason.alias("reason")).where(F.col("reason").isNotNull())


def component_scores(graph: Graph, labels: DataFrame) -> DataFrame:
    """Per component: k, m_color, ps, ss, os and its name, the least (program, class)."""
    scores = similarity_degree(graph, labels)
    names = labels.join(graph.vertices, "id").groupBy("component").agg(
        F.min(F.struct("program", "class")).alias("_n")
    )
    return scores.join(names.withColumnRenamed("component", "group_id"), "group_id").select(
        "group_id", F.col("_n.program").alias("comp_program"), F.col("_n.class").alias("comp_class"),
        "k", "m_color", "ps", "ss", "os",
    )


def m_color_components(graph: Graph, m: int = 2, labels: DataFrame | None = None) -> DataFrame:
    """Every class whose component (over non-'none' edges) spans at least ``m`` programs,
    with the component's name and scores."""
    typed = graph.edges.where(is_not_none_type("type"))
    if labels is None:
        labels = component_labels(graph.vertices, typed)
    scores = component_scores(graph.with_edges(typed), labels).where(F.col("m_color") >= m)
    return (
        graph.vertices.join(labels, "id")
        .join(rekeyed(scores.withColumnRenamed("group_id", "component"), "component"), "component")
        .select("program", "class", "comp_program", "comp_class", "k", "m_color", "ps", "ss", "os")
    )


def rank_by_similarity(qualifying: DataFrame) -> DataFrame:
    """Number each program's qualifying classes by ps, ss, os ascending (nulls first), then class."""
    order = [F.col(c).asc_nulls_first() for c in ("ps", "ss", "os", "class")]
    ranked = number_rows(qualifying.select("program", "class", "ps", "ss", "os"), order,
                         group_by=["program"], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def variability_report_rows(graph: Graph, m: int = 2) -> DataFrame:
    """One row per (program, qualifying class) with the program's degrees and the class's
    component scores and rank; a program without qualifying classes gets one row of nulls."""
    labels = typed_component_labels(graph)
    degrees = variability_degree(graph, m, labels=labels)
    qualifying = m_color_components(graph, m, labels=labels)
    ranked = rank_by_similarity(qualifying).join(
        qualifying.select("program", "class", "m_color"), ["program", "class"]
    )
    n_q = qualifying.groupBy("program").agg(F.count("*").alias("n_qualifying"))
    head = degrees.join(n_q, "program", "left").select(
        "program", "k", "pv", "sv", "ov", "psv",
        F.coalesce("n_qualifying", F.lit(0).cast("long")).alias("n_qualifying"),
    )
    return head.join(ranked, "program", "left").select(
        "program", "k", "pv", "sv", "ov", "psv", "n_qualifying",
        "class", "rank", "m_color", "ps", "ss", "os",
    )


def variability_report(graph: Graph, m: int = 2) -> DataFrame:
    """One row per program: degrees, number of qualifying classes and those classes in rank order."""
    rows = variability_report_rows(graph, m)
    listed = rows.groupBy("program", "k", "pv", "sv", "ov", "psv", "n_qualifying").agg(
        F.array_sort(F.collect_list(F.when(F.col("class").isNotNull(), F.struct("rank", "class")))).alias("_c")
    )
    return listed.select(
        "program", "k", "pv", "sv", "ov", "psv", "n_qualifying",
        F.transform("_c", lambda s: s["class"]).alias("classes"),
    )


def component_size_distribution(graph: Graph) -> DataFrame:
    """How many components (over non-'none' edges) have each (k, m_color)."""
    labels = component_labels(graph.vertices, graph.edges.where(is_not_none_type("type")))
    return component_sizes(graph, labels).groupBy("k", "m_color").agg(F.count("*").alias("n_components"))


def program_overlap(graph: Graph) -> DataFrame:
    """Per ordered program pair with a typed relation: how many classes of each side take part
    in a typed (not 'none') relation to the other side, and that count as a share of the side's
    classes. Shows how much of one product is reused by, or specialised in, another."""
    typed = graph.edges.where(is_not_none_type("type"))
    names = graph.vertices.select("id", "program")
    ends = (
        typed.join(names.select(F.col("id").alias("src"), F.col("program").alias("program1")), "src")
        .join(names.select(F.col("id").alias("dst"), F.col("program").alias("program2")), "dst")
    )
    pairs = ends.groupBy("program1", "program2").agg(
        F.count_distinct("src").alias("n_classes1"),
        F.count_distinct("dst").alias("n_classes2"),
        F.count("*").alias("n_relations"),
    )
    sizes = names.groupBy("program").agg(F.count("*").alias("k"))
    k1 = sizes.select(F.col("program").alias("program1"), F.col("k").alias("k1"))
    k2 = sizes.select(F.col("program").alias("program2"), F.col("k").alias("k2"))
    return pairs.join(k1, "program1").join(k2, "program2").select(
        "program1", "program2", "n_relations", "n_classes1", "n_classes2",
        (F.col("n_classes1") / F.col("k1")).alias("share1"),
        (F.col("n_classes2") / F.col("k2")).alias("share2"),
    )


def class_spread(graph: Graph) -> DataFrame:
    """Per class name: the programs holding it, the programs where it takes part in a typed
    relation to the same class name in another program, and the number of such relations.
    Class names held and linked across many programs are the product line's shared core."""
    typed = graph.edges.where(is_not_none_type("type"))
    names = graph.vertices.select("id", "program", "class")
    same_name = (
        typed.join(names.select(F.col("id").alias("src"), F.col("program").alias("p1"), F.col("class").alias("c1")), "src")
        .join(names.select(F.col("id").alias("dst"), F.col("program").alias("p2"), F.col("class").alias("c2")), "dst")
        .where((F.col("c1") == F.col("c2")) & (F.col("p1") != F.col("p2")))
    )
    linked = same_name.select(
        F.col("c1").alias("class"),
        F.explode(F.array(F.struct(F.col("p1").alias("program"), F.lit(1).alias("r")),
                          F.struct(F.col("p2").alias("program"), F.lit(0).alias("r")))).alias("_e"),
    ).groupBy("class").agg(
        F.count_distinct("_e.program").alias("n_linked_programs"),
        F.sum("_e.r").cast("long").alias("n_relations"),
    )
    held = names.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.count_distinct("program").alias("n_programs")
    )
    zero = F.lit(0).cast("long")
    return held.join(linked, "class", "left").select(
        "class", "n_programs",
        F.coalesce("n_linked_programs", zero).alias("n_linked_programs"),
        F.coalesce("n_relations", zero).alias("n_relations"),
    )


def program_blocks(graph: Graph) -> DataFrame:
    """``(id, program, class, component, programs)``: every class with the programs its component spans.

    Components run over edges not typed exactly 'none'. A list holds each program once at most.
    """
    placed = graph.vertices.join(typed_component_labels(graph), "id")
    spans = placed.groupBy("component").agg(F.array_sort(F.collect_set("program")).alias("programs"))
    return placed.join(rekeyed(spans, "component"), "component").select("id", "program", "class", "component", "programs")


def sharing_blocks(graph: Graph, blocks: DataFrame) -> DataFrame:
    """Per set of programs: the components that span exactly these, their classes and typed edges.

    ``blocks`` is the table of :func:`program_blocks`.
    """
    counts = component_edge_counts(graph, blocks.select("id", "component"))
    kinds = ("n_parametric", "n_subtyping", "n_overloading")
    families = blocks.groupBy("component", "programs").agg(F.count("*").alias("k")).join(counts, "component", "left")
    return families.groupBy("programs").agg(
        F.count("*").alias("n_families"), F.sum("k").alias("n_classes"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in kinds],
    )
