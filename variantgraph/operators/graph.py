"""Class graphs as a pair of DataFrames, and the operators that read or reshape them.

A graph is ``vertices(id, program, class)`` and ``edges(src, dst, type)``: a directed
multigraph. Parallel, reversed and self edges are kept; operators that need a simple
undirected graph say so and derive it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantgraph.functions.ids import distinct_keys_with_ids, key_id
from variantgraph.functions.labels import (
    OVERLOADING_TYPE,
    PARAMETRIC,
    RELATION_TYPES,
    SUBTYPING,
    is_not_none_type,
)
from variantgraph.operators.skew import rekeyed
from variantgraph.session import checkpoint_root
from variantgraph.sources.tables import exports_as_relations, usable_exports


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices(id, program, class)``, ``edges(src, dst, type)``."""

    vertices: DataFrame
    edges: DataFrame

    def with_edges(self, edges: DataFrame) -> "Graph":
        return Graph(self.vertices, edges)

    def checkpointed(self) -> "Graph":
        """The same graph with both tables written to the shared checkpoint folder, so that
        iterative operators and the joins after them read them instead of recomputing them."""
        checkpoint_root(self.vertices.sparkSession)
        return Graph(self.vertices.checkpoint(eager=True), self.edges.checkpoint(eager=True))


def graph_from_tables(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per vertex id: repeated ids keep their least (program, class), nulls lowest;
    edge endpoints without a vertex row are added with null attributes.

    Returns ``(id, program, class, in_vertices)``.
    """
    listed = (
        vertices.groupBy("id")
        .agg(F.min(F.struct("program", "class")).alias("_a"))
        .select("id", F.col("_a.program").alias("program"), F.col("_a.class").alias("class"))
    )
    endpoints = (
        edges.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("id")).distinct()
    )
    missing = endpoints.join(listed, "id", "left_anti")
    return listed.withColumn("in_vertices", F.lit(True)).unionByName(
        missing.select(
            "id",
            F.lit(None).cast("string").alias("program"),
            F.lit(None).cast("string").alias("class"),
            F.lit(False).alias("in_vertices"),
        )
    )


def class_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """The class graph of a vertex table and an edge table (see :func:`graph_from_tables`)."""
    v = graph_from_tables(vertices, edges).select("id", "program", "class")
    return Graph(v, edges.select("src", "dst", "type"))


# ---------------------------------------------------------------- relation graph


def relation_vertices(exports: DataFrame) -> DataFrame:
    """Distinct (program, class) on either side of the usable relation rows."""
    return _sides(exports_as_relations(usable_exports(exports))).distinct()


def _sides(relations: DataFrame) -> DataFrame:
    both = F.explode(
        F.array(
            F.struct(F.col("program1").alias("program"), F.col("class1").alias("class")),
            F.struct(F.col("program2").alias("program"), F.col("class2").alias("class")),
        )
    )
    return relations.select(both.alias("_s")).select("_s.program", "_s.class")


def vertex_ids(exports: DataFrame) -> DataFrame:
    """Every class of the relation graph with its 64-bit id; a collision fails the job."""
    return distinct_keys_with_ids(_sides(exports_as_relations(usable_exports(exports))), ["program", "class"])


def relation_edges(exports: DataFrame) -> DataFrame:
    """One directed typed edge per usable relation row, 'none' rows included."""
    return usable_exports(exports).select(
        F.col("prog1").alias("src_program"),
        F.col("class1").alias("src_class"),
        F.col("prog2").alias("dst_program"),
        F.col("class2").alias("dst_class"),
        "type",
    )


def graph_of_relations(relations: DataFrame) -> Graph:
    """The graph of a relation table: a vertex per (program, class) on either side, an edge per
    row from (program1, class1) to (program2, class2) labelled with its type.

    Edge ids are computed from the keys directly, so no join is needed; the vertex table
    carries the collision check.
    """
    return Graph(relation_classes(relations), relation_links(relations))


def relation_classes(relations: DataFrame) -> DataFrame:
    """``(id, program, class)`` of every class on either side of the relations."""
    return distinct_keys_with_ids(_sides(relations), ["program", "class"]).select("id", "program", "class")


def relation_links(relations: DataFrame) -> DataFrame:
    """``(src, dst, type)`` of every relation."""
    return relations.select(
        key_id("program1", "class1").alias("src"), key_id("program2", "class2").alias("dst"), "type"
    )


def relation_graph(exports: DataFrame) -> Graph:
    """The graph of the usable rows of exported relation files."""
    return graph_of_relations(exports_as_relations(usable_exports(exports)))


def vertex_degrees(graph: Graph) -> DataFrame:
    """Per vertex: edges leaving it and entering it; parallel edges each count, a self-loop in both."""
    ends = graph.edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("_e")
    ).select("_e.*")
    counts = ends.groupBy("id").agg(
        F.sum("o").cast("long").alias("n_out"), F.sum("i").cast("long").alias("n_in")
    )
    return graph.vertices.join(counts, "id", "left").select(
        "id", "program", "class",
        F.coalesce("n_out", F.lit(0).cast("long")).alias("n_out"),
        F.coalesce("n_in", F.lit(0).cast("long")).alias("n_in"),
    )


def relation_graph_degrees(exports: DataFrame) -> DataFrame:
    """Each vertex of the relation graph with its outgoing and incoming edge counts."""
    return vertex_degrees(relation_graph(exports)).select("program", "class", "n_out", "n_in")


def relation_graph_program_summary(graph: Graph) -> DataFrame:
    """Per program: vertices, out edges, in edges and typed out edges."""
    typed_out = graph.edges.where(is_not_none_type("type")).groupBy("src").agg(
        F.count("*").alias("n_typed")
    )
    per_vertex = vertex_degrees(graph).join(
        typed_out.withColumnRenamed("src", "id"), "id", "left"
    )
    return per_vertex.groupBy("program").agg(
        F.count("*").alias("n_vertices"),
        F.sum("n_out").cast("long").alias("n_out_edges"),
        F.sum("n_in").cast("long").alias("n_in_edges"),
        F.coalesce(F.sum("n_typed"), F.lit(0)).cast("long").alias("n_typed_out"),
    )


# ---------------------------------------------------------------- joins and filters


def triplets(graph: Graph) -> DataFrame:
    """Every edge with the program and class of both endpoints (null for unknown ends)."""
    src = graph.vertices.select(
        F.col("id").alias("src"), F.col("program").alias("src_program"), F.col("class").alias("src_class")
    )
    dst = graph.vertices.select(
        F.col("id").alias("dst"), F.col("program").alias("dst_program"), F.col("class").alias("dst_class")
    )
    return graph.edges.join(rekeyed(src, "src"), "src", "left").join(rekeyed(dst, "dst"), "dst", "left").select(
        "src", "dst", "type", "src_program", "src_class", "dst_program", "dst_class"
    )


def join_vertex_attrs(graph: Graph, values: DataFrame, value_col: str) -> DataFrame:
    """Attach an optional value (``values(id, value_col)``) to every vertex; missing is null."""
    return graph.vertices.join(values.select("id", value_col), "id", "left")


def out_degree(graph: Graph) -> DataFrame:
    """``(id, n_out)`` for vertices with at least one outgoing edge."""
    return graph.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n_out"))


def subgraph_by_edge(graph: Graph, condition: Column) -> DataFrame:
    """Edges passing a test that may read ``type``, ``src_program`` and the other endpoint
    attributes of :func:`triplets`. Vertices are not removed."""
    return triplets(graph).where(condition).select("src", "dst", "type")


def typed_between(src_program: str, dst_program: str) -> Column:
    """Edge test: not exactly 'none', from a vertex of one program to one of another."""
    return (
        is_not_none_type("type")
        & (F.col("src_program") == F.lit(src_program))
        & (F.col("dst_program") == F.lit(dst_program))
    )


def subgraph_by_vertex(graph: Graph, condition: Column) -> Graph:
    """Induced subgraph: the vertices passing ``condition`` and edges with both ends among them."""
    kept = graph.vertices.where(condition)
    ids = rekeyed(kept.select("id"), "id")
    edges = graph.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return Graph(kept, edges.select("src", "dst", "type"))


def program_classes(graph: Graph, program: str) -> DataFrame:
    """The vertices of one program: ``(id, class)``."""
    return graph.vertices.where(F.col("program") == F.lit(program)).select("id", "class")


# ---------------------------------------------------------------- per-vertex aggregates


def incident_edges(edges: DataFrame) -> DataFrame:
    """``(id, type)`` once per edge end; a self-loop gives one row."""
    return edges.select(
        F.explode(F.array_distinct(F.array(F.col("src"), F.col("dst")))).alias("id"), "type"
    )


def typed_degree_counts(edges: DataFrame) -> DataFrame:
    """``(id, n_parametric, n_subtyping, n_overloading)`` for vertices touched by an edge."""
    return incident_edges(edges).groupBy("id").agg(
        F.count_if(F.col("type") == F.lit(PARAMETRIC)).alias("n_parametric"),
        F.count_if(F.col("type") == F.lit(SUBTYPING)).alias("n_subtyping"),
        F.count_if(F.col("type") == F.lit(OVERLOADING_TYPE)).alias("n_overloading"),
    )


def typed_degrees(graph: Graph) -> DataFrame:
    """Per vertex, incident edges of each typed relation in either direction; zeros when none."""
    counts = typed_degree_counts(graph.edges)
    zero = F.lit(0).cast("long")
    return graph.vertices.select("id").join(counts, "id", "left").select(
        "id",
        F.coalesce("n_parametric", zero).alias("n_parametric"),
        F.coalesce("n_subtyping", zero).alias("n_subtyping"),
        F.coalesce("n_overloading", zero).alias("n_overloading"),
    )


def undirected_pairs(edges: DataFrame, keep_self_loops: bool = True) -> DataFrame:
    """``(id, nbr)`` in both directions, each pair once."""
    e = edges if keep_self_loops else edges.where(F.col("src") != F.col("dst"))
    both = e.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr")),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr")),
            )
        ).alias("_p")
    ).select("_p.id", "_p.nbr")
    return both.distinct()


def neighbors(graph: Graph) -> DataFrame:
    """Per vertex, its distinct neighbors in either direction, ascending; empty when isolated."""
    lists = undirected_pairs(graph.edges).groupBy("id").agg(
        F.array_sort(F.collect_list("nbr")).alias("neighbors")
    )
    return graph.vertices.select("id").join(lists, "id", "left").select(
        "id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")
    )


def graph_integrity_check(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row of structural fault counts of a raw vertex table and edge table.

    Each count is its own aggregate; they are combined as scalar subqueries, so no join.
    """
    spark = vertices.sparkSession
    per_id = vertices.groupBy("id").agg(
        F.min(F.struct("program", "class")).alias("_lo"), F.max(F.struct("program", "class")).alias("_hi")
    )
    ids = rekeyed(vertices.select("id").distinct(), "id")
    dangling = (
        edges.join(ids.withColumnRenamed("id", "src").withColumn("_s", F.lit(1)), "src", "left")
        .join(ids.withColumnRenamed("id", "dst").withColumn("_d", F.lit(1)), "dst", "left")
        .where(F.col("_s").isNull() | F.col("_d").isNull())
    )
    repeats = edges.groupBy("src", "dst", "type").agg(F.count("*").alias("_c"))

    def scalar(df: DataFrame, expr: Column):
        return df.select(expr).scalar()

    return spark.range(1).select(
        scalar(vertices, F.count("*")).alias("n_vertex_rows"),
        scalar(per_id, F.count("*")).alias("n_ids"),
        scalar(per_id, F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi")))).alias("n_conflicting_ids"),
        scalar(edges, F.count("*")).alias("n_edges"),
        scalar(dangling, F.count("*")).alias("n_dangling"),
        scalar(edges, F.count_if(F.col("src") == F.col("dst"))).alias("n_self_loops"),
        scalar(repeats, F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long")).alias("n_repeated_edges"),
        scalar(
            edges, F.count_if(F.col("type").isNull() | ~F.col("type").isin(*RELATION_TYPES))
        ).alias("n_unknown_type"),
    )
