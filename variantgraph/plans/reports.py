"""Reports over a folder of input tables.

Each function takes a SparkSession and the folder holding the parquet tables
(``method_comparisons``, ``relation_exports``, ``class_vertices``, ``class_edges``,
``link_pairs``, ``path_requests``) and returns the report as a DataFrame, without collecting it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantgraph.functions.labels import NO_RELATION, OVERLOADING_TYPE, PARAMETRIC, SUBTYPING, is_not_none_type
from variantgraph.operators import bridges
from variantgraph.operators import components as comp
from variantgraph.operators import graph as gr
from variantgraph.operators import metrics as met
from variantgraph.operators import mining as mine
from variantgraph.operators import relations as rel
from variantgraph.operators import traversal as trav
from variantgraph.sources.tables import read_table, usable_exports

# The program pair, pair of programs and program the fixed-parameter reports look at.
PAIR = ("P03", "P06")
PROGRAMS_INDUCED = ("P01", "P02")
PROGRAM_LISTED = "P05"


SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what report ``name`` returns, over tables registered as views."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "method_comparisons")


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relation_exports")


def _class_graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    return gr.class_graph(read_table(spark, data_dir, "class_vertices"), read_table(spark, data_dir, "class_edges"))


def _stored_class_graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    """The class graph written once, for reports that read it many times."""
    return _class_graph(spark, data_dir).checkpointed()


def _relation_graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    """The relation graph of the exports, written once, for reports that read it many times."""
    return gr.relation_graph(_exports(spark, data_dir)).checkpointed()


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "path_requests")


# ---------------------------------------------------------------- comparisons


def valid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison rows that carry a match label."""
    return rel.valid_matches(_comparisons(spark, data_dir))


def program_pair_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid comparison rows of the ordered pair P03 then P06."""
    return rel.program_pair_filter(_comparisons(spark, data_dir), *PAIR)


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per class pair and label."""
    return rel.match_counts(_comparisons(spark, data_dir))


def program_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordered program pairs with valid comparisons."""
    return rel.program_pairs(_comparisons(spark, data_dir))


def match_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five zero-filled label counts per class pair."""
    return rel.match_pivot(_comparisons(spark, data_dir))


def similarity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and three shares per class pair."""
    return rel.similarity_ratios(_comparisons(spark, data_dir))


def relation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation type per class pair with thresholds of 0.5."""
    return rel.relation_types(_comparisons(spark, data_dir), 0.5)


def sorted_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label match counts with their position in ascending key order."""
    return rel.sorted_matches(_comparisons(spark, data_dir))


def first_program_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten program pairs in ascending order."""
    return rel.first_program_pairs(_comparisons(spark, data_dir), 10)


def remaining_program_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program pairs after the first ten."""
    return rel.remaining_program_pairs(_comparisons(spark, data_dir), 10)


def class_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column relation table for all program pairs."""
    return rel.class_relations(_comparisons(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations per program pair and type for thresholds 0.5 to 0.9."""
    return rel.threshold_sweep(_comparisons(spark, data_dir))


def top_compared_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most compared class pairs."""
    return rel.top_compared_classes(_comparisons(spark, data_dir), 20)


def approx_distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct classes per program."""
    return rel.approx_distinct_classes(_comparisons(spark, data_dir))


def comparison_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault counts per comparison file."""
    return rel.comparison_validation(_comparisons(spark, data_dir))


# ---------------------------------------------------------------- relation graph


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the relation graph with their 64-bit ids."""
    return gr.vertex_ids(_exports(spark, data_dir))


def relation_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct classes on either side of the usable relation rows."""
    return gr.relation_vertices(_exports(spark, data_dir))


def relation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed edge per usable relation row."""
    return gr.relation_edges(_exports(spark, data_dir))


def relation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the relation graph with their out and in edge counts."""
    return gr.relation_graph_degrees(_exports(spark, data_dir))


def m_color_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes whose component spans at least two programs, with the component's scores."""
    return met.m_color_components(_relation_graph(spark, data_dir), 2)


def variability_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variability degrees per program; 'none' relations do not connect components."""
    return met.variability_degree(_relation_graph(spark, data_dir), 2)


def variability_degree_all_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variability degrees per program; 'none' relations also connect components."""
    return met.variability_degree(_relation_graph(spark, data_dir), 2, none_connects=True)


def rank_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program's qualifying classes ranked by their component's densities."""
    return met.rank_by_similarity(met.m_color_components(_relation_graph(spark, data_dir), 2))


def variability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per program: degrees and qualifying classes in rank order."""
    return met.variability_report(_relation_graph(spark, data_dir), 2)


def variability_by_min_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variability degrees for minimum spans 1 to 4."""
    return met.variability_by_min_span(_relation_graph(spark, data_dir), (1, 2, 3, 4))


def specific_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-specific classes per program, with the reason."""
    return met.specific_classes(_relation_graph(spark, data_dir), 2)


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components counted by size and programs spanned."""
    return met.component_size_distribution(_relation_graph(spark, data_dir))


def program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered program pair, classes of each side in typed relations to the other."""
    return met.program_overlap(_relation_graph(spark, data_dir))


def class_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class name, the programs holding it and those linking it by typed relations."""
    return met.class_spread(_relation_graph(spark, data_dir))


def program_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations of each type per ordered program pair in the exports."""
    usable = usable_exports(_exports(spark, data_dir))
    return usable.groupBy(F.col("prog1").alias("program1"), F.col("prog2").alias("program2")).agg(
        F.count_if(F.col("type") == F.lit(PARAMETRIC)).alias("n_parametric"),
        F.count_if(F.col("type") == F.lit(SUBTYPING)).alias("n_subtyping"),
        F.count_if(F.col("type") == F.lit(OVERLOADING_TYPE)).alias("n_overloading"),
        F.count_if(F.col("type") == F.lit(NO_RELATION)).alias("n_none"),
        F.count_distinct("class1", "class2").alias("n_class_pairs"),
    )


def _programs_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.relation_vertices(_exports(spark, data_dir))


def _types_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class pair of the exports: the relation types its usable rows carry, in row order."""
    usable = usable_exports(_exports(spark, data_dir))
    keyed = usable.select(
        F.concat_ws("\u0001", "prog1", "prog2", "class1", "class2").alias("pair"),
        F.struct("type", "total", "use", "over", "ext", "ref", "ref_ext").alias("_r"),
    )
    return keyed.groupBy("pair").agg(F.array_sort(F.collect_list("_r")).alias("_rows")).select(
        "pair", F.transform("_rows", lambda r: r["type"]).alias("types")
    )


def subsets_up_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class name, every set of one or two programs holding it."""
    return mine.subsets_up_to(_programs_per_class(spark, data_dir), "class", "program", 2).select(
        "class", F.col("items").alias("programs")
    )


def subsets_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported class pair, every subset of the relation types it was given."""
    return mine.subsets_all(_types_per_pair(spark, data_dir), "pair", "types")


def subsets_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported class pair, every set of two or more relation types it was given."""
    return mine.subsets_at_least(_types_per_pair(spark, data_dir), "pair", "types", 2)


def subsequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable export row, every subsequence of its five label counts (use, over, ext,
    ref, ref_ext) by position; equal counts repeat."""
    usable = usable_exports(_exports(spark, data_dir))
    rows = usable.select(
        F.concat_ws("\u0001", "prog1", "prog2", "class1", "class2", F.col("total").cast("string"),
                    F.col("use").cast("string"), F.col("over").cast("string"), F.col("ext").cast("string"),
                    F.col("ref").cast("string"), F.col("ref_ext").cast("string"), "type").alias("row"),
        F.array("use", "over", "ext", "ref", "ref_ext").alias("counts"),
    ).distinct()
    return mine.subsequences(rows, "row", "counts")


# ---------------------------------------------------------------- class graph


def graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the class graph, repeated ids collapsed and missing endpoints added."""
    return gr.graph_from_tables(read_table(spark, data_dir, "class_vertices"), read_table(spark, data_dir, "class_edges"))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with both endpoints' program and class."""
    return gr.triplets(_class_graph(spark, data_dir))


def join_vertex_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its out-degree, null when it has no outgoing edge."""
    g = _class_graph(spark, data_dir)
    return gr.join_vertex_attrs(g, gr.out_degree(g), "n_out").select("id", "program", "class", "n_out")


def subgraph_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges from P03 to P06, with the count of all vertices."""
    g = _class_graph(spark, data_dir)
    n_vertices = g.vertices.select(F.count("*")).scalar()
    return gr.subgraph_by_edge(g, gr.typed_between(*PAIR)).withColumn("n_vertices", n_vertices)


def subgraph_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the subgraph induced by the vertices of P01 and P02."""
    g = _class_graph(spark, data_dir)
    return gr.subgraph_by_vertex(g, F.col("program").isin(*PROGRAMS_INDUCED)).edges


def program_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertices of P05."""
    return gr.program_classes(_class_graph(spark, data_dir), PROGRAM_LISTED)


def graph_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural fault counts of the class graph tables."""
    return gr.graph_integrity_check(read_table(spark, data_dir, "class_vertices"), read_table(spark, data_dir, "class_edges"))


def typed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, incident edges of each typed relation."""
    return gr.typed_degrees(_class_graph(spark, data_dir))


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, its neighbours in either direction."""
    return gr.neighbors(_class_graph(spark, data_dir))


def bridge_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of classes whose relations alone hold a component together: one wrong relation can merge components."""
    g = _class_graph(spark, data_dir)
    return bridges.bridge_relations(g.with_edges(g.edges.where(is_not_none_type("type"))))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with the least id of its weak component."""
    return comp.connected_components(_stored_class_graph(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _stored_class_graph(spark, data_dir)
    return met.similarity_degree(g, comp.connected_components(g))


def edge_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, its edges of each relation type."""
    return _scores(spark, data_dir).select("group_id", "n_parametric", "n_subtyping", "n_overloading", "n_none")


def color_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, its distinct programs."""
    g = _stored_class_graph(spark, data_dir)
    return comp.component_sizes(g, comp.connected_components(g)).select(
        F.col("component").alias("group_id"), "m_color"
    )


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, its vertices and edges."""
    return _scores(spark, data_dir).select("group_id", F.col("k").alias("n_vertices"), "n_edges")


def similarity_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, programs spanned and type densities."""
    return _scores(spark, data_dir).select("group_id", "k", "m_color", "ps", "ss", "os", "ns")


def subgraph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, the text listing of its edges."""
    g = _stored_class_graph(spark, data_dir)
    return met.subgraph_summary(g, comp.connected_components(g))


def component_of_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested start vertex, its component's label and size."""
    g = _stored_class_graph(spark, data_dir)
    seeds = _requests(spark, data_dir).select(F.col("src_id").alias("seed"))
    return comp.component_of_vertex(g, comp.connected_components(g), seeds)


def component_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the components whose label is a requested target id."""
    g = _stored_class_graph(spark, data_dir)
    wanted = _requests(spark, data_dir).where(F.col("dst_id").isNotNull()).select(F.col("dst_id").alias("label"))
    return comp.component_by_id(comp.connected_components(g), wanted)


def ego_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested start vertex, the size of its ego network."""
    g = _class_graph(spark, data_dir)
    return comp.ego_network(g, _requests(spark, data_dir).select(F.col("src_id").alias("seed")))


def is_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program, whether its induced subgraph is weakly connected."""
    g = _stored_class_graph(spark, data_dir)
    labels = comp.component_labels(g.vertices, comp.edges_within_groups(g, "program"))
    return comp.is_connected(g, labels, "program")


def bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop distances from each request's start within its hop limit."""
    return trav.bfs_distances(_stored_class_graph(spark, data_dir), _requests(spark, data_dir))


def bfs_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth-first visiting order from each request's start within its hop limit."""
    return trav.bfs_order(_stored_class_graph(spark, data_dir), _requests(spark, data_dir))


def shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least shortest directed path per request with a target."""
    return trav.shortest_path(_stored_class_graph(spark, data_dir), _requests(spark, data_dir))


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """All maximal cliques of the class graph."""
    return mine.maximal_cliques(_stored_class_graph(spark, data_dir))


def maximum_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest maximal cliques of the class graph."""
    return mine.maximum_cliques(mine.maximal_cliques(_stored_class_graph(spark, data_dir)))


def mutual_neighbor_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked pair, shared neighbours and the weight floor(1000 / (common + 1))."""
    return mine.mutual_neighbor_weight(_stored_class_graph(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, triangles of typed relations containing it."""
    g = _stored_class_graph(spark, data_dir)
    return mine.triangle_count(g, g.edges.where(F.col("type").isin(PARAMETRIC, SUBTYPING, OVERLOADING_TYPE)))


def variability_given_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variability per program of the numeric-id class graph, 'none' edges removed."""
    g = _stored_class_graph(spark, data_dir)
    profile = met.class_profile(g, g.edges.where(~F.col("type").eqNullSafe(F.lit(NO_RELATION))))
    named = profile.where(F.col("program").isNotNull())
    return met.variability_from_profile(named, 2, alone_at_most_one=True)


# ---------------------------------------------------------------- link tables


def link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked item with its group number."""
    return comp.link_groups(read_table(spark, data_dir, "link_pairs"))


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link group's members as one comma-joined text."""
    return comp.group_members(comp.link_groups(read_table(spark, data_dir, "link_pairs"))).select("group_id", "members")
