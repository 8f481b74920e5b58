"""Graph tables, their joins and filters, on small inputs with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from graphs import EDGE_DDL, VERTEX_DDL
from variantgraph.functions import ids
from variantgraph.operators import components as comp
from variantgraph.operators import graph as gr
from variantgraph.operators import metrics as met
from variantgraph.operators import relations as rel
from variantgraph.sources.tables import EXPORT_DDL

# Id 2 is listed twice with other names, id 3 lacks a program, id 9 is only an edge's end.
VERTICES = [(1, "A", "x"), (2, "B", "y"), (2, "B", "Y"), (3, None, "z"), (4, "A", "w")]
EDGES = [(1, 2, "parametric"), (1, 2, "parametric"), (2, 1, "none"), (2, 3, "NONE"), (3, 3, None), (1, 9, "subtyping")]


@pytest.fixture(scope="module")
def graph(spark):
    return gr.class_graph(spark.createDataFrame(VERTICES, VERTEX_DDL), spark.createDataFrame(EDGES, EDGE_DDL))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_graph_from_tables(spark):
    found = gr.graph_from_tables(spark.createDataFrame(VERTICES, VERTEX_DDL), spark.createDataFrame(EDGES, EDGE_DDL))
    assert rows(found) == [(1, "A", "x", True), (2, "B", "Y", True), (3, None, "z", True), (4, "A", "w", True), (9, None, None, False)]


def test_triplets(graph):
    assert rows(gr.triplets(graph)) == sorted([
        (1, 2, "parametric", "A", "x", "B", "Y"), (1, 2, "parametric", "A", "x", "B", "Y"), (2, 1, "none", "B", "Y", "A", "x"),
        (2, 3, "NONE", "B", "Y", None, "z"), (3, 3, None, None, "z", None, "z"), (1, 9, "subtyping", "A", "x", None, None),
    ], key=repr)


def test_join_vertex_attrs(graph):
    found = gr.join_vertex_attrs(graph, gr.out_degree(graph), "n_out")
    assert rows(found, "id", "n_out") == [(1, 3), (2, 2), (3, 1), (4, None), (9, None)]


def test_subgraph_by_edge(graph):
    assert rows(gr.subgraph_by_edge(graph, gr.typed_between("A", "B"))) == [(1, 2, "parametric"), (1, 2, "parametric")]
    assert rows(gr.subgraph_by_edge(graph, gr.typed_between("B", "A"))) == []
    assert rows(gr.subgraph_by_edge(graph, F.col("type") == "NONE")) == [(2, 3, "NONE")]


def test_subgraph_by_vertex(graph):
    found = gr.subgraph_by_vertex(graph, F.col("program").isin("A", "B"))
    assert rows(found.vertices, "id") == [(1,), (2,), (4,)]
    assert rows(found.edges) == [(1, 2, "parametric"), (1, 2, "parametric"), (2, 1, "none")]


def test_program_classes(graph):
    assert rows(gr.program_classes(graph, "A")) == [(1, "x"), (4, "w")]
    assert rows(gr.program_classes(graph, "a")) == []


def test_neighbors(graph):
    assert rows(gr.neighbors(graph)) == [(1, [2, 9]), (2, [1, 3]), (3, [2, 3]), (4, []), (9, [1])]


def test_subgraph_summary(graph):
    found = dict(rows(met.subgraph_summary(graph, comp.connected_components(graph))))
    assert found == {
        1: "Edge(1,2,parametric)Edge(1,2,parametric)Edge(1,9,subtyping)Edge(2,1,none)Edge(2,3,NONE)Edge(3,3,null)", 4: "",
    }


def export(prog1, class1, prog2, class2, kind, total=1.0):
    return (prog1, prog2, class1, class2, 1, 0, 0, 0, 0, 1.0, 0.0, 0.0, total, kind)


@pytest.fixture(scope="module")
def exports(spark):
    """A repeated row, a self-relation, a header read as data and a row without a class."""
    return spark.createDataFrame([
        export("A", "x", "B", "y", "parametric"), export("A", "x", "B", "y", "parametric"), export("A", "x", "B", "y", "none", 2.0),
        export("B", "y", "B", "y", None), export("prog1", "class1", "prog2", "class2", "type", None), export("A", None, "B", "q", "none"),
    ], EXPORT_DDL)


def test_relation_vertices_and_edges(exports):
    assert rows(gr.relation_vertices(exports)) == [("A", "x"), ("B", "y")]
    assert rows(gr.relation_edges(exports)) == [("A", "x", "B", "y", "none"), ("A", "x", "B", "y", "parametric"), ("B", "y", "B", "y", None)]


def test_relation_graph_degrees(exports):
    assert rows(gr.relation_graph_degrees(exports)) == [("A", "x", 2, 0), ("B", "y", 1, 3)]


def test_match_counts(spark):
    names = ("program1", "program2", "class1", "class2", "result")
    compared = [("A", "B", "x", "y", "USE")] * 2 + [("A", "B", "x", "y", "use "), ("A", "B", "x", "y", "NULL"), ("A", "B", "x", None, "USE"),
                                                  ("A", "B", "x", None, "USE"), ("B", "A", "x", "y", None)]
    found = rel.match_counts(spark.createDataFrame(compared, ", ".join(f"{n} string" for n in names)))
    assert rows(found, *names, "n") == [("A", "B", "x", "y", "USE", 2), ("A", "B", "x", "y", "use ", 1), ("A", "B", "x", None, "USE", 2)]


def test_two_keys_with_one_id_fail(spark, monkeypatch):
    monkeypatch.setattr(ids, "key_id", lambda *cols: F.lit(7).cast("long"))
    same = spark.createDataFrame([("A", "x"), ("A", "x")], "program string, class string")
    assert ids.distinct_keys_with_ids(same, ["program", "class"]).count() == 1
    other = same.unionByName(spark.createDataFrame([("A", "y")], "program string, class string"))
    with pytest.raises(Exception, match="collision"):
        ids.distinct_keys_with_ids(other, ["program", "class"]).collect()


def test_edges_of_a_hub_are_joined_by_several_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        edges = spark.range(0, 400_000, 1, 16).selectExpr("if(id % 3 = 0, id, 7) AS src", "id AS dst", "'parametric' AS type")
        vertices = spark.range(1000).selectExpr("id", "'P' AS program", "string(id) AS class")
        joined = gr.triplets(gr.Graph(vertices, edges))
        assert len(joined.collect()) == 400_000
        assert "skewed" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
