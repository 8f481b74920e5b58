"""The worked graph examples: components, scores, variability, traversal, cliques and sets."""

import pytest
from pyspark.sql import functions as F

from graphs import CLIQUES_E, CLIQUES_V, PATH_E, PATH_V, SALES_E, SALES_V, make_graph
from variantgraph.operators import components as comp
from variantgraph.operators import graph as gr
from variantgraph.operators import metrics as met
from variantgraph.operators import mining as mine


@pytest.fixture(scope="module")
def sales(spark):
    return make_graph(spark, SALES_V, SALES_E)


def typed_only(g):
    return g.with_edges(g.edges.where(F.col("type") != "none"))


def approx(x):
    return pytest.approx(x, rel=1e-12, abs=1e-12)


def test_components_and_scores(spark, sales):
    labels = comp.connected_components(sales)
    assert {r.id: r.component for r in labels.collect()} == {21: 21, 23: 21, 24: 21, 26: 21, 27: 21, 22: 22, 25: 22, 28: 22}
    scores = {r.group_id: r for r in met.similarity_degree(sales, labels).collect()}
    baskets, prices = scores[21], scores[22]
    assert (baskets.k, baskets.m_color, prices.k, prices.m_color) == (5, 3, 3, 2)
    assert (baskets.ps, baskets.ss, baskets.os, baskets.ns) == (approx(0.3), approx(0.1), approx(0.1), 0.0)
    assert (prices.ps, prices.ss, prices.os, prices.ns) == (0.0, approx(1 / 3), approx(1 / 3), approx(1 / 3))
    typed = typed_only(sales)
    alone = {r.group_id: r for r in met.similarity_degree(typed, comp.connected_components(typed)).collect()}
    assert (alone[22].k, alone[22].ss, alone[22].ns) == (2, 1.0, 0.0)
    assert alone[28].k == 1 and alone[28].ps is None and alone[28].ns is None


KIOSK = (2, 1, 1 / 2, 1, 0)


@pytest.mark.parametrize(
    "none_connects, m, expected",
    [
        (False, 2, {"web": (4, 3 / 4, 1 / 4, 1 / 4, 1 / 4), "app": (2, 1 / 2, 1, 1 / 2, 0), "kiosk": KIOSK}),
        (True, 2, {"web": (4, 3 / 4, 1 / 4, 1 / 4, 1 / 4), "app": (2, 1 / 2, 1, 1 / 2, 0), "kiosk": KIOSK}),
        (False, 3, {"web": (4, 3 / 4, 0, 0, 1 / 4), "app": (2, 1 / 2, 1 / 2, 0, 0), "kiosk": KIOSK}),
        (True, 3, {"web": (4, 3 / 4, 0, 0, 0), "app": (2, 1 / 2, 1 / 2, 0, 0), "kiosk": KIOSK}),
        (False, 4, {"web": (4, 0, 0, 0, 1 / 4), "app": (2, 0, 0, 0, 0), "kiosk": (2, 0, 0, 0, 0)}),
    ],
)
def test_variability(spark, sales, none_connects, m, expected):
    out = {r.program: r for r in met.variability_degree(sales, m, none_connects).collect()}
    assert set(out) == set(expected)
    for program, (k, pv, sv, ov, psv) in expected.items():
        r = out[program]
        assert (r.k, r.pv, r.sv, r.ov, r.psv) == (k, approx(pv), approx(sv), approx(ov), approx(psv))


def test_rank_by_similarity(spark, sales):
    ranked = met.rank_by_similarity(met.m_color_components(sales, 2)).orderBy("program", "rank").collect()
    assert [(r.program, r["class"], r.rank) for r in ranked] == [
        ("app", "Price", 1), ("app", "Basket", 2), ("kiosk", "Basket", 1), ("kiosk", "Till", 2),
        ("web", "Price", 1), ("web", "Basket", 2), ("web", "Tax", 3),
    ]
    report = {r.program: list(r.classes) for r in met.variability_report(sales, 2).collect()}
    assert report == {"app": ["Price", "Basket"], "kiosk": ["Basket", "Till"], "web": ["Price", "Basket", "Tax"]}


def test_component_helpers(spark, sales):
    labels = comp.connected_components(sales)
    seeds = spark.createDataFrame([(24,), (42,)], "seed long")
    out = comp.component_of_vertex(sales, labels, seeds).collect()
    assert [(r.seed, r.component, r.n_vertices, r.n_edges) for r in out] == [(24, 21, 5, 5)]
    wanted = spark.createDataFrame([(21,), (24,)], "label long")
    assert sorted(r.id for r in comp.component_by_id(labels, wanted).collect()) == [21, 23, 24, 26, 27]
    ego = comp.ego_network(sales, spark.createDataFrame([(26,)], "seed long")).collect()[0]
    assert (ego.n_members, ego.n_edges) == (4, 4)


def test_is_connected_per_group(spark, sales):
    group = F.when(F.col("id").isin(21, 24, 26), "A").when(F.col("id") == 28, "B").otherwise("C")
    g = gr.Graph(sales.vertices.withColumn("program", group), sales.edges)
    labels = comp.component_labels(g.vertices, comp.edges_within_groups(g, "program"))
    out = {r.program: r.connected for r in comp.is_connected(g, labels, "program").collect()}
    assert out == {"A": True, "B": False, "C": False}


def test_connected_sets_of_example(spark, sales):
    # 13 around the triangle and its tail, 3 around the prices.
    assert mine.connected_sets(sales).count() == 16


def test_connected_sets_of_path(spark):
    g = make_graph(spark, PATH_V, PATH_E)
    scored = {tuple(r.members): r for r in mine.score_sets(g, mine.connected_sets(g)).collect()}
    assert len(scored) == 6
    r = scored[(31, 32, 34, 35)]
    assert (r.k, r.m_color, r.ps, r.ss, r.os, r.ns) == (4, 4, approx(1 / 3), approx(1 / 6), 0.0, 0.0)
    assert scored[(31, 32, 34)].ps == approx(2 / 3)
    assert (31, 32, 35) not in scored


def test_cliques(spark):
    g = make_graph(spark, CLIQUES_V, CLIQUES_E)
    cliques = {tuple(r.members) for r in mine.maximal_cliques(g).collect()}
    assert cliques == {(1, 2, 3), (2, 3, 4), (4, 5), (6,)}
    g2 = make_graph(spark, CLIQUES_V, CLIQUES_E + [(2, 1, "none"), (5, 5, "none")])
    assert {tuple(r.members) for r in mine.maximal_cliques(g2).collect()} == cliques
    biggest = {tuple(r.members) for r in mine.maximum_cliques(mine.maximal_cliques(g)).collect()}
    assert biggest == {(1, 2, 3), (2, 3, 4)}
    weights = {(r.a, r.b): r.weight for r in mine.mutual_neighbor_weight(g).collect()}
    assert weights[(2, 3)] == 333 and weights[(4, 5)] == 1000 and weights[(1, 2)] == 500
    tri = {r.id: r.triangles for r in mine.triangle_count(g).collect()}
    assert tri == {1: 1, 2: 2, 3: 2, 4: 1, 5: 0, 6: 0}


def test_example_graph_cliques_are_its_triangle_and_other_edges(spark, sales):
    cliques = {tuple(r.members) for r in mine.maximal_cliques(sales).collect()}
    assert cliques == {(21, 24, 26), (26, 27), (23, 27), (22, 25), (25, 28)}


def test_subsets(spark):
    groups = spark.createDataFrame([("g", [1, 2, 3])], "key string, items array<int>")
    assert mine.subsets_all(groups, "key", "items").count() == 8
    assert mine.subsets_at_least(groups, "key", "items", 2).count() == 4
    pairs = spark.createDataFrame([("g", 1), ("g", 2), ("g", 3)], "key string, item int")
    assert mine.subsets_up_to(pairs, "key", "item", 2).count() == 6
    seq = spark.createDataFrame([("g", [1, 1])], "key string, items array<int>")
    got = sorted(tuple(r.subsequence) for r in mine.subsequences(seq, "key", "items").collect())
    assert got == [(), (1,), (1,), (1, 1)]


def test_subsets_of_a_large_group(spark):
    groups = spark.createDataFrame([("g", list(range(30))), ("h", [4])], "key string, items array<int>")
    assert sorted(tuple(r.subset) for r in mine.subsets_all(groups.where("key = 'h'"), "key", "items").collect()) == [(), (4,)]
    pairs = groups.select("key", F.explode("items").alias("item"))
    assert mine.subsets_up_to(pairs, "key", "item", 2).where("key = 'g'").count() == 30 + 30 * 29 // 2


def test_parallel_edges_count_in_densities(spark):
    g = make_graph(spark, [(1, "a", "x"), (2, "b", "x")], [(1, 2, "parametric"), (2, 1, "parametric")])
    r = met.similarity_degree(g, comp.connected_components(g)).collect()[0]
    assert r.ps == 2.0


def test_components_without_usable_edges(spark):
    g = make_graph(spark, [(1, "a", "x"), (2, "b", "y")], [(1, 1, "none")])
    assert sorted(tuple(r) for r in comp.connected_components(g).collect()) == [(1, 1), (2, 2)]
    g2 = make_graph(spark, [(1, "a", "x"), (2, "b", "y")], [(1, 2, "none")])
    typed = g2.edges.where(F.col("type") == "parametric")
    assert sorted(tuple(r) for r in comp.connected_components(g2, typed).collect()) == [(1, 1), (2, 2)]
