"""Sources and sinks: CSV round trips, GEXF output, vertex ids and the cheap distinct count."""

import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from graphs import make_graph
from variantgraph.functions.ids import distinct_keys_with_ids
from variantgraph.operators import relations as rel
from variantgraph.session import scratch_path
from variantgraph.sources import csv as csvio
from variantgraph.sources.gexf import gexf_elements, write_gexf
from variantgraph.sources.csv import read_comparisons_inferred, read_comparisons_text
from variantgraph.sources.tables import COMPARISON_COLUMNS, EXPORT_DDL, RELATION_DDL


def test_csv_round_trip_keeps_null_empty_blanks_and_quotes(spark):
    # Made-up class names chosen to break naive CSV handling.
    rows = [
        ("P1", "P2", "List<A&\"B\">", " padded ", 1, 0, 0, 0, 0, 1.0, 0.0, 0.0, 1, "parametric"),
        ("P1", "P2", "", None, 0, 0, 0, 0, 0, None, None, None, 0, "none"),
        ("P1", "P2", "a,b\nc", "ünï$", 2, 1, 0, 0, 0, 2 / 3, 0.0, 1 / 3, 3, "none"),
    ]
    df = spark.createDataFrame(rows, RELATION_DDL)
    folder = scratch_path(spark, "roundtrip")
    csvio.append_relations(df, folder)
    csvio.append_relations(df.limit(1), folder)
    back = csvio.read_relations(spark, folder)
    got = sorted(back.collect(), key=repr)
    want = sorted(df.collect() + df.limit(1).collect(), key=repr)
    assert got == want


def test_schema_read_keeps_first_row_and_stray_headers(spark, tmp_path):
    folder = str(tmp_path / "parts")
    os.makedirs(folder)
    # A made-up part file: one data row, then a header line appended by mistake.
    with open(f"{folder}/part-0.csv", "w") as fh:
        fh.write("P1,P2,A,B,1,0,0,0,0,1.0,0.0,0.0,1.0,parametric\n")
        fh.write("prog1,prog2,class1,class2,use,over,ext,ref,ref_ext,parametric,subtyping,overloading,total,type\n")
    df = csvio.read_csv(spark, folder, header=False, schema=EXPORT_DDL)
    rows = df.collect()
    assert len(rows) == 2
    header = [r for r in rows if r.prog1 == "prog1"][0]
    assert header.use is None and header.total is None


def test_consolidate_refuses_existing_target_and_keeps_source(spark):
    df = spark.createDataFrame([("P1", "P2", "A", "B", 1, 0, 0, 0, 0, 1.0, 0.0, 0.0, 1.0, "parametric")] * 3, EXPORT_DDL)
    source, target = scratch_path(spark, "src"), scratch_path(spark, "dst")
    csvio.write_csv(df.repartition(3), source, header=False)
    before = sorted(os.listdir(source))
    out = csvio.consolidate(spark, source, target, EXPORT_DDL, n_files=1, header=True)
    assert out.count() == 3
    assert len([f for f in os.listdir(target) if f.endswith(".csv")]) == 1
    assert sorted(os.listdir(source)) == before
    with pytest.raises(Exception):
        csvio.consolidate(spark, source, target, EXPORT_DDL, n_files=1, header=True)


def test_gexf_is_valid_xml_with_escaped_labels(spark):
    # Made-up class names with XML metacharacters.
    g = make_graph(spark, [(1, "P1", 'List<A&"B">'), (2, "P2", "x>y")], [(1, 2, "parametric"), (1, 2, "parametric")])
    folder = scratch_path(spark, "gexf")
    write_gexf(g, folder)
    part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
    root = ET.parse(f"{folder}/{part}").getroot()
    ns = {"g": "http://www.gexf.net/1.2draft"}
    labels = {n.get("label") for n in root.iterfind(".//g:node", ns)}
    assert labels == {'(P1,List<A&"B">)', "(P2,x>y)"}
    edges = root.findall(".//g:edge", ns)
    assert len(edges) == 2 and {e.get("source") for e in edges} == {"1"}
    kinds = {r.element for r in gexf_elements(g).collect()}
    assert kinds == {"node", "edge"}


def test_vertex_ids_separate_columns(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), ("a", "b_c")], "program string, class string")
    out = distinct_keys_with_ids(df, ["program", "class"]).collect()
    assert len(out) == 2 and len({r.id for r in out}) == 2


def test_approx_distinct_within_five_percent(spark, data_root):
    cmp = spark.read.parquet(f"{data_root}/sf0.01/method_comparisons.parquet")
    approx = {r.program: r.n_classes for r in rel.approx_distinct_classes(cmp).collect()}
    sides = cmp.select(F.col("program1").alias("p"), F.col("class1").alias("c")).union(
        cmp.select("program2", "class2")
    ).where("p IS NOT NULL AND c IS NOT NULL")
    exact = {r.p: r.n for r in sides.groupBy("p").agg(F.count_distinct("c").alias("n")).collect()}
    assert set(approx) == set(exact)
    for p, n in exact.items():
        assert abs(approx[p] - n) <= 0.05 * n


def test_files_with_other_column_orders_bind_by_name(spark, tmp_path):
    # Made-up tool output: the second file has its columns in reverse order.
    row = {c: c.upper() for c in COMPARISON_COLUMNS}
    for name, order in (("a.csv", COMPARISON_COLUMNS), ("b.csv", COMPARISON_COLUMNS[::-1])):
        (tmp_path / name).write_text(",".join(order) + "\n" + ",".join(row[c] for c in order) + "\n")
    for read in (read_comparisons_text(spark, str(tmp_path)), read_comparisons_inferred(spark, str(tmp_path))):
        assert [r.asDict()["program1"] for r in read.collect()] == ["PROGRAM1"] * 2
        assert read.select(*COMPARISON_COLUMNS).distinct().count() == 1
    (tmp_path / "c.csv").write_text("method1,class1\nx,y\n")
    with pytest.raises(ValueError, match="c.csv"):
        read_comparisons_text(spark, str(tmp_path))


def test_one_file_is_read_back_by_several_tasks(spark, tmp_path):
    def consolidated(name, program):
        rows = spark.range(40_000).selectExpr("id", f"{program} AS program", "repeat('x', 60) AS filler")
        csvio.write_csv(rows, f"{tmp_path}/{name}", header=False)
        out = csvio.consolidate(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-one", "id long, program string, filler string")
        assert len(list((tmp_path / f"{name}-one").glob("part-*"))) == 1
        assert sorted(r["program"] for r in out.select("program").collect()) == sorted(r["program"] for r in rows.collect())
        return out.rdd.getNumPartitions()

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        assert consolidated("plain", "if(id % 2 = 0, '', 'p')") > 1
        assert consolidated("breaks", "concat('a', chr(10), 'b')") == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_comparison_rows_meet_their_headers_without_a_shuffle(spark):
    folder = scratch_path(spark, "headers")
    csvio.write_csv(spark.createDataFrame([tuple(COMPARISON_COLUMNS)], list(COMPARISON_COLUMNS)), folder, header=True)
    rows = read_comparisons_text(spark, folder)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert rows.count() == 1


def test_long_tables_are_written_as_files_that_tasks_can_share(spark):
    folder = scratch_path(spark, "long")
    csvio.write_csv(spark.range(250_000, numPartitions=1), folder, header=True)
    assert len([f for f in csvio.files_below(spark, folder) if f.endswith(".csv")]) == 3
    assert csvio.read_csv(spark, folder, header=True).count() == 250_000
