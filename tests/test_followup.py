"""Validation, command line and what follows a comparison run, on small made-up comparison rows."""

from variantgraph.__main__ import main
from variantgraph.operators import followup
from variantgraph.session import scratch_path
from variantgraph.sources.tables import COMPARISON_COLUMNS, COMPARISON_DDL


def comparison(p1, c1, p2, c2, result="USE", deep="0.5", m1="run", m2="run"):
    row = dict.fromkeys(COMPARISON_COLUMNS)
    row |= dict(program1=p1, class1=c1, program2=p2, class2=c2, result=result, deep=deep, method1=m1, method2=m2)
    return tuple(row[c] for c in COMPARISON_COLUMNS)


def table(spark, rows):
    return spark.createDataFrame(rows, COMPARISON_DDL)


def test_classes_related_to_one_class_are_compared_next(spark):
    rows = [comparison("a", "X", "c", "Hub"), comparison("c", "Hub", "b", "Y"), comparison("b", "Z", "c", "Hub"),
            comparison("b", "Z", "a", "X", "NULL"), comparison("a", None, "c", "Hub")]
    assert [tuple(r) for r in followup.next_comparisons(table(spark, rows)).collect()] == [("a", "X", "b", "Y", 1)]


def test_relation_changes(spark):
    ddl = "program1 string, program2 string, class1 string, class2 string, type string"
    new = spark.createDataFrame([("a", "b", "same", "x", "none"), ("a", "b", "new", "x", "none"), ("a", "b", "other", "x", "subtyping")], ddl)
    old = spark.createDataFrame([("a", "b", "same", "x", "none")] * 2 + [("a", "b", "gone", "x", None), ("a", "b", "other", "x", "none")], ddl)
    found = {r.class1: (r.change, r.old_types, r.new_type) for r in followup.relation_changes(new, old).collect()}
    assert found == {"new": ("added", None, "none"), "gone": ("removed", [], None), "other": ("changed", ["none"], "subtyping")}


def test_counterparts_take_the_best_score_then_the_least_name(spark):
    rows = [comparison("a", "X", "b", "Q", deep="NaN"), comparison("a", "X", "b", "S", deep="0.9"),
            comparison("b", "R", "a", "X", deep="0.90"), comparison("a", "X", "a", "X2", deep="1")]
    found = {(r.program, r["class"]): (r.to_class, r.score) for r in followup.method_counterparts(table(spark, rows)).collect()}
    assert found == {("a", "X"): ("R", 0.9), ("b", "Q"): ("X", None), ("b", "R"): ("X", 0.9), ("b", "S"): ("X", 0.9)}


def test_validation_from_the_command_line(spark):
    source, output = scratch_path(spark, "rows"), scratch_path(spark, "validated")
    rows = table(spark, [comparison("a", "X", "b", "Y"), comparison("a", None, "b", "Y", "use")])
    rows.selectExpr("*", "'run1' AS source_file", "timestamp'2024-01-01' AS compared_at").write.parquet(source)
    main(["validation", source, output])
    report = spark.read.parquet(f"{output}/report").first()
    assert (report.n_rows, report.n_null_key, report.n_unknown_label, report.n_repeated) == (2, 1, 1, 0)
    assert [r.result for r in spark.read.parquet(f"{output}/quarantine").collect()] == ["use"]


def test_relations_from_the_command_line_take_three_thresholds(spark):
    source, output = scratch_path(spark, "rows"), scratch_path(spark, "relations")
    table(spark, [comparison("a", "X", "b", "Y", r) for r in ("USE", "EXTENSION")]).write.parquet(source)
    main(["class-relations", source, output, "--input-format", "parquet", "--parametric", "0.6", "--subtyping", "0.5"])
    assert spark.read.option("header", "true").csv(f"{output}/relations").first().type == "subtyping"
