"""Class relations from comparisons: counts, shares, thresholds and the quirks of the labels."""

import pytest

from variantgraph.operators import relations as rel
from variantgraph.operators.ordering import number_rows
from variantgraph.plans import jobs
from variantgraph.sources.csv import write_csv
from variantgraph.sources.tables import COMPARISON_COLUMNS


def comparisons(spark, rows, program1="P1", program2="P2"):
    """rows: (class1, class2, result) for the ordered pair program1, program2."""
    full = []
    for c1, c2, result in rows:
        rec = {c: None for c in COMPARISON_COLUMNS}
        rec.update(method1="m", class1=c1, program1=program1, method2="m", class2=c2, program2=program2, result=result)
        full.append(tuple(rec[c] for c in COMPARISON_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in COMPARISON_COLUMNS))


WORKED = (
    [("A", "A", "USE")] * 4 + [("A", "A", "OVERLOADING"), ("A", "A", "NULL")]
    + [("B", "B", "EXTENSION")] * 2 + [("B", "B", "REFINEMENT"), ("B", "B", "REFINED_EXTENSION")]
    + [("C", "C", "OVERLOADING")] * 3
    + [("D", "D", "USE"), ("D", "D", "EXTENSION")]
    + [("E", "E", "OTHER")]
    + [("F", "F", "NULL"), ("F", "F", None)]
)


def test_worked_example(spark):
    out = {r["class1"]: r for r in rel.class_relations(comparisons(spark, WORKED)).collect()}
    assert set(out) == {"A", "B", "C", "D", "E"}
    a = out["A"]
    assert (a.n_use, a.n_overloading, a.total, a.parametric, a.overloading, a.type) == (4, 1, 5, 0.8, 0.2, "parametric")
    b = out["B"]
    assert (b.n_extension, b.n_refinement, b.n_refined_extension, b.subtyping, b.type) == (2, 1, 1, 1.0, "subtyping")
    assert out["C"].type == "overloading" and out["C"].overloading == 1.0
    assert out["D"].type == "none" and out["D"].parametric == 0.5
    e = out["E"]
    assert e.total == 0 and e.parametric is None and e.subtyping is None and e.type == "none"


def test_lower_threshold_takes_first_branch(spark):
    out = {r["class1"]: r["type"] for r in rel.class_relations(comparisons(spark, WORKED), 0.5).collect()}
    assert out["D"] == "parametric"


def test_overloading_threshold_is_honoured(spark):
    rows = [("C", "C", "OVERLOADING")] * 3 + [("C", "C", "USE")]
    out = rel.class_relations(comparisons(spark, rows), 0.8, 0.8, 0.7).collect()[0]
    assert out.type == "overloading"
    assert rel.class_relations(comparisons(spark, rows), 0.8).collect()[0].type == "none"


def test_labels_are_exact(spark):
    rows = [("A", "A", "use"), ("A", "A", "USE "), ("A", "A", "null"), ("A", "A", "NULL ")]
    assert rel.valid_matches(comparisons(spark, rows)).count() == 4
    r = rel.class_relations(comparisons(spark, rows)).collect()[0]
    assert r.total == 0 and r.type == "none"


def test_pairs_are_ordered_and_filter_is_a_value(spark):
    df = comparisons(spark, [("A", "B", "USE")]).union(comparisons(spark, [("B", "A", "USE")], "P2", "P1"))
    assert rel.program_pairs(df).count() == 2
    assert rel.program_pair_filter(df, "P1", "P2").count() == 1
    assert rel.program_pair_filter(df, "P1' OR '1'='1", "P2").count() == 0


def test_first_and_remaining_pairs_partition_all_pairs(spark):
    rows = []
    for i in range(13):
        rows.append((f"p{i:02d}", f"q{i % 3}"))
    rows.append((None, "q0"))
    df = spark.createDataFrame(
        [tuple(["m", "c", a, "m", "c", b] + [None] * 10 + ["USE"]) for a, b in rows],
        ", ".join(f"{c} string" for c in COMPARISON_COLUMNS),
    )
    first = rel.first_program_pairs(df, 10).orderBy("pos").collect()
    assert [r.pos for r in first] == list(range(1, 11))
    assert first[0].program1 is None
    rest = rel.remaining_program_pairs(df, 10).collect()
    assert len(rest) == 4
    assert {(r.program1, r.program2) for r in rest}.isdisjoint({(r.program1, r.program2) for r in first})


@pytest.mark.parametrize("groups", [0, 3])
def test_number_rows_matches_sorting(spark, groups):
    import random

    rnd = random.Random(7 + groups)
    rows = [(rnd.randint(0, groups) if groups else 0, rnd.random(), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v double, i int")
    numbered = number_rows(df, ["v", "i"], group_by=["g"] if groups else [], name="pos", partitions=5)
    got = {r.i: r.pos for r in numbered.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(members, 1):
            expected[r[2]] = pos
    assert got == expected


def test_threshold_sweep_counts_every_pair_once_per_threshold(spark):
    out = rel.threshold_sweep(comparisons(spark, WORKED)).collect()
    per_t = {}
    for r in out:
        per_t[r.threshold] = per_t.get(r.threshold, 0) + r.n_relations
    assert per_t == {0.5: 5, 0.6: 5, 0.7: 5, 0.8: 5, 0.9: 5}


def test_comparison_validation_counts(spark):
    from datetime import datetime, timezone

    cols = ", ".join(f"{c} string" for c in COMPARISON_COLUMNS) + ", source_file string, compared_at timestamp"
    t1, t2 = datetime(2026, 2, 1, tzinfo=timezone.utc), datetime(2026, 2, 3, tzinfo=timezone.utc)

    def row(program1, result, at, name="f1"):
        rec = {c: None for c in COMPARISON_COLUMNS}
        rec.update(class1="A", program1=program1, class2="B", program2="P2", result=result)
        return tuple(rec[c] for c in COMPARISON_COLUMNS) + (name, at)

    rows = [row("P1", "USE", t1)] * 3 + [row(None, "NULL", t2), row("P1", "use ", t1), row("P1", None, t1, "f2")]
    out = {r.source_file: r for r in rel.comparison_validation(spark.createDataFrame(rows, cols)).collect()}
    f1 = out["f1"]
    assert (f1.n_rows, f1.n_null_key, f1.n_no_match, f1.n_unknown_label, f1.n_repeated) == (5, 1, 1, 1, 2)
    assert f1.first_at == t1.replace(tzinfo=None) and f1.last_at == t2.replace(tzinfo=None)
    assert (out["f2"].n_rows, out["f2"].n_no_match, out["f2"].n_repeated) == (1, 1, 0)


def test_job_parses_its_files_once(spark, tmp_path, monkeypatch):
    read, null_key_rows = [], rel.null_key_rows

    def set_aside(rows):
        read.extend(rows.inputFiles())
        return null_key_rows(rows)

    monkeypatch.setattr(rel, "null_key_rows", set_aside)
    rows = comparisons(spark, [*WORKED, (None, "G", "USE")])
    write_csv(rows, f"{tmp_path}/in", header=True)
    assert jobs.class_relations_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 5
    assert read and all(f.endswith(".parquet") for f in read)
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert [(r["method1"], r["class1"], r["class2"], r["input_file"].endswith(".csv")) for r in aside] == [("m", None, "G", True)]
