"""Comparison files taken in as a stream. All files are made up for the tests."""

import gzip
from pathlib import Path

import pytest

from variantgraph.sources.csv import file_headers, files_below, read_comparisons_text
from variantgraph.sources.tables import COMPARISON_COLUMNS


def line(order, **values):
    row = {c: c.upper() for c in COMPARISON_COLUMNS} | values
    return ",".join(row.get(c, "extra") for c in order)


def write(folder, name, order, lines):
    (folder / name).parent.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([",".join(order), *lines]) + "\n")


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    forward, back = list(COMPARISON_COLUMNS), [*COMPARISON_COLUMNS[::-1], "note"]
    write(folder, "a file.csv", forward, [line(forward), line(forward, program1=""), line(forward, used1='"x\ny"'), "cut,off,line"])
    write(folder, "sub/b.csv", back, [line(back, class2='""'), line(back, result="NULL"), line(back) + ",more", line(back), line(back)])
    write(folder, "c.csv", ["class1", "program1", "program2", "result"], ["x,y,z,USE"])
    write(folder, "d.csv", forward, [])
    return folder


REPORT = {"a%20file.csv": (2, 1, 1, []), "b.csv": (4, 0, 1, []), "c.csv": (0, 0, 0, ["class2"]), "d.csv": (0, 0, 0, [])}


def test_only_the_head_of_a_file_is_read_for_its_columns(spark, tmp_path):
    def bytes_read():
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    (tmp_path / "long.csv").write_text(" a ,b\n" + "1,2\n" * 3_000_000)
    paths, before = files_below(spark, str(tmp_path)), bytes_read()
    assert [h.columns for h in file_headers(spark, paths)] == [("a", "b")]
    assert 0 < bytes_read() - before < 1_000_000


def test_broken_lines_are_no_comparisons(spark, landing):
    (landing / "c.csv").rename(landing.parent / "c.csv")
    assert read_comparisons_text(spark, str(landing)).count() == 7
