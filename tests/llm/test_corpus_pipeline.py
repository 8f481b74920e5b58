"""The whole pipeline over a small corpus made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, n):
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(1)
    notice, item = prose(draw, 150), prose(draw, 40)
    texts = {i: prose(draw, 200) for i in range(240)}
    texts |= {1000 + i: prose(draw, 60) + "\n" + notice for i in range(40)}  # mostly a notice
    texts |= {2000 + i: texts[5] + f" edit{i}" for i in range(8)}  # near copies of document 5
    texts |= {3000 + i: f"{prose(draw, 90)} {item} {prose(draw, 90)}" for i in range(5)}  # hold a benchmark item
    texts |= {4000: None, 4001: "", 4002: "too short"}
    rows = [(i, t, "en", ["big", "small", None][i % 3 if i < 240 else 0], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_only_clean_documents_reach_the_shards(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    taken = Counter(r["doc_id"] for r in rows)
    assert set(taken) <= set(range(240)) and len(taken) > 120
    assert {r["shard"] for r in rows} <= set(range(corpus_pipeline.SHARDS))
    assert max(taken.values()) <= 3


def test_stages_keep_clean_documents_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = [set(range(240)) | set(range(2000, 2008)) | set(range(3000, 3005)), set(range(240)) | set(range(3000, 3005)), set(range(240))]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, folder).checkpoint()
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == ids
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.count() == 0
