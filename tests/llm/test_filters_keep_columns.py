"""Every filter returns the rows it keeps with all their columns, whatever these are called."""

import pytest
from pyspark.sql import functions as F

from variantgraph.llm import contamination, line_frequency, mixing, simhash, toxicity, virtual_slots

NAMES = ["_id", "_KEY", "_key2", "_common", "_times", "_copy", "_size", "toxic", "fp", "key", "shard", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    """Unlike texts of 60 words, some without an id, a text or a source, and one row twice."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "ab"[i % 2]) for i in range(12)]
    rows += [rows[3], (None, rows[5][1] + " more", None), (90, None, "a"), (91, "", None), (None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumns({name: F.lit(f"own {name}") for name in NAMES})


def items(spark):
    return spark.createDataFrame([(1, " ".join(f"w4x{j}" for j in range(20, 40))), (2, None), (3, "")], "item_id long, text string")


FILTERS = {
    "line frequency": (lambda spark, docs: line_frequency.clean_documents(docs), 14),
    "near duplicates": (lambda spark, docs: simhash.one_per_group(docs, max_bits=0), 15),
    "benchmark": (lambda spark, docs: contamination.without_benchmark(docs, items(spark)), 16),
    "mix": (lambda spark, docs: mixing.mixed_documents(docs), None),
}


@pytest.mark.parametrize("name", FILTERS)
def test_columns_stay(spark, docs, name):
    run, expected = FILTERS[name]
    kept = run(spark, docs)
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert expected is None or len(rows) == expected
    assert rows and all(r[c] == f"own {c}" for r in rows for c in NAMES)
    assert run(spark, docs.limit(0)).count() == 0


def test_shards_replace_older_ones(docs):
    placed = virtual_slots.shard_documents(docs, 3)
    assert sorted(placed.columns) == sorted([*docs.columns, "virtual_slot"])
    assert placed.count() == docs.count() and {r["shard"] for r in placed.collect()} <= {0, 1, 2}


def test_labels_come_from_the_label_table(spark, docs):
    model = toxicity.fit(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert 0 < model.score(b"any text") < 1
