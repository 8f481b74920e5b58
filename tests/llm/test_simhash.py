import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from variantgraph.llm import simhash


def slow_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    """Least id reachable over fingerprints at most 4 bits apart, comparing all pairs."""
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 4:
                parent[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc)
    return [min((d for d in ids[root(i)] if d is not None), default=None) for i in range(len(rows))]


def test_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        base = list(rng.choice(words, 150))
        for _ in range(4):  # near copies with one changed word
            base[rng.integers(150)] = "changed"
            texts.append(" ".join(base))
    texts += [None, "", " \t", "One", "one", "one two three", texts[0], texts[0].upper()]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (7, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clash"))
    found = simhash.near_duplicates(docs).collect()
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    expected = sorted(zip([p for _, p in prints], slow_groups(prints)))
    assert sorted((r["fp"] % (1 << 64), r["component_id"]) for r in found) == expected
    assert len({c for _, c in expected}) < len(texts) - 20  # copies did group


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.one_per_group(docs).columns == ["doc_id", "text"]


def test_one_per_group_keeps_columns_and_least_id(spark):
    text = " ".join(f"a{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text, "x"), (1, text, "y"), (2, "other words here", "z")], "doc_id long, text string, more string")
    assert sorted(simhash.one_per_group(docs).collect()) == [(1, text, "y"), (2, "other words here", "z")]


@pytest.mark.parametrize("partitions", [2, 3, 5])
def test_thresholds_cover_every_pair_within_distance(partitions):
    rng = np.random.default_rng(partitions)
    values = rng.integers(-(1 << 63), 1 << 63, 300, dtype=np.int64)
    both = np.full((64, 64), 75.0) + np.eye(64) * 75
    groups = simhash.group_bits(300, both, partitions)
    assert sorted(b for g in groups for b in g) == list(range(64))
    costs = simhash.threshold_costs(values, groups, 300, both.diagonal() / 300, 4)
    thresholds, _ = simhash.allocate_thresholds(costs)
    assert ((thresholds + 1).sum(axis=1) == 5).all()
    for value, limits in zip(values[:60], thresholds):
        changed = rng.choice(64, 4, replace=False)
        assert any(len(set(g) & set(changed)) <= t for g, t in zip(groups, limits))
