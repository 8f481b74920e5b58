import math
import random
import re
from collections import Counter

import pytest

from variantgraph.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, k):
    terms = [(i, Counter(w.translate(LOWER) for w in TERM.findall(t or ""))) for i, t in docs]
    n = sum(bool(t) for _, t in terms)
    total = sum(sum(t.values()) for _, t in terms)
    df = Counter(w for _, t in terms for w in t)
    found = []
    for item, text in items:
        wanted = {w.translate(LOWER) for w in TERM.findall(text or "")}
        scores = []
        for doc, tfs in terms:
            score = 0
            for w in wanted & tfs.keys():
                m = 50 + 50 * sum(tfs.values()) * n // total
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                score += weight * (10**9 * tfs[w] // (1000 * tfs[w] + 20 * m))
            if score:
                scores.append((-score, doc is None, doc))
        found += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def rows_of(result):
    return sorted(tuple(r) for r in result.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("cells", [4_000_000, 300])
def test_lists_equal_brute_force(spark, monkeypatch, cells):
    """Many ties, copies and repeated words; with few cells, the trees are made of many small blocks."""
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    r = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Été", "A", "x-y", "ß", "日本"]
    texts = [" ".join(r.choices(words, [1 / (i + 1) for i in range(len(words))], k=r.randint(0, 30))) for _ in range(250)]
    docs = list(enumerate(texts + texts[:5] * 25, 100)) + [(1, None), (2, ""), (3, "?! ..."), (4, "w0 " * 60_000)]
    items = [(i, t) for i, t in enumerate(r.sample(texts, 12) + ["É", "nowhere", "", None, texts[0], "w1;W1 w1"])]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items + items[:2], "item_id int, text string"), k=7,
    )
    assert rows_of(found) == brute_force(docs, items, 7)


def test_small_groups_and_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "MOST_TERMS", 4)
    docs = [(i, f"a{i % 7} b{i % 5} c{i % 3} common") for i in range(120)]
    items = [(i, f"a{i % 7} b{i % 4} common") for i in range(20)]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 as rank", "0 as id"),
        spark.createDataFrame(items, "item_id int, text string"), k=3, block_bytes=100,
    )
    assert rows_of(found) == brute_force(docs, items, 3)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "two")], "item_id string, text string")
    assert [(r["doc_id"], r["rank"]) for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [(5, 1), (None, 2)]
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
