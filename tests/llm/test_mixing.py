import random
from itertools import product

from variantgraph.llm import mixing


def test_budget_fit_equals_trying_all_choices():
    draw = random.Random(8)
    for _ in range(60):
        lengths = draw.sample(range(2, 20), 3)
        counts = [draw.randint(0, 4) for _ in lengths]
        budget = draw.randint(0, 60)
        sums = {sum(n * k for n, k in zip(lengths, ks)) for ks in product(*(range(c + 1) for c in counts))}
        chosen = mixing._fill(lengths, counts, budget)
        assert all(k <= counts[i] for i, k in chosen.items())
        assert sum(lengths[i] * k for i, k in chosen.items()) == max(s for s in sums if s <= budget)


def test_mix_reaches_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(1, 60), draw.choice("aaabbc"), 1) for i in range(600)]
    rows += [(700, None, "a", 1), (701, "", None, 1), (702, "w w", None, 1), (0, rows[0][1], rows[0][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows)
    total = sum(r["size"] for r in mix)
    by_source = {}
    for r in mix:
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        by_source.setdefault(r["source"], []).append(r)
    targets = {s: rs[0]["target"] for s, rs in by_source.items()}
    assert abs(sum(targets.values()) - total) < 1e-6
    for source, rs in by_source.items():
        assert abs(sum(r["taken"] for r in rs) - targets[source]) <= 1, source
    assert targets[None] == 6.0  # three times its two words
    open_weights = {"a": 5, "b": 2, "c": 1}
    free = [s for s in open_weights if targets[s] < 3 * by_source[s][0]["source_size"] - 1e-6]
    assert len({round(targets[s] / open_weights[s], 6) for s in free}) <= 1
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))
    documents = mixing.mixed_documents(docs)
    assert documents.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
