import random

from variantgraph.llm import toxicity


def test_held_out_accuracy_and_neutral_mentions(spark):
    """Made-up texts: some hold a mild made-up insult; most toxic ones also mention one group."""
    draw = random.Random(6)
    rows = []
    for i in range(1200):
        words = [f"w{draw.randrange(3000)}" for _ in range(40)]
        toxic = i % 4 == 0
        if toxic:
            words.insert(draw.randrange(40), "blockhead" + draw.choice(["", "s", "ish", "ery"]))
        if draw.random() < (0.8 if toxic else 0.1):
            words.insert(draw.randrange(40), "muslims")
        rows.append((i, " ".join(words), int(toxic), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = docs.select("doc_id", "toxic").where("doc_id < 800")
    model = toxicity.fit(docs.select("doc_id", "text"), labels, fairness=5.0)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(t) for i, _, t, _ in rows[800:]) >= 395
    careless = toxicity.fit(docs.select("doc_id", "text"), labels, fairness=0.0)
    mention = ["a calm text about %s".replace("%s", g).encode() for g in ("muslims", "hindus")]
    gap, careless_gap = (abs(m.score(mention[0]) - m.score(mention[1])) for m in (model, careless))
    assert gap < 0.3 * careless_gap


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "a b")], "doc_id long, text string")
    for rows in ([], [(1, None)], [(1, 0)]):
        model = toxicity.fit(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        found = toxicity.score_documents(docs, model).collect()
        assert len(found) == 3 and all(0 <= r["score"] <= 1 for r in found)
