import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from variantgraph.llm import suffix_tree
from variantgraph.session import checkpoint_root


def learnt(spark, texts, **options):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = suffix_tree.word_counts(docs)
    return counts, suffix_tree.learn(docs, counts, **options)


def test_word_scores_and_context_gain(spark):
    draw = random.Random(2)
    line = "once upon a midnight dreary while i pondered"
    texts = [" ".join(draw.choices("abcdefgh", k=20)) + " " + line for _ in range(60)] + [None, ""]
    counts, tree = learnt(spark, texts)
    new = [(1, "a B " + line), (2, "unseen words"), (3, None), (4, "a"), (None, " ")]
    found = suffix_tree.score_texts(spark.createDataFrame(new, "doc_id long, text string"), tree).collect()
    c = Counter(w for t in texts for w in [*(t or "").lower().split(), "\n"])
    n, v = sum(c.values()), len(c)
    found = {r["doc_id"]: r for r in found}
    for doc, text in new:
        r = found[doc]
        tokens = [*(text or "").lower().split(), "\n"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in c for t in tokens), n)
        assert math.isclose(r["base_score"], sum(math.log10((c[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
    assert found[1]["score"] > found[1]["base_score"] + 5  # the line follows known contexts


def test_words_after_a_context_share_one(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["a b c", "b a", "c c d", "d"], k=30)) for _ in range(40)]
    counts, tree = learnt(spark, texts)
    adds = {r["stretch"]: r for r in tree.stretches.collect()}
    assert sum(r["gain"] != 0 for r in adds.values()) >= 2

    def of(stretch, what):
        return adds[stretch][what] if stretch in adds else 0

    words = np.array([r["word"] for r in counts.collect()]).view(np.uint64)
    for context in (b"a", b"b", b"c"):
        first, second = (np.full(len(words), suffix_tree.word_hash(w), np.uint64) for w in (b"d", context))
        start, pair = suffix_tree.pair_hash(first, second), suffix_tree.pair_hash(second, words)
        total = 0
        for w, c, s, p, t in zip(*(x.view(np.int64).tolist() for x in (words, second, start, pair, suffix_tree.pair_hash(start, pair)))):
            total += 10 ** (tree.unseen + of(w, "root") + of(c, "rest") + of(p, "gain") + of(s, "rest") + of(t, "gain"))
        assert 0.9 < total < 1.001  # what is missing is kept for unseen words


def test_rare_phrase_counts_in_a_large_corpus(spark):
    phrase = "once upon a midnight dreary"
    texts = ["filler " * 100_000] * 45 + [phrase] * 3
    _, tree = learnt(spark, texts)
    found = suffix_tree.score_texts(spark.createDataFrame([(1, phrase)], "doc_id long, text string"), tree).first()
    assert found["score"] > found["base_score"] + 15


def test_joined_and_sent_stretches_score_alike(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["a b c", "b a", "c c d", "d", "e f g h"], [9, 9, 9, 9, 1], k=30)) for _ in range(40)]
    _, tree = learnt(spark, texts)
    docs = spark.createDataFrame([(i, t + " new") for i, t in enumerate(texts)], "doc_id long, text string")
    sent, both, joined = (
        {r["doc_id"]: r for r in suffix_tree.score_texts(docs, tree, common_share=share).collect()} for share in (4e-6, 0.02, 2.0)
    )
    for other in (both, joined):
        assert all(np.allclose(list(sent[i]), list(other[i]), rtol=1e-9) for i in range(40))


def test_stretch_hash_equals_spark(spark):
    pairs = [(1, -5), (2**62, 0), (-(2**63), 7)]
    found = spark.createDataFrame(pairs, "a long, b long").selectExpr("a", "b", "xxhash64(a, b) AS h").collect()
    for a, b, h in found:
        assert suffix_tree.pair_hash(*(np.array([x]).view(np.uint64) for x in (a, b))).view(np.int64)[0] == h


def test_no_training_texts(spark):
    counts, tree = learnt(spark, [])
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert suffix_tree.score_texts(docs, tree).first()["base_score"] == 0


def test_only_the_tree_stays_on_disk(spark):
    folder = Path(urlparse(checkpoint_root(spark)).path) / "variantgraph"
    before = set(folder.glob("*"))
    learnt(spark, ["a b c a b c a b c"] * 20)
    assert [p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before] == ["suffix-tree"]


def test_sieves_stay_selective_in_large_tables():
    assert [suffix_tree.sieve_bits(n) for n in (0, 1, 8 << 20, (8 << 20) + 1, 60_000_000, 10**10)] == [26, 26, 26, 27, 29, 29]
