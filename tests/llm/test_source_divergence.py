import random
import re
from collections import Counter, defaultdict

import pytest

from variantgraph.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = []
    for lang, df in documents.items():
        kept = [w for w, n in df.items() if n >= least]
        sources = [s for x, s in counts if x == lang]

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        everyone = shares(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(f(p[s][w], p[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(-f(p[s][w], everyone[w]), w) for w in kept if counts[lang, s][w] and p[s][w] > everyone[w]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -v, r) for r, (v, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.mark.parametrize("peers", [10_000, 4])
def test_equals_brute_force(spark, monkeypatch, peers):
    """Null and empty values, a source without terms, a language without kept terms, repeated rows; then in blocks."""
    monkeypatch.setattr(source_divergence, "PEERS", peers)
    monkeypatch.setattr(source_divergence, "HELD", 50)
    r = random.Random(3)
    words = [f"{a}{b}" for a in "abcdeÉß" for b in "XYZ日"] + ["the", "The"]
    rows = [
        (" ".join(r.choices(words, k=r.randint(0, 25))), r.choice(["en", "de", None]), r.choice(["s1", "s2", "s3", "s4", None]))
        for _ in range(400)
    ]
    rows += [("only here", "xx", "s1"), ("7 _ %", "xx", "s2"), (None, "en", "empty"), ("", "en", "blank"), (None, "yy", "alone")]
    rows += rows[:3] * 12 + [("the " * 50_000, "de", "long")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as value", "2 as number").repartition(6)
    found = source_divergence.source_divergence(docs, min_documents=10, top_terms=5)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10, 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0
