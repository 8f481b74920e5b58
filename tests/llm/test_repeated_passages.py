import hashlib
import random
from collections import Counter

from variantgraph.llm.repeated_passages import remove_repeated


def slow_removal(texts, length):
    """Mark every string of ``length`` bytes that starts at two places, place by place."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        yield len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_equals_marking_place_by_place(spark):
    draw = random.Random(5)
    parts = ["ab", "the", "ñor", "é", "tion", "x", "qua"]

    def prose(n):
        return " ".join("".join(draw.choices(parts, k=3)) for _ in range(n))

    passages = [prose(draw.randint(20, 80)) for _ in range(6)]
    texts = []
    for _ in range(90):
        cut = []
        for _ in range(draw.randint(1, 4)):
            p = draw.choice(passages + [prose(30)] * 5)
            cut.append(p[draw.randint(0, len(p) // 3) : len(p) - draw.randint(0, len(p) // 3)])
        texts.append(" ".join(cut))
    texts += [None, "", "a" * 500, "ab" * 300, "abc " * 200, "a" * 90, texts[0], texts[3][:200] + "!" + texts[3][200:]]
    rows = list(enumerate(texts)) + [(7, texts[7])]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated(docs, 120).collect()
    expected = sorted(zip([i for i, _ in rows], slow_removal([t for _, t in rows], 120)))
    assert sorted((r["doc_id"], (r["n_bytes"], r["n_removed"], len(r["spans"]), r["kept_sha256"])) for r in found) == expected


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
