from hypothesis import given, settings
from hypothesis import strategies as st

from variantgraph.llm.contamination import benchmark_matches, least_distance, without_benchmark


def slow_distance(item, text):
    """Least edit distance of item to any stretch of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=25))
def test_bit_parallel_distance(item, text):
    assert least_distance(item, text, 3)[0] == min(4, slow_distance(item, text))


ITEM = "The quick brown fox jumps over the lazy dog while seven wizards mix potions at dawn, quietly."


def test_short_items_as_whole_words(spark):
    texts = ["Who wrote Hamlet?", "so: WHO  wrote\nhamlet, then", "who wrote hamlets", "xwho wrote hamlet", "xwho wrote hamlet. Who wrote Hamlet", "who wrote hamle"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "?!"), (3, "")], "item_id long, text string")
    found = benchmark_matches(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"], r["end"]) for r in found) == [(0, 1, 0, 16), (1, 1, 0, 19), (4, 1, 0, 34)]
    assert sorted(r["doc_id"] for r in without_benchmark(docs, benchmark).collect()) == [2, 3, 5]


def test_matches_with_edits(spark):
    edited = ITEM.replace("seven", "sevn").replace("dawn,", "DAWN").upper()
    texts = [f"Before. {ITEM} After.", f"x\n{edited}\ny", ITEM.replace("wizards mix potions", "people eat soup"), None, "", ITEM * 3]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(0, texts[0], "k"), (None, ITEM, "k")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, ITEM), (2, "short one"), (3, None), (4, ITEM.lower())], "item_id long, text string")
    expected = sorted([(d, i) for d in (-1, 0, 0, 1, 5) for i in (1, 4)])
    for block in (1 << 20, 50):  # one pass, and several
        found = benchmark_matches(docs, benchmark, block_bytes=block).collect()
        assert sorted((-1 if r[0] is None else r[0], r[1]) for r in found) == expected
    assert {r["edits"] for r in found if r["doc_id"] == 1} == {1}
    assert sorted(r["doc_id"] for r in without_benchmark(docs, benchmark).collect()) == [2, 3, 4]
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
