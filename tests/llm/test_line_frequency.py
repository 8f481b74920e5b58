import random

import pytest
from pyspark.sql import functions as F

from variantgraph.llm import line_frequency

SCHEMA = "doc_id long, text string, source string, n_chars long, host string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up pages of two hosts; host a puts the same eight notices on every page."""
    draw = random.Random(1)

    def prose(n):
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    notices = "\n".join(f"Notice{k}  rights{k} reserved{k} by{k} the{k} host{k}" for k in range(8))
    texts = [(i, prose(80) + "\n" + notices, "a") for i in range(20)]
    texts += [(100 + i, f"{prose(30)}\n{notices.upper()}\n{notices[:47]}", "a") for i in range(2)]
    copied = prose(80)
    texts += [(200 + i, copied, "b") for i in range(20)]
    texts += [(300, None, "b"), (301, "", None), (302, "x y z " * 40, None), (0, texts[0][1], "a")]
    return spark.createDataFrame([(i, t, s, len(t or ""), "clash") for i, t, s in texts], SCHEMA)


def test_judgement(docs):
    rows = line_frequency.judge_documents(docs).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: r for r in rows}
    assert all(found[i]["kept"] and len(found[i]["common"]) == 8 for i in range(20))
    assert not found[100]["base_failed"] and not found[100]["kept"]  # mostly notices
    assert all(found[i]["kept"] and not found[i]["common"] for i in range(200, 220))  # copies aren't boilerplate
    assert found[300]["base_failed"] and found[301]["base_failed"]
    assert found[302]["base_failed"] and found[302]["n_repeat_words"] == 120


def test_long_notice_on_unrelated_documents(spark):
    """Made-up pages of 12 hosts, each with its own notice that is longer than the rest of a page."""
    draw = random.Random(5)

    def prose(n):
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    notices = [prose(100) for _ in range(12)]
    rows = [(i, f"{prose(60)}\n{notices[i % 12]}", f"host{i % 12}") for i in range(600)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("size(common) = 1 AND NOT kept").count() == 600


def test_pages_that_are_mostly_one_notice(spark):
    """Made-up pages with ten words of their own under the same 400 words."""
    notice = " ".join(f"n{i}" for i in range(400))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(10)) + "\n" + notice, "h") for i in range(300)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("NOT base_failed AND NOT kept").count() == 300


def test_verdicts_equal_brute_force(spark):
    draw = random.Random(11)
    lines = [" ".join(f"l{i}w{j}" for j in range(draw.randint(1, 30))) for i in range(60)]
    rows = []
    for i in range(300):
        chosen = draw.choices(lines, [1 / (k + 1) for k in range(60)], k=draw.randint(0, 6))
        own = " ".join(f"o{draw.randrange(10**6)}" for _ in range(draw.randint(0, 90)))
        rows.append((i, "\n".join([*chosen, own]), draw.choice(["a", "b", None])))
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(50)]
    holders, hosts = {}, {}
    for _, text, host in rows:
        hosts.setdefault(host, set()).add(text)
        for line in text.split("\n"):
            holders.setdefault((host, line), set()).add(text)
    expected = {}
    for i, text, host in rows:
        words = len(text.split())
        lost = sum(len(x.split()) for x in text.split("\n") if len(holders[host, x]) > max(10, 0.05 * len(hosts[host])))
        triples = list(zip(text.split(), text.split()[1:], text.split()[2:]))
        again = {k + d for k, t in enumerate(triples) if triples.count(t) > 1 for d in range(3)}
        expected[i] = words >= 50 and len(again) <= 0.5 * words and words - lost >= 0.5 * words
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_frequency.judge_documents(docs, max_share=0.05)
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == expected and len(set(expected.values())) == 2


def test_cleaning_removes_lines_and_keeps_columns(docs):
    cleaned = line_frequency.clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert cleaned.where(F.lower("text").contains("reserved")).count() == 0
    assert cleaned.where(F.length("text") != F.col("n_chars")).count() == 0
    assert cleaned.count() == 41


def test_counts_of_one_text():
    words, chars, symbols, dup, repeated, lines = line_frequency.measure("a é #b\n\n a\na é #b\na b".encode())
    assert (words, chars, symbols, dup, repeated) == (9, 11, 2, 1, 8)
    assert sorted(x["words"] for x in lines) == [1, 2, 6]


def test_hash_in_spark_equals_hash_in_python(spark):
    lines = [" Ab\tc  É ", "x", "  ", "ß\x0b Z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    for r in df.select("i", line_frequency.line_hash_column(F.col("t")).alias("h")).collect():
        if lines[r["i"]].strip():
            assert r["h"] == line_frequency.line_hash(lines[r["i"]].encode())


def test_empty_table(spark):
    assert line_frequency.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
