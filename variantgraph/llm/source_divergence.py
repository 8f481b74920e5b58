"""How far the sources of a language differ from one another in the words they use.

Every source has a smoothed share of each term, as whole numbers of a billionth. Two sources differ by ``(p
- q)^2 // (p + q)``, summed over all terms of the language, those that one or both of them lack included.

The sums are built row by row from a table of counts. In each partition of the terms, a source looks up who
else uses its terms and adds what they differ by into one dense row with a place for every other source;
pairs of counts are never written out. A term that one side lacks has a share that depends on the side
alone, so those parts are added from how often each count occurs, and corrected where both sides have the
term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantgraph.operators.ordering import number_rows
from variantgraph.session import written

ONE = 1_000_000_000
PEERS = 10_000  # sources sent to every task at once
HELD = 400_000  # counts held before they are passed on
PAIR = "a long, b long, value long"

# Letters of ASCII and all characters beyond it make up terms; A-Z become a-z.
TERM_BYTES = bytes(
    b + 32 if chr(b).isupper() else b if chr(b).isalpha() else 0x20 for b in range(0x80)
) + bytes(range(0x80, 0x100))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the terms of each source, and in how many documents of the language each is."""
    counts: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: defaultdict[str, Counter] = defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            in_documents = documents[lang]
            names, n = [b"", *terms], [0, *terms.values()]  # an empty term stands for the source itself
            # A term's documents go with the first of its sources.
            d = [in_documents.pop(name, 0) for name in names]
            for start in range(0, len(names), 1 << 15):
                cut = slice(start, start + (1 << 15))
                size = len(names[cut])
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * size, "source": [source] * size, "term": pa.array(names[cut], pa.binary()).cast(pa.string()),
                    "n": pa.array(n[cut], pa.int64()), "d": pa.array(d[cut], pa.int64()),
                })
        counts.clear()
        documents.clear()

    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = part["text"].cast(pa.binary()).to_pylist()
            for lang, source, text in zip(part["lang"].to_pylist(), part["source"].to_pylist(), texts):
                words = text.translate(TERM_BYTES).split()
                terms = counts[lang, source]
                size -= len(terms)
                terms.update(words)
                size += len(terms)
                documents[lang].update(set(words))
        if size > HELD:
            yield from held()
            size = 0
    yield from held()


def term_counts(docs: DataFrame, min_documents: int, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``(lang, source, term, n, term_id, lang_n)`` of terms in at least ``min_documents`` documents of the language.

    ``n`` counts occurrences in the source, ``lang_n`` in the language. Every source also has a row with
    the term '' and no count.
    """
    rows = docs.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    )
    partial = rows.mapInArrow(_count, "lang string, source string, term string, n long, d long")
    # Both the sums by source and those by term find their rows together after this one shuffle.
    summed = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    term = Window.partitionBy("lang", "term")
    kept = summed.withColumn("row", F.monotonically_increasing_id()).select(
        "lang", "source", "term", "n", F.min("row").over(term).alias("term_id"), F.sum("n").over(term).alias("lang_n"),
        F.sum("d").over(term).alias("documents"),
    )
    return kept.where((F.col("documents") >= min_documents) | (F.col("term") == "")).drop("documents")


def share(count: str, total: str, n_terms: str) -> Column:
    """The smoothed share of a term, 1 at least, in billionths; 1 if the language has no terms."""
    whole = f"cast({count} + 2 as decimal(20, 0)) * {ONE} div nullif({total} + 2 * {n_terms}, 0)"
    return F.expr(f"1 + coalesce({whole}, 0)")


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _baselines(peers: dict[str, np.ndarray]):
    """What two sources differ by if neither had any of the other's terms: all terms but their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["lang"] in peers:
                    number, own_terms, none = peers[row["lang"]]
                    value = (row["lang_terms"] - row["own_terms"] - own_terms) * _difference(row["none"], none)
                    yield _pairs(row["number"], number, value)

    return run


def _pairs(number: int, others: np.ndarray, value: np.ndarray, swapped: bool = False) -> pa.RecordBatch:
    here = others != number
    a, b = np.full(here.sum(), number, np.int64), others[here]
    return pa.RecordBatch.from_pydict({"a": b if swapped else a, "b": a if swapped else b, "value": value[here]})


def _accumulate(peers: dict[str, np.ndarray]):
    """Add up, source by source, what the terms of a partition make it differ from each of ``peers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        read = pa.Table.from_batches(batches).combine_chunks()
        langs = read["lang"].dictionary_encode().combine_chunks()
        lang = langs.indices.to_numpy()
        columns = [read[c].to_numpy() for c in ("number", "term_id", "p", "none")]
        for at, name in enumerate(langs.dictionary.to_pylist()):
            if name in peers:
                here = np.flatnonzero(lang == at)
                yield from _accumulate_language(peers[name], *(c[here] for c in columns))

    return run


def _accumulate_language(peers: np.ndarray, number: np.ndarray, term: np.ndarray, p: np.ndarray, none: np.ndarray) -> Iterator[pa.RecordBatch]:
    others, _, other_none = peers
    # The index: for each term, the places in the dense row of the peers that use it, and their shares.
    place = np.minimum(np.searchsorted(others, number), len(others) - 1)
    listed = np.flatnonzero(others[place] == number)
    listed = listed[np.argsort(term[listed], kind="stable")]
    index_term, index_place, index_p = term[listed], place[listed], p[listed]
    order = np.argsort(number, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
        absent = np.zeros(len(others), np.int64)  # as if no peer had any of the source's terms
        for value, times in zip(*np.unique(p[own], return_counts=True)):
            absent += times * _difference(value, other_none)
        first = np.searchsorted(index_term, term[own])
        uses = np.searchsorted(index_term, term[own], "right") - first
        at = np.repeat(first - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        mine, theirs, there = np.repeat(p[own], uses), index_p[at], index_place[at]
        mine_none = none[own[0]]
        both = _difference(mine, theirs) - _difference(mine, other_none[there])
        both += _difference(mine_none, other_none[there]) - _difference(mine_none, theirs)
        row = absent.copy()
        np.add.at(row, there, both)
        yield _pairs(number[own[0]], others, row)
        yield _pairs(number[own[0]], others, absent, swapped=True)


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how every source differs from others of its language.

    Part ``pair``: every other source of the language (``item``) and what the two differ by, greatest first.
    Part ``term``: the ``top_terms`` terms that the source uses more than its language does, by how much
    they differ from it. Equal values rank by ``item``. Only terms in at least ``min_documents`` documents
    of the language count.

    Null texts, languages and sources are ''. Sources without terms take part, with the smoothed share of
    each term. Repeated rows each count; an empty table gives no rows.
    """
    counts = written(term_counts(docs, min_documents, text_col, lang_col, source_col), "source-terms")
    is_term = F.col("term") != ""
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(is_term).alias("own_terms"))
    langs = counts.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_distinct(F.when(is_term, F.col("term_id"))).alias("lang_terms")
    )
    groups = groups.join(langs, "lang").withColumn("none", share("0", "total", "lang_terms"))
    groups = written(number_rows(groups, ["lang", "source"], name="number"), "sources")
    shares = counts.where(is_term).join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "lang_terms"))

    terms = (
        shares.withColumn("q", share("lang_n", "lang_total", "lang_terms"))
        .where("p > q")
        .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    parts = []
    for first in range(1, groups.count() + 1, PEERS):
        listed = groups.where(F.col("number").between(first, first + PEERS - 1)).orderBy("number")
        peers: defaultdict[str, list] = defaultdict(list)
        for row in listed.select("lang", "number", "own_terms", "none").collect():
            peers[row["lang"]].append(row[1:])
        sent = {lang: np.array(rows, np.int64).T for lang, rows in peers.items()}
        # All sources of a term have to meet in one task.
        index = shares.select("lang", "term_id", "number", "p", "none").repartition("lang", "term_id")
        parts += [groups.mapInArrow(_baselines(sent), PAIR), index.mapInArrow(_accumulate(sent), PAIR)]
    pairs = reduce(DataFrame.unionByName, parts, groups.sparkSession.createDataFrame([], PAIR))
    pairs = (
        pairs.groupBy("a", "b").agg(F.sum("value").alias("value"))
        .join(groups.select(F.col("number").alias("a"), "lang", "source"), "a")
        .join(groups.select(F.col("number").alias("b"), F.col("source").alias("item")), "b")
        .select("lang", "source", "item", "value")
    )
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top_terms))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
