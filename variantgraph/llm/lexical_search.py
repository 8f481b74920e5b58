"""Ranked lexical search of many items in all documents at once, by two trees.

A document is a vector over the items' terms: what each term adds to a score. Documents that share rare
terms lie next to each other, and a tree above them holds the greatest value of every coordinate. Items lie
in a tree too, whose nodes hold all terms of their items. The sum of a document node's values over an item
node's terms is at least any score between the two; where it is below what the weakest item of the node
needs for its list, the whole batch is left out. The lists are exact.

Scores are whole numbers. With N documents that have terms, L terms in all and n in the document: ``weight *
(10^9 tf // (1000 tf + saturation m))``, summed over the item's terms, where ``m = 100 - length_share +
length_share n N // L`` and ``weight = floor(1000 ln((2N + 2) / (2 df + 1)))``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantgraph.llm.text import map_rows
from variantgraph.session import written

FANOUT = 8  # documents, or nodes of them, below a node
MOST_TERMS = 8192  # of items searched together
CELLS = 2_000_000  # of a block of document vectors
SEEDS = 64  # one document in so many is searched first
LAST = np.iinfo(np.int64).max

# Letters and digits of ASCII and all characters beyond it make up terms; A-Z become a-z.
TERM_BYTES = bytes(
    b + 32 if chr(b).isupper() else b if b > 0x7F or chr(b).isalnum() else 0x20
    for b in range(0x80)
) + bytes(range(0x80, 0x100))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class ItemNode:
    """Items ``first`` to ``last`` - 1 in the tree's order and the terms that any of them has."""

    first: int
    last: int
    terms: np.ndarray
    below: list[ItemNode] = field(default_factory=list)


def item_tree(items: list[frozenset[int]], order: list[int]) -> ItemNode:
    """A tree over items given by their terms; ``order`` gets the items as they lie in it.

    Items are split by the term that comes closest to half of them having it, so items of one
    language or subject stay together.
    """

    def node(members: list[int]) -> ItemNode:
        counts = Counter(term for i in members for term in items[i])
        terms = np.array(sorted(counts), np.int64)
        first = len(order)
        if len(members) == 1:
            order.extend(members)
            return ItemNode(first, first + 1, terms)
        term = min(counts, key=lambda t: (abs(2 * counts[t] - len(members)), t))
        halves = [i for i in members if term in items[i]], [i for i in members if term not in items[i]]
        if min(map(len, halves)) * 16 < len(members):  # nothing tells them apart well
            halves = members[: len(members) // 2], members[len(members) // 2 :]
        below = [node(half) for half in halves]
        return ItemNode(first, len(order), terms, below)

    return node(list(range(len(items))))


def search_groups(root: ItemNode) -> list[ItemNode]:
    """The largest nodes with at most ``MOST_TERMS`` terms (or one item): they are searched one by one."""
    if len(root.terms) <= MOST_TERMS or not root.below:
        return [root]
    return [group for below in root.below for group in search_groups(below)]


class BestLists:
    """The best documents of each item so far. A list begins with the least result that can still be in it."""

    def __init__(self, k: int, least: np.ndarray, least_id: np.ndarray):
        self.k, self.least, self.least_id = k, least.copy(), least_id.copy()
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in least]

    def offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores > self.least[item]) | ((scores == self.least[item]) & (ids <= self.least_id[item]))
        if not good.any():
            return
        scores = np.concatenate([self.found[item][0], scores[good]])
        ids = np.concatenate([self.found[item][1], ids[good]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[item] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[item], self.least_id[item] = scores[best[-1]], ids[best[-1]]


def search_block(groups: list[ItemNode], rows: np.ndarray, terms: np.ndarray, values: np.ndarray, ids: np.ndarray, best: BestLists) -> None:
    """Search all items in a block of documents, given as entries ``(row, term, value)`` and the rows' ids."""
    # Documents with the same telling term lie together.
    telling = np.zeros(len(ids), np.int64)
    strongest = np.lexsort((values, rows))
    telling[rows[strongest]] = terms[strongest]
    order = np.argsort(telling, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    rows, ids = place[rows], ids[order]
    for group in groups:
        column = np.searchsorted(group.terms, terms)
        here = column < len(group.terms)
        here[here] = group.terms[column[here]] == terms[here]
        vectors = np.zeros((len(ids), len(group.terms)), np.int64)
        vectors[rows[here], column[here]] = values[here]
        levels = [vectors]
        while len(levels[-1]) > FANOUT:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))

        waiting = [(group, len(levels) - 1, np.arange(len(levels[-1])))]
        while waiting:
            items, level, nodes = waiting.pop()
            columns = np.searchsorted(group.terms, items.terms)
            bounds = levels[level][nodes[:, None], columns].sum(axis=1)
            open_ = bounds >= best.least[items.first : items.last].min()
            nodes = nodes[open_]
            if not level and not items.below:
                best.offer(items.first, bounds[open_], ids[nodes])
            elif len(nodes):
                if level:
                    nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    nodes = nodes[nodes < len(levels[level - 1])]
                waiting += [(below, max(0, level - 1), nodes) for below in items.below or [items]]


def _vectors(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, n, terms, tfs)``: all terms counted, and the items' terms that a document has with their counts."""
    sent = docs.sparkSession.sparkContext.broadcast(places)

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        known = sent.value
        for doc, text in documents:
            words = terms_of(text)
            if words:
                tfs = Counter(filter(known.__contains__, words))
                yield doc, len(words), [known[w] for w in tfs], list(tfs.values())

    return map_rows(docs.select(F.col(id_col).cast("long"), text_col), "id long, n long, terms array<int>, tfs array<int>", rows)


def _search(vectors: DataFrame, groups: list[ItemNode], weights: np.ndarray, norm: tuple[int, int, int, int], k: int, least: tuple) -> DataFrame:
    """``(item, id, score)``: for each item its best documents in every partition, none below ``least``."""
    sent = vectors.sparkSession.sparkContext.broadcast((groups, weights, least))
    n_docs, n_terms, length_share, saturation = norm

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, weights, least = sent.value
        best = BestLists(k, *least)
        size = max(FANOUT, CELLS // max(len(g.terms) for g in groups))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                terms, tfs = part["terms"].flatten().to_numpy(), part["tfs"].flatten().to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                m = 100 - length_share + length_share * part["n"].to_numpy() * n_docs // n_terms
                values = weights[terms] * (1_000_000_000 * tfs // (1000 * tfs + saturation * m[rows]))
                search_block(groups, rows, terms, values, part["id"].fill_null(LAST).to_numpy(), best)
        for item, (scores, ids) in enumerate(best.found):
            if len(ids):
                yield pa.RecordBatch.from_pydict({"item": np.full(len(ids), item, np.int32), "id": ids, "score": scores})

    return vectors.mapInArrow(run, "item int, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    length_share: int = 50,
    saturation: int = 20,
    block_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(item_col, rank, id_col, score)``: each item's ``k`` best documents with a score above 0.

    Equal scores rank by id, null ids last. Repeated documents rank each; rows of ``items`` with equal id
    and text count once. Items and documents without terms, as null texts, find nothing and are not found.
    Ids of documents are whole numbers.

    Items go to the tasks in blocks of about ``block_bytes`` of text, one pass over the documents for
    each. A fixed share of the documents is searched first, so that all others face lists that are well
    filled, and what the tasks find doesn't grow with their number.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    id_type = docs.select(id_col).schema[0].dataType
    result = None
    for block in range(blocks):
        asked = [
            (row["item_id"], frozenset(terms_of(row["text"].encode())))
            for row in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        ]
        asked = sorted(((i, t) for i, t in asked if t), key=lambda x: (str(x[0]), sorted(x[1]))) or [(None, frozenset([b""]))]
        places = {term: n for n, term in enumerate(sorted(set().union(*(t for _, t in asked))))}
        vectors = written(_vectors(docs, places, id_col, text_col), "term-vectors")
        n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        weights = np.zeros(len(places), np.int64)
        for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        order: list[int] = []
        groups = search_groups(item_tree([frozenset(map(places.__getitem__, t)) for _, t in asked], order))
        norm = n_docs, n_terms, length_share, saturation

        least = np.ones(len(order), np.int64), np.full(len(order), LAST)
        seeds = vectors.where(F.pmod(F.xxhash64("id", "n"), F.lit(SEEDS)) == 0)
        for row in _ranked(_search(seeds, groups, weights, norm, k, least), k).where(F.col("rank") == k).collect():
            least[0][row["item"]], least[1][row["item"]] = row["score"], row["id"]
        found = _ranked(_search(vectors, groups, weights, norm, k, least), k)
        item_ids = spark.createDataFrame(
            [(n, asked[i][0]) for n, i in enumerate(order)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        part = found.join(F.broadcast(item_ids), "item").select(
            F.col("item_id").alias(item_col), "rank", F.when(F.col("id") != int(LAST), F.col("id")).cast(id_type).alias(id_col), "score"
        )
        result = part if result is None else result.unionByName(part)
    return result
