"""Documents that hold passages of an evaluation benchmark, allowing for small edits.

An item may differ from its occurrence in k edits. Cut the item into k + 1 pieces: k edits can't
touch all of them, so at least one piece occurs unchanged. All pieces of all items are looked up
in a text in one pass (Aho-Corasick), and around each hit the item's least edit distance to any
stretch of text is computed with Myers' bit-parallel algorithm. Short items must occur unchanged, as
whole words.

Texts are compared as UTF-8 bytes in lower case, with every run of white space and ASCII
punctuation as one space.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.llm.text import map_rows, row_key, unused_names
from variantgraph.session import written

SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def normalise(text: bytes | None) -> str:
    """The compared form, one character per byte."""
    lower = (text or b"").decode("utf-8", "replace").lower().encode()
    return b" ".join(lower.translate(SPACED).split()).decode("latin-1")


def least_distance(item: str, text: str, most: int) -> tuple[int, int]:
    """Least edit distance of ``item`` to any stretch of ``text``, and where that stretch ends.

    Stops at distance 0; the distance is ``most`` + 1 if none is within ``most``.
    """
    m = len(item)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best, end = min(m, most + 1), 0
    for i, c in enumerate(text):
        equal = places.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        plus = down | (~(across | up) & full)
        minus = up & across
        if plus & last:
            distance += 1
        elif minus & last:
            distance -= 1
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up = minus | (~(vertical | plus) & full)
        down = plus & vertical
        if distance < best:
            best, end = distance, i + 1
            if not best:
                break
    return best, end


class Finder:
    """Looks up a block of items in texts."""

    def __init__(self, items: list[str], max_error: float, min_chars: int):
        self.items, self.min_chars = items, min_chars
        self.edits = [int(len(t) * max_error) if len(t) >= min_chars else 0 for t in items]
        self.pieces = ahocorasick.Automaton()
        for n, (text, k) in enumerate(zip(items, self.edits)):
            cuts = [len(text) * i // (k + 1) for i in range(k + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                piece = text[start:stop]
                self.pieces.add_word(piece, self.pieces.get(piece, ()) + ((n, stop),))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Items in ``text``, each with its least distance and the end of the match."""
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for at, hits in self.pieces.iter(text):
            for n, stop in hits:
                # Where the item would end here without edits; pieces of one match agree on it up to k.
                ends = at + 1 - stop + len(self.items[n])
                if found.get(n, (1, 0))[0] == 0 or (n, ends) in tried:
                    continue
                if len(self.items[n]) < self.min_chars:
                    if text[at + 1 : at + 2] in ("", " ") and (at + 1 == stop or text[at - stop] == " "):
                        found[n] = 0, ends
                    continue
                tried.add((n, ends))
                k = self.edits[n]
                start = max(0, ends - len(self.items[n]) - k)
                distance, end = least_distance(self.items[n], text[start : ends + k], k)
                if distance <= k and distance < found.get(n, (k + 1, 0))[0]:
                    found[n] = distance, start + end
        return found


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_error: float = 0.05,
    min_chars: int = 40,
    block_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(id_col, item_col, edits, end, key)`` for every item found in a document.

    An item is found if some stretch of the text is within ``max_error`` edits per compared
    byte; ``edits`` is the least number, ``end`` where the stretch ends in the compared form.
    Items under ``min_chars`` compared bytes are found only unchanged and as whole words, since words
    close to them occur by chance; null and empty texts hold and match nothing. Items of one text are
    each reported.

    Items go to the tasks in blocks of about ``block_bytes``, one pass over the documents for each,
    so a benchmark of any size works.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    item_type = benchmark.select(item_col).schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, edits int, end long, key long"
    source = docs.select(id_col, row_key(id_col, text_col).alias("key"), text_col)
    found = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        ids: dict[str, list] = {}
        for row in chosen:
            text = normalise(row["text"].encode())
            if text:
                ids.setdefault(text, []).append(row["item"])
        part = map_rows(source, schema, _search(ids, max_error, min_chars))
        found = part if found is None else found.unionByName(part)
    return found


def _search(ids: dict[str, list], max_error: float, min_chars: int):
    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        texts = sorted(ids)
        if not texts:
            return
        finder = Finder(texts, max_error, min_chars)
        for doc, key, text in documents:
            for n, (edits, end) in sorted(finder.find(normalise(text)).items()):
                for item in ids[texts[n]]:
                    yield doc, item, edits, end, key

    return rows


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents in which no item is found; same columns."""
    found = benchmark_matches(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    (key,) = unused_names(docs, "_key")
    hit = written(found.select(F.col("key").alias(key)).distinct(), "benchmark-hits")
    return docs.withColumn(key, row_key(id_col, text_col)).join(hit, key, "left_anti").select(*docs.columns)
