"""Remove every passage of a given length that occurs more than once in a collection.

A byte goes if it lies in some string of ``length`` bytes that also starts elsewhere, in another
document or the same one. Sorting all suffixes would answer this, but a suffix array takes several
times the space of the texts. So strings are compared by hash, and as few as possible:

1. Each text falls into runs of windows that share a signature (see ``windows``). Windows of
   different signatures differ, so a signature that occurs once settles its whole run: unique.
2. A run found twice with the same bytes settles its windows too: all repeated. That covers the
   inside of every shared passage.
3. What is left are runs at the edges of shared passages. Their windows are compared in blocks:
   if the bytes common to a block's windows are unique, so are the windows; if all bytes of the
   block are repeated, so are the windows. Only blocks that hold an edge are cut into smaller ones,
   down to single windows.

Every comparison is a count per hash over all documents, so a passage in a third of all texts is
combined before it is shuffled, and no group meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.llm.text import map_rows, row_key
from variantgraph.llm.windows import GRAM, prefix_hashes, runs, stretch_hashes, window_hashes
from variantgraph.operators.skew import rekeyed
from variantgraph.session import written

BLOCKS = (32, 4, 1)  # windows in a block, from the first comparison to the last
Spans = list[tuple[int, int]]


def _long(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def text_runs(text: bytes, length: int) -> list[dict]:
    """The runs of a text: first and last window, signature, its places, and a hash of all the run's bytes."""
    if len(text) < length:
        return []
    sums = prefix_hashes(text)
    first, last, signature, places = runs(sums, length)
    whole = stretch_hashes(sums, first, last + length)
    names = ("first", "last", "signature", "places", "whole")
    return [
        dict(zip(names, run))
        for run in zip(first.tolist(), last.tolist(), _long(signature), np.minimum(places, 2).tolist(), _long(whole))
    ]


def window_blocks(run: bytes, length: int, size: int, wanted: Spans) -> Iterator[tuple[int, int, int, int | None]]:
    """``(start, windows, inner, outer)`` of each block of a run's windows, inside the ``wanted`` stretches.

    A window's place in its block is counted from the first least gram in it, so equal windows lie
    alike in their blocks in every text. ``inner`` hashes the bytes all windows of a full block
    have in common, ``outer`` those of all its windows; it is None for a block cut short.
    """
    sums = prefix_hashes(run)
    grams = window_hashes(sums, GRAM)
    anchors = np.flatnonzero(grams == grams.min())
    starts = np.concatenate([np.arange(a, b) for a, b in wanted]) if wanted else np.arange(0)
    anchor = anchors[np.searchsorted(anchors, starts)]
    block = (anchor - starts) // size
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(block) != 0) | (np.diff(starts) != 1)]))
    count = np.diff(np.append(cut, len(starts)))
    begin, core = starts[cut], anchor[cut] - block[cut] * size
    inner = stretch_hashes(sums, core, core - (size - 1) + length)
    full = count == size
    outer = stretch_hashes(sums, begin, begin + count - 1 + length)
    for s, n, i, o, whole in zip(begin.tolist(), count.tolist(), _long(inner), _long(outer), full.tolist()):
        yield s, n, i, o if whole else None


def merged(spans: Iterable[tuple[int, int]]) -> Spans:
    """Sorted spans that neither overlap nor touch."""
    out: Spans = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def cut_out(text: bytes, spans: Spans) -> bytes:
    """What is left of ``text`` without ``spans``."""
    edges = [0, *(e for span in spans for e in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _compare_blocks(stretches: DataFrame, length: int, size: int) -> tuple[DataFrame, DataFrame]:
    """Compare windows of ``(key, first, answer, run, wanted)`` in blocks of ``size``.

    Returns the repeated stretches ``(key, start, end)``, and the blocks that need smaller ones.
    """

    def rows(found: Iterator[tuple]) -> Iterable[tuple]:
        for key, first, answer, run, wanted in found:
            for start, n, inner, outer in window_blocks(run, length, size, [(w["a"], w["b"]) for w in wanted]):
                yield key, first, answer, start, n, inner, outer

    schema = "key long, first long, answer boolean, start int, n int, inner long, outer long"
    blocks = written(map_rows(stretches, schema, rows), f"window-blocks-{size}")
    kinds = blocks.groupBy(F.col("inner")).agg(
        F.count("*").alias("times"), F.count("outer").alias("full"), F.min("outer").alias("lo"), F.max("outer").alias("hi")
    )
    several = kinds.where("times > 1").select("inner", (F.expr("times = full and lo = hi")).alias("alike"))
    shared = written(blocks.join(rekeyed(several, "inner"), "inner"), f"shared-blocks-{size}")
    start = F.col("first") + F.col("start")
    repeated = shared.where("alike and answer").select("key", start.alias("start"), (start + F.col("n") - 1 + length).alias("end"))
    return repeated, shared.where("not alike").select("key", "first", "start", "n")


def remove_repeated(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_removed, spans, kept_sha256, key)`` for every row.

    ``spans`` are the removed stretches, as byte offsets ``start`` and ``end`` of the UTF-8 text;
    ``kept_sha256`` is the digest of what is left, joined. Null texts count as empty; texts under
    ``length`` bytes lose nothing; rows repeated with one id and text lose the same. An empty table
    gives no rows.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    source = docs.select(id_col, row_key(id_col, text_col).alias("key"), text_col)

    def first_pass(documents: Iterator[tuple]) -> Iterable[tuple]:
        for doc, key, text in documents:
            text = text or b""
            yield doc, key, len(text), hashlib.sha256(text).hexdigest(), text_runs(text, length)

    run_type = "array<struct<first: long, last: long, signature: long, places: int, whole: long>>"
    seen = written(
        map_rows(source, f"`{id_col}` {id_type}, key long, n_bytes long, sha256 string, runs {run_type}", first_pass),
        "text-runs",
    )
    all_runs = seen.select("key", F.explode("runs").alias("r")).select("key", "r.*")
    signatures = all_runs.groupBy("signature").agg(
        F.count("*").alias("times"), F.max("places").alias("places"), F.min("whole").alias("lo"), F.max("whole").alias("hi")
    )
    shared = signatures.where("times > 1 or places > 1").select("signature", F.expr("lo <> hi or places > 1").alias("open"))
    suspects = written(all_runs.join(rekeyed(shared, "signature"), "signature").drop("places"), "shared-runs")

    # One run stands for all with the same bytes; if there are several, their windows are repeated.
    kinds = suspects.groupBy("whole").agg(
        F.count("*").alias("times"), F.max("open").alias("open"), F.min(F.struct("key", "first", "last")).alias("one")
    )
    kinds = written(kinds, "kinds-of-runs")
    repeated = suspects.join(kinds.where("times > 1").select("whole"), "whole").select(
        "key", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )
    asked = kinds.where("open").select("one.*", (F.col("times") == 1).alias("answer"))

    # Texts are needed where a window is still open, and later to cut something out.
    asked_of = asked.groupBy("key").agg(F.collect_list(F.struct("first", "last", "answer")).alias("asked"))
    spans_of = repeated.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    touched = asked_of.join(spans_of, "key", "full")
    texts = written(
        source.select("key", F.col(text_col).alias("text")).join(written(touched, "touched-texts"), "key"), "texts-to-cut"
    )

    def stretches(found: Iterator[tuple]) -> Iterable[tuple]:
        for key, text, runs_asked in found:
            for q in runs_asked:
                windows = q["last"] - q["first"] + 1
                yield key, q["first"], q["answer"], text[q["first"] : q["last"] + length], [{"a": 0, "b": windows}]

    wanted_type = "array<struct<a: long, b: long>>"
    asked_texts = texts.where("asked is not null").select("key", "text", "asked")
    schema = f"key long, first long, answer boolean, run binary, wanted {wanted_type}"
    open_runs = written(map_rows(asked_texts, schema, stretches), "open-runs")
    repeated_edges, part = [], open_runs
    for size in BLOCKS:
        found, left = _compare_blocks(part, length, size)
        repeated_edges.append(found)
        wanted = F.collect_list(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("n")).alias("b")))
        again = left.groupBy("key", "first").agg(wanted.alias("wanted"))
        part = open_runs.drop("wanted").join(again, ["key", "first"]).select(*open_runs.columns)
    edges = reduce(DataFrame.unionByName, repeated_edges).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("edges"))

    def second_pass(found: Iterator[tuple]) -> Iterable[tuple]:
        for key, text, inside, edge in found:
            spans = merged((s["start"], s["end"]) for s in (inside or []) + (edge or []))
            kept = hashlib.sha256(cut_out(text, spans)).hexdigest()
            yield key, sum(b - a for a, b in spans), [{"start": a, "end": b} for a, b in spans], kept

    span_type = "array<struct<start: long, end: long>>"
    joined = texts.select("key", "text", "spans").join(edges, "key", "left").where("spans is not null or edges is not null")
    cut = map_rows(joined, f"key long, n_removed long, spans {span_type}, kept string", second_pass)
    cut = written(cut.dropDuplicates(["key"]), "cut-texts")
    return seen.drop("runs").join(cut, "key", "left").select(
        id_col, "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.array().cast(span_type)).alias("spans"), F.coalesce("kept", "sha256").alias("kept_sha256"), "key",
    )
