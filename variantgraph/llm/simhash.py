"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Every document gets a 64-bit fingerprint of its word shingles; fingerprints at most
``max_bits`` apart are linked, and linked documents form groups.

To find all links without comparing all pairs, the 64 bits are cut into a few partitions, with
correlated bits together. If thresholds t_1..t_m satisfy sum(t_i + 1) = max_bits + 1, two
fingerprints within ``max_bits`` are within t_i on at least one partition i: otherwise they
would differ in sum(t_i + 1) bits or more. Each fingerprint picks its own thresholds, by dynamic
programming over the estimated number of candidates each would bring; a threshold of -1 skips
a partition. It then looks up every partition value within its threshold, and the full
distance is checked on what is found. Nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.llm.text import map_rows, row_key, unused_names
from variantgraph.operators.components import component_labels
from variantgraph.operators.skew import rekeyed
from variantgraph.session import checkpoint_root, written

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter text is one
    shingle, and a text without words has fingerprint 0. Signed, as Spark stores it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        ones += _ones_per_bit(hashes[start : start + (1 << 15)])
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def _ones_per_bit(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set; four 16-bit counters share a word, so at most 2^15 hashes."""
    lanes = (hashes >> np.arange(16, dtype=np.uint64)[:, None]) & np.uint64(0x0001000100010001)
    return lanes.sum(axis=1, dtype=np.uint64).view(np.uint16).reshape(16, 4).T.ravel().astype(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fp, key)`` for every row; ``key`` is its ``row_key``."""

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        for doc, text, key in documents:
            yield doc, fingerprint(text, shingle_words), key

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    source = docs.select(id_col, text_col, row_key(id_col, text_col).alias("key"))
    return map_rows(source, f"`{id_col}` {kind}, fp long, key long", rows)


# ------------------------------------------------------------------ partitions and thresholds


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set (64 x 64)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), 1 << 14):
                bits = _bits(values[start : start + (1 << 14)]).astype(np.float32)
                both += bits.T @ bits
                n += len(bits)
        yield pa.RecordBatch.from_pydict({"n": [n], "both": [both.ravel().tolist()]})

    sums = fps.select("fp").mapInArrow(count, "n long, both array<double>")
    # 64 x 64 sums over all fingerprints come to the Spark driver, whatever their number.
    cells = sums.select(F.posexplode("both").alias("cell", "v")).groupBy("cell").agg(F.sum("v").alias("v"))
    n = sums.agg(F.sum("n")).first()[0] or 0
    both = np.zeros(BITS * BITS)
    for cell, v in cells.collect():
        both[cell] = v
    return int(n), both.reshape(BITS, BITS)


def _bits(values: np.ndarray) -> np.ndarray:
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(rows, axis=1, bitorder="little")


def group_bits(n: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Cut the 64 bits into ``partitions`` groups of near-equal size, correlated bits together."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    linked = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(partitions):
        size = len(left) // (partitions - k)
        group = [max(left, key=lambda b: (linked[b, left].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (linked[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def threshold_costs(values: np.ndarray, groups: list[list[int]], n: int, share: np.ndarray, max_bits: int) -> np.ndarray:
    """Estimated work per fingerprint, partition and threshold -1..max_bits: lookups plus candidates.

    Candidates are estimated from how often each bit is set, taking bits as independent.
    """
    bits = _bits(values)
    costs = np.zeros((len(values), len(groups), max_bits + 2))
    for i, group in enumerate(groups):
        within = np.zeros((len(values), max_bits + 1))
        within[:, 0] = 1
        for b in group:
            differs = np.where(bits[:, b] == 1, 1 - share[b], share[b])[:, None]
            moved = within * differs
            within -= moved
            within[:, 1:] += moved[:, :-1]
        lookups = np.cumsum([comb(len(group), t) for t in range(max_bits + 1)])
        costs[:, i, 1:] = lookups + n * np.cumsum(within, axis=1)
    return costs


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds with sum(t_i + 1) = max_bits + 1 of least total cost, and that cost, per fingerprint."""
    rows, partitions, steps = costs.shape
    best = np.full((rows, steps), np.inf)
    best[:, 0] = 0
    choices = np.zeros((partitions, rows, steps), np.int8)
    for i in range(partitions):
        reached = np.full((rows, steps), np.inf)
        for spent in range(steps):
            for total in range(spent, steps):
                cost = best[:, total - spent] + costs[:, i, spent]
                better = cost < reached[:, total]
                reached[better, total] = cost[better]
                choices[i, better, total] = spent
        best = reached
    thresholds = np.zeros((rows, partitions), np.int8)
    left = np.full(rows, steps - 1)
    for i in reversed(range(partitions)):
        spent = choices[i, np.arange(rows), left]
        thresholds[:, i] = spent - 1
        left = left - spent
    return thresholds, best[:, -1]


def choose_partitions(n: int, both: np.ndarray, max_bits: int) -> list[list[int]]:
    """The grouping whose estimated work for typical fingerprints is least; any grouping is exact."""
    share = both.diagonal() / max(n, 1)
    typical = np.random.default_rng(SEED).random((64, BITS)) < share
    values = np.packbits(typical, axis=1, bitorder="little").view(np.int64).ravel()
    groupings = [group_bits(n, both, m) for m in range(2, max_bits + 2)] or [[list(range(BITS))]]

    def work(groups: list[list[int]]) -> float:
        return float(allocate_thresholds(threshold_costs(values, groups, n, share, max_bits))[1].sum())

    return min(groupings, key=work)


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << b for b in bits)


def _flips(group: list[int], threshold: int) -> np.ndarray:
    """All ways to change at most ``threshold`` bits of a partition."""
    changed = [_mask(c) for k in range(threshold + 1) for c in combinations(group, k)]
    return np.array(changed, np.uint64).view(np.int64)


def _probe(
    batches: Iterator[pa.RecordBatch], groups: list[list[int]], n: int, share: np.ndarray, max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Partition values to look up for each fingerprint."""
    flips: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        everything = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(everything), 2048):
            values = everything[start : start + 2048]
            thresholds, _ = allocate_thresholds(threshold_costs(values, groups, n, share, max_bits))
            for i, group in enumerate(groups):
                mask = np.array([_mask(group)], np.uint64).view(np.int64)[0]
                for t in range(max_bits + 1):
                    chosen = values[thresholds[:, i] == t]
                    if len(chosen):
                        if (i, t) not in flips:
                            flips[i, t] = _flips(group, t)
                        keys = (chosen & mask)[:, None] ^ flips[i, t]
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array(np.full(keys.size, i, np.int8)),
                            "value": pa.array(keys.ravel()),
                            "a": pa.array(np.repeat(chosen, keys.shape[1])),
                        })


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)``: every pair of the distinct values in ``fps`` at most ``max_bits`` apart, once."""
    n, both = bit_statistics(fps)
    groups = choose_partitions(n, both, max_bits)
    share = both.diagonal() / max(n, 1)
    probe = partial(_probe, groups=groups, n=n, share=share, max_bits=max_bits)
    probes = fps.select("fp").mapInArrow(probe, "part byte, value long, a long")
    masks = [int(np.array([_mask(g)], np.uint64).view(np.int64)[0]) for g in groups]
    index = fps.select(
        F.col("fp").alias("b"),
        F.explode(F.array(*[
            F.struct(F.lit(i).cast("byte").alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
            for i, m in enumerate(masks)
        ])).alias("k"),
    ).select("b", "k.part", "k.value")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    on = (probes["part"] == index["part"]) & (probes["value"] == index["value"])
    return probes.join(index, on & close).select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, fp, component_id, key, least_key)`` for every row: its fingerprint and its group's least id.

    Texts that are null, empty or without words have fingerprint 0 and are linked like others.
    Rows that share an id each get a result. A null id never names a group unless no row of
    the group has an id; then ``component_id`` is null. ``key`` joins a result back to its row
    (``row_key``), ``least_key`` is the least of the group. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    # Written once: equal fingerprints (copies) are joined again below, and a written table can
    # be split there if one fingerprint holds many rows.
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    kinds = marked.groupBy("fp").agg(F.min(id_col).alias("least"), F.min("key").alias("least_key")).checkpoint()
    links = near_links(kinds, max_bits).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = component_labels(linked, links).withColumnRenamed("id", "fp")
    placed = kinds.join(labels, "fp", "left").select("fp", "least", "least_key", F.coalesce("component", "fp").alias("component"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"), F.min("least_key").alias("least_key"))
    groups = placed.drop("least_key").join(rekeyed(named, "component"), "component")
    groups = groups.select("fp", "component_id", "least_key").checkpoint()
    return marked.join(groups, "fp").select(id_col, "fp", "component_id", "key", "least_key")


def one_per_group(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents whose id is the least of their group; same columns.

    Rows of one group that share an id are one document and stay together. If no row of a group has
    an id, the text with the least key stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    (key,) = unused_names(docs, "_key")
    first = F.when(F.col("component_id").isNull(), F.col("key") == F.col("least_key"))
    kept = found.where(first.otherwise(F.col(id_col) == F.col("component_id"))).select(F.col("key").alias(key)).distinct()
    # What is kept grows with the documents, so both sides are shuffled at every size.
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    return keyed.join(written(kept, "kept-documents").hint("merge"), key, "left_semi").select(*docs.columns)
