"""Score texts with a probabilistic suffix tree over words.

A word is predicted from the longest context of preceding words that the tree holds. A context is kept only
if some word is so much more likely after it than after its shorter form that chance can't explain how often
it is there (a divergence test); all words not singled out share what is left in proportion to the shorter
context's distribution. The root predicts a word from its count c alone: (c + 1) / (N + V + 1), with N words
in the training texts and V distinct ones. A text ends with an end symbol, which is also the first context.

The tree grows with the corpus, so it is a table: every stretch of words that occurs in it, with what one
occurrence adds to the score of a text. A text's score is the sum over its stretches. Stretches that make up
a fixed share of the corpus or more can't be many, whatever its size; they go to every task, all others are
joined. Words and stretches are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.llm.text import map_rows
from variantgraph.session import short_lived, written

SEED = 42
END = b"\n"


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, SEED)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, c)``: how often each word, by hash, and the end symbol occur."""

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        counts: Counter[bytes] = Counter()
        for (text,) in documents:
            counts.update((text or b"").lower().split())
            counts[END] += 1
            if len(counts) > 300_000:
                yield from _hashed(counts)
                counts.clear()
        yield from _hashed(counts)

    return map_rows(docs.select(text_col), "word long, n long", rows).groupBy("word").agg(F.sum("n").alias("c"))


def _hashed(counts: Counter) -> Iterator[tuple[int, int]]:
    for word, n in counts.items():
        h = word_hash(word)
        yield h - (1 << 64) if h >> 63 else h, n


def pair_hash(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hash of stretches from the hashes of all but their last and all but their first word.

    Equals Spark's ``xxhash64(context, shorter)``.
    """
    p1, p2, p3, p4, p5 = (
        np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
    )

    def turned(x: np.ndarray, by: int) -> np.ndarray:
        return x << np.uint64(by) | x >> np.uint64(64 - by)

    h = np.full(len(context), SEED, np.uint64)
    for value in (context, shorter):
        h = (h + p5 + np.uint64(8)) ^ (turned(value * p2, 31) * p1)
        h = turned(h, 27) * p1 + p4
        h = (h ^ h >> np.uint64(33)) * p2
        h = (h ^ h >> np.uint64(29)) * p3
        h ^= h >> np.uint64(32)
    return h


def sieve_bits(n_keys: int) -> int:
    """Power of two of the bits that a sieve of ``n_keys`` has: 8 or more a key, between 8 MB and 64 MB in all."""
    return min(max(26, (8 * n_keys - 1).bit_length()), 29)


class Sieve:
    """Which hashes may be in a table: never wrong about one that is, and of bounded size for any table.

    It grows with the table, as otherwise ever more hashes that aren't in a large one would pass and be shuffled.
    """

    def __init__(self, keys: DataFrame, column: str):
        n_bits = sieve_bits(keys.count())
        self.places = np.uint64((1 << n_bits) - 1)
        place = f"{column} & {int(self.places)}"
        found = keys.groupBy(F.expr(f"cast(shiftright({place}, 6) as int)").alias("at")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 as int)))").alias("bits")
        ).toArrow()
        self.bits = np.zeros(1 << n_bits - 6, np.uint64)
        self.bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes & self.places) >> np.uint64(6)
        return (self.bits[at.astype(np.int64)] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


class Vocabulary(dict):
    """Hashes of words, each computed once; starts anew once there are over ``most`` words."""

    most = 300_000

    def __missing__(self, word: bytes) -> int:
        self[word] = h = word_hash(word)
        return h

    def sequences(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts, each text between end symbols, and how many each text has with both."""
        if len(self) > self.most:
            self.clear()
        words, lengths = [], []
        for text in texts:
            found = (text or b"").lower().split()
            words += (END, *found, END)
            lengths.append(len(found) + 2)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words)), np.array(lengths)


def _before(lengths: np.ndarray) -> np.ndarray:
    """How many words of its text are before each word."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _longer(stretches: np.ndarray) -> np.ndarray:
    """From the hashes of the stretches that end at each word, those of the stretches one word longer."""
    return pair_hash(np.concatenate([stretches[:1], stretches[:-1]]), stretches)


def _repeated_stretches(docs: DataFrame, length: int, sieve: Sieve, least: int, text_col: str) -> DataFrame:
    """``(context, shorter, n)`` of stretches of ``length`` + 1 words that occur ``least`` times or more.

    Both shorter stretches inside one occur as often, so those that can't be in ``sieve`` end the search.
    """
    sent = docs.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = Vocabulary(), sent.value
        held: list[np.ndarray] = []
        waiting = 0

        def summed() -> Iterator[pa.RecordBatch]:
            pairs = np.concatenate(held, axis=1)
            held.clear()
            _, first, n = np.unique(pairs[2], return_index=True, return_counts=True)
            order = np.argsort(pairs[0, first], kind="stable")  # neighbours with one context take less room
            first, n = first[order], n[order]
            for start in range(0, len(first), 1 << 16):
                context, shorter = pairs[:2, first[start : start + (1 << 16)]].view(np.int64)
                yield pa.RecordBatch.from_pydict({"context": context, "shorter": shorter, "n": n[start : start + (1 << 16)]})

        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                stretches, lengths = vocabulary.sequences(batch.column(0).slice(start, 512).cast(pa.binary()).to_pylist())
                for _ in range(length - 1):
                    stretches = _longer(stretches)
                may = known.may_hold(stretches)
                at = np.flatnonzero(may[1:] & may[:-1] & (_before(lengths)[1:] >= length)) + 1
                context, shorter = stretches[at - 1], stretches[at]
                held.append(np.stack([context, shorter, pair_hash(context, shorter)]))
                waiting += len(at)
                if waiting > 3_000_000:
                    yield from summed()
                    waiting = 0
        if held:
            yield from summed()

    counted = docs.select(text_col).mapInArrow(count, "context long, shorter long, n long")
    # Each task has added up its own, so adding up once more before the shuffle would save nothing.
    dealt = counted.repartition("context", "shorter")
    return dealt.groupBy("context", "shorter").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


@dataclass
class SuffixTree:
    """``stretches``: ``(stretch, n, root, gain, rest)``, what each occurrence of a stretch adds to log10 scores.

    ``root``: for a single word, over a word that never occurs. ``gain``: for the last word, if it is
    singled out after the others. ``rest``: for the next word, if the stretch is a context.
    """

    stretches: DataFrame
    depth: int
    n_words: int
    unseen: float  # log10 root probability of a word that never occurs


def learn(
    docs: DataFrame, counts: DataFrame, depth: int = 3, least: int = 3, least_gain: float = 4.0, text_col: str = "text"
) -> SuffixTree:
    """Learn a tree from all texts of ``docs``; ``counts`` are their ``word_counts``.

    ``depth``: the longest context in words. ``least``: how often a word must follow a context to be
    looked at, however large the corpus. ``least_gain``: a word is singled out after a context if that makes
    its occurrences there more likely by this much, as a natural logarithm, than the shorter context does;
    contexts without such a word are not kept.
    """
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    scale = float(np.log10(n + v + 1))
    root = F.log10(F.col("c") + 1)
    none = F.lit(0.0)
    parts = [counts.select(F.col("word").alias("stretch"), F.col("c").alias("n"), root.alias("root"), none.alias("gain"), none.alias("rest"))]
    known = counts.where(F.col("c") >= least).select(F.col("word").alias("stretch"), F.col("c").alias("n"), (root - scale).alias("p"))
    with short_lived(docs.sparkSession, "suffix-tree-steps") as write:
        for length in range(1, depth + 1):
            found = _repeated_stretches(docs, length, Sieve(known, "stretch"), least, text_col)
            # Stretches grow with the corpus, so both sides of these joins are shuffled at every size.
            before = known.select(F.col("stretch").alias("context"), F.col("n").alias("n_context")).hint("merge")
            shorter = known.select(F.col("stretch").alias("shorter"), F.col("p").alias("p_shorter")).hint("merge")
            likely = (F.col("n") - 0.5) / F.greatest("n_context", "n")
            found = write(
                found.join(before, "context")
                .join(shorter, "shorter")
                .select("context", F.xxhash64("context", "shorter").alias("stretch"), "n", "n_context", "p_shorter", likely.alias("likely")),
                "stretches",
            )
            singled = F.col("n") * (F.ln("likely") - F.col("p_shorter") * math.log(10)) >= least_gain
            left = F.greatest(1 - F.sum("likely"), F.lit(1e-6)) / F.greatest(1 - F.sum(F.pow(F.lit(10.0), "p_shorter")), F.lit(1e-6))
            rest = write(
                found.where(singled).groupBy("context").agg(F.first("n_context").alias("n"), F.log10(left).alias("rest")), "contexts"
            )
            shared = F.col("p_shorter") + F.coalesce("rest", none)
            known = write(
                found.join(rest.select("context", "rest").hint("merge"), "context", "left").select(
                    "stretch", "n", F.when(singled, F.log10("likely")).otherwise(shared).alias("p"),
                    F.when(singled, F.log10("likely") - shared).alias("gain"),
                ),
                "known-stretches",
            )
            parts.append(rest.select(F.col("context").alias("stretch"), "n", none.alias("root"), none.alias("gain"), "rest"))
            parts.append(known.where("gain is not null").select("stretch", "n", none.alias("root"), "gain", none.alias("rest")))
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        sums = [F.sum(c).alias(c) for c in ("root", "gain", "rest")]
        return SuffixTree(written(every.groupBy("stretch").agg(F.max("n").alias("n"), *sums), "suffix-tree"), depth, int(n), -scale)


def score_texts(
    docs: DataFrame, tree: SuffixTree, common_share: float = 1e-6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``n_tokens`` counts the words and the end, ``n_known`` those that occur in the training texts,
    ``train_tokens`` all of these; ``base_score`` is the log10 probability by the root alone,
    ``score`` by the whole tree. A null text is an empty one: just an end. Repeated rows each get a
    result; an empty table gives no rows. ``common_share`` changes no result: stretches that are at
    least this share of the training words are sent to every task, all others joined.
    """
    least = max(2, int(tree.n_words * common_share))
    values = tree.stretches.select("stretch", "n", "root", (F.col("root") + F.col("gain") + F.col("rest")).alias("all"))
    often = values.where(F.col("n") >= least)
    common = often.orderBy("stretch").toArrow()
    keys = common["stretch"].to_numpy()
    rare = values.where(F.col("n") < least)
    sent = docs.sparkSession.sparkContext.broadcast(
        (keys, common["root"].to_numpy(), common["all"].to_numpy(), Sieve(often, "stretch"), Sieve(rare, "stretch"))
    )
    depth = tree.depth
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"row long, stretch long, id {kind}, n_tokens long, found long, root double, total double"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield from _score_batch(sent.value, depth, vocabulary, *part.columns)

    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = read.mapInArrow(rows, schema)
    whole = F.col("n_tokens").isNotNull()
    joined = rare.select(F.col("stretch").alias("rare"), F.col("root").alias("rare_root"), F.col("all").alias("rare_all")).hint("merge")
    added = read.join(joined, ~whole & (F.col("stretch") == F.col("rare")), "left").where(whole | F.col("rare").isNotNull())
    unseen = F.max("n_tokens") * F.lit(tree.unseen)
    scores = added.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_tokens").alias("n_tokens"), (F.sum("found") + F.count_if(F.col("rare_root") > 0)).alias("n_known"),
        F.lit(tree.n_words).cast("long").alias("train_tokens"),
        (unseen + F.sum("root") + F.coalesce(F.sum("rare_root"), F.lit(0.0))).alias("base_score"),
        (unseen + F.sum("total") + F.coalesce(F.sum("rare_all"), F.lit(0.0))).alias("score"),
    )
    return written(scores.drop("row"), "tree-scores")


def _score_batch(
    common: tuple, depth: int, vocabulary: Vocabulary, row: pa.Array, ids: pa.Array, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """A row per text with what common stretches add to it, then one for each of its stretches that is to be joined."""
    keys, root_of, all_of, often, sieve = common
    stretches, lengths = vocabulary.sequences(texts.cast(pa.binary()).to_pylist())
    before, text = _before(lengths), np.repeat(np.arange(len(lengths)), lengths)
    found, root, total = (np.zeros(len(lengths)) for _ in range(3))
    owners, others = [], []
    for length in range(depth + 1):
        # A text's two end symbols count once: the first is a context, the last is predicted.
        there = before >= max(1, length)
        hashes, owner = stretches[there], text[there]
        if len(keys):
            tried = np.flatnonzero(often.may_hold(hashes))
            wanted = hashes[tried].view(np.int64)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found_at = keys[at] == wanted
            known = np.zeros(len(hashes), bool)
            known[tried[found_at]] = True
            at, by = at[found_at], owner[known]
            root += np.bincount(by, root_of[at], len(lengths))
            total += np.bincount(by, all_of[at], len(lengths))
            if not length:
                found += np.bincount(by, minlength=len(lengths))
            hashes, owner = hashes[~known], owner[~known]
        may = sieve.may_hold(hashes)
        owners.append(owner[may])
        others.append(hashes[may])
        stretches = _longer(stretches)
    names = ["row", "stretch", "id", "n_tokens", "found", "root", "total"]
    # A text's own row meets no stretch; its number there deals such rows out evenly.
    yield pa.RecordBatch.from_arrays([row, row, ids, *map(pa.array, (lengths - 1, found.astype(np.int64), root, total))], names)
    owner, hashes = np.concatenate(owners), np.concatenate(others).view(np.int64)
    none = [pa.nulls(len(owner), kind) for kind in (ids.type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
    yield pa.RecordBatch.from_arrays([row.take(pa.array(owner)), pa.array(hashes), *none], names)
