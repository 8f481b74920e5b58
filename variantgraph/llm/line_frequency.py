"""Quality rules from how often a line recurs across the documents of one host.

Menus, licence notes and other boilerplate are lines that many documents of a host share. Every normalised
line is hashed and its distinct documents are counted per host; lines above the limit are removed, and a
document that loses most of its words with them is rejected.

Copies must not turn each other's prose into boilerplate, so documents of a host with the same text count as
one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantgraph.llm.text import map_rows, row_key, unused_names
from variantgraph.operators.skew import rekeyed
from variantgraph.session import written

SEED = 42
SYMBOLS = b"#*$%&|<>"
NOT_IN_WORD_CHARS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))  # white space; bytes that continue a character
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MEASURES = (
    "key long, host long, origin long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, lines array<struct<line: long, words: int>>"
)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_hash(line: bytes) -> int | None:
    """Hash of a line in lower case with single spaces; None for a line without words."""
    words = line.lower().split()
    return _signed(xxhash.xxh64_intdigest(b" ".join(words), SEED)) if words else None


def line_hash_column(line: Column) -> Column:
    """``line_hash`` as a Spark expression."""
    lower = F.translate(line, ASCII_UPPER, ASCII_UPPER.lower())
    return F.xxhash64(F.trim(F.regexp_replace(lower, r"[\x20\x09-\x0D]+", " ")))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(words) < 3:
        return 0
    w = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    # Odd factors tell the orders of the same three words apart; sums wrap around at 64 bits.
    windows = w[:-2] * np.uint64(0x9E3779B97F4A7C15) + w[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + w[2:]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    covered = np.zeros(len(words), bool)
    if same.any():
        again = np.concatenate([order[1:][same], order[:-1][same]])
        for offset in range(3):
            covered[again + offset] = True
    return int(covered.sum())


def measure(text: bytes | None) -> tuple:
    """Counts of one text and its distinct lines, each with the words it holds in all its places."""
    text = text or b""
    words = text.split()
    seen: set[bytes] = set()
    n_dup, lines = 0, {}
    for line in text.split(b"\n"):
        key = line_hash(line)
        if key is None:
            continue
        n_dup += line in seen
        seen.add(line)
        lines[key] = lines.get(key, 0) + len(line.split())
    return (
        len(words), len(text.translate(None, NOT_IN_WORD_CHARS)), len(text) - len(text.translate(None, SYMBOLS)),
        n_dup, repeated_words(words), [{"line": k, "words": n} for k, n in lines.items()],
    )


def common_lines(measured: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """``(host, line)`` of lines in more than ``min_documents`` documents and ``max_share`` of the host's.

    Documents with the same ``origin`` count once.
    """
    origins = measured.select("host", "origin", F.explode("lines.line").alias("line")).distinct()
    found = origins.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_documents)
    sizes = measured.select("host", "origin").distinct().groupBy("host").agg(F.count("*").alias("n_host"))
    return found.join(sizes, "host").where(F.col("n") > F.col("n_host") * max_share).select("host", "line")


def judge_documents(
    docs: DataFrame,
    max_share: float = 0.005,
    min_documents: int = 10,
    min_left: float = 0.5,
    min_words: int = 50,
    max_repeated: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the ``common`` lines in it.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` of them inside
    repeated three-word windows. ``kept``: not so, and at least ``min_left`` of the words are
    left without the common lines. A null text counts as empty and fails; a null host is a host
    of its own; repeated rows each get a result; an empty table gives no rows. ``key`` joins a
    result back to its row (``row_key``).
    """

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        for doc, key, host, origin, text in documents:
            yield doc, key, host, origin, *measure(text)

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    host = F.xxhash64(F.col(host_col).isNull(), F.col(host_col))
    source = docs.select(
        id_col, row_key(id_col, text_col).alias("key"), host.alias("host"), F.xxhash64(text_col).alias("origin"), text_col
    )
    measured = written(
        map_rows(source, f"`{id_col}` {kind}, {MEASURES}", rows).withColumn("row", F.monotonically_increasing_id()),
        "line-measures",
    )
    common = written(common_lines(measured, max_share, min_documents), "common-lines")
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.*")
    lost = (
        lines.join(common, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("lost"), F.collect_list("line").alias("common"))
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (
        measured.drop("lines").join(rekeyed(lost, "row"), "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))
        .drop("row", "host", "origin")
    )


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their common lines; same columns.

    ``n_chars``, if there is one, is counted anew where lines went.
    """
    judged = judge_documents(docs, id_col=id_col, text_col=text_col, **rules).where("kept")
    key, common = unused_names(docs, "_key", "_common")
    kept = written(judged.groupBy(F.col("key").alias(key)).agg(F.first("common").alias(common)), "kept-documents")
    # What is kept grows with the documents, so both sides are shuffled at every size.
    joined = docs.withColumn(key, row_key(id_col, text_col)).join(kept.hint("merge"), key)
    lines = F.filter(
        F.split(text_col, "\n"), lambda x: ~F.coalesce(F.array_contains(common, line_hash_column(x)), F.lit(False))
    )
    joined = joined.withColumn(
        text_col, F.when(F.col(common).isNull(), F.col(text_col)).otherwise(F.array_join(lines, "\n"))
    )
    if "n_chars" in docs.columns:
        count = F.char_length(text_col).cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col(common).isNull(), F.col("n_chars")).otherwise(count))
    return joined.select(*docs.columns)
