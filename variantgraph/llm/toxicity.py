"""Toxicity scores that don't depend on which group a text mentions.

A logistic model over words and word beginnings is fitted to labelled documents. Words like the
name of a religion can go with toxic labels by chance or by habit of the labellers. So each
labelled text that mentions a group is also read with the mention swapped for another group, and
the fit is penalised for any change of score between the two. Neutral mentions then add nothing.

Word beginnings catch inflected and compound forms of an insult that are too rare one by one.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.llm.text import map_rows
from variantgraph.session import written

SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
BEGINNINGS = range(4, 10)  # bytes

# Terms for groups of people; within a line, each can stand for any other.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "female male transgender",
    "gay lesbian straight bisexual",
    "black white asian latino",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "immigrants refugees foreigners natives",
    "disabled deaf blind",
    "frauen männer mädchen jungen",
    "muslime christen juden",
    "femmes hommes filles garçons",
    "musulmans chrétiens juifs",
    "mujeres hombres niñas niños",
    "musulmanes cristianos judíos",
)


def swaps(groups: Iterable[str] = IDENTITY_TERMS) -> dict[bytes, bytes]:
    """Each term with the next one of its line."""
    found = {}
    for group in groups:
        terms = group.encode().split()
        found |= dict(zip(terms, terms[1:] + terms[:1]))
    return found


def distinct_words(text: bytes | None) -> set[bytes]:
    """The words of a text in lower case, without ASCII punctuation."""
    return set((text or b"").decode("utf-8", "replace").lower().encode().translate(SPACED).split())


def word_features(word: bytes) -> list[bytes]:
    """The word itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if n <= len(word))]


def text_features(words: Iterable[bytes]) -> set[bytes]:
    return {f for w in words for f in word_features(w)}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features and a constant; the score is their logistic sum."""

    weights: dict[bytes, float]
    constant: float

    def score(self, text: bytes | None) -> float:
        found = {f for w in distinct_words(text) for f in word_features(w) if f in self.weights}
        total = self.constant + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def telling_features(sample: DataFrame, least_chi2: float) -> list[bytes]:
    """Features whose presence goes with the label: chi-square over ``least_chi2``, strongest first.

    ``sample`` has ``text`` and ``toxic``. Presence is counted over all its documents.
    """

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        toxic, clean = Counter(), Counter()
        for text, label in documents:
            (toxic if label else clean).update(text_features(distinct_words(text)))
            if len(toxic) + len(clean) > 500_000:
                yield from ((f, toxic[f], clean[f]) for f in toxic.keys() | clean.keys())
                toxic, clean = Counter(), Counter()
        yield from ((f, toxic[f], clean[f]) for f in toxic.keys() | clean.keys())

    totals = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, n_toxic = float(totals[0]), float(totals[1])
    if not 0 < n_toxic < n:
        return []
    counted = map_rows(sample.select("text", "toxic"), "feature binary, a long, b long", rows)
    a, b = F.col("a"), F.col("b")
    agree = a * (n - n_toxic - b) - b * (n_toxic - a)
    chi2 = n * agree * agree / ((a + b) * (n - a - b) * n_toxic * (n - n_toxic))
    sums = counted.groupBy("feature").agg(F.sum("a").cast("double").alias("a"), F.sum("b").cast("double").alias("b"))
    strong = sums.where(a + b < n).withColumn("chi2", chi2).where(F.col("chi2") > least_chi2)
    return [bytes(r["feature"]) for r in strong.orderBy(F.desc("chi2"), "feature").collect()]


def fit_logistic(
    rows: list[list[int]], labels: np.ndarray, changes: list[tuple[list[int], list[int]]], n_features: int,
    ridge: float, fairness: float, steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Weights that fit ``labels``, small in square, and that ``changes`` (features gone, features come) leave the score alone."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.array([f for r in rows for f in r], np.int64)
    swap = np.array([i for i, (gone, come) in enumerate(changes) for _ in gone + come], np.int64)
    swapped = np.array([f for gone, come in changes for f in gone + come], np.int64)
    sign = np.array([s for gone, come in changes for s in [-1.0] * len(gone) + [1.0] * len(come)])
    rate = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weights, speed, scale = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    weights[-1] = np.log(rate / (1 - rate))
    for step in range(1, steps + 1):  # Adam on the whole sample
        total = weights[-1] + np.bincount(doc, weights[feature], len(rows))
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / len(rows)
        slope = np.append(np.bincount(feature, error[doc], n_features), error.sum())
        slope[:-1] += ridge * weights[:-1] / len(rows)
        if len(changes):
            change = np.bincount(swap, sign * weights[swapped], len(changes))
            slope[:-1] += 2 * fairness / len(changes) * np.bincount(swapped, sign * change[swap], n_features)
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.999 * scale + 0.001 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-10)
    return weights[:-1], float(weights[-1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    least_chi2: float = 25.0,
    ridge: float = 0.5,
    fairness: float = 1.0,
    identity_terms: Iterable[str] = IDENTITY_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the documents with a label, at most about ``max_documents`` chosen by a hash of the id.

    Every feature whose presence among them goes with the label, by a chi-square over ``least_chi2``, gets a weight.

    Null labels and ids are left out. Without labels of both kinds the score is one constant: the
    share of toxic labels, or 0.5 without any label.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).dropDuplicates(["_id"])
    share = min(1.0, max_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The labels chosen are bounded by max_documents, so they can be sent to every task.
    sample = written(
        docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", "toxic"),
        "toxicity-sample",
    )
    features = telling_features(sample, least_chi2)
    other = swaps(identity_terms)
    mentions = {f for term in other for f in word_features(term)}
    number = {f: i for i, f in enumerate(dict.fromkeys([*features, *sorted(mentions)]))}

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        for text, label in documents:
            words = distinct_words(text)
            here = {number[f] for f in text_features(words) if f in number}
            there = here
            if not words.isdisjoint(other):
                swapped = text_features({other.get(w, w) for w in words})
                there = {number[f] for f in swapped if f in number}
            yield label, sorted(here), sorted(here - there), sorted(there - here)

    read = map_rows(sample, "toxic int, here array<int>, gone array<int>, come array<int>", rows).collect()
    if not read:
        return ToxicityModel({}, 0.0)
    labels_read = np.array([r["toxic"] for r in read], float)
    changes = [(r["gone"], r["come"]) for r in read if r["gone"] or r["come"]]
    weights, constant = fit_logistic([r["here"] for r in read], labels_read, changes, len(number), ridge, fairness)
    return ToxicityModel({f: float(weights[i]) for f, i in number.items() if weights[i]}, constant)


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row, 0 to 1. A null or empty text gets the score of a text without telling words."""

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        # Most words tell nothing; remembering which do saves looking up all their beginnings.
        telling: dict[bytes, list[bytes]] = {}
        for doc, text in documents:
            if len(telling) > 200_000:
                telling.clear()
            found: set[bytes] = set()
            for w in distinct_words(text):
                hits = telling.get(w)
                if hits is None:
                    hits = telling[w] = [f for f in word_features(w) if f in model.weights]
                if hits:
                    found.update(hits)
            total = model.constant + sum(model.weights[f] for f in sorted(found))
            yield doc, float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), f"`{id_col}` {kind}, score double", rows)
