"""Mix sources to target weights by fitting each source's word budget exactly.

Documents are counted by exact length. A source whose target exceeds its size is taken whole as
often as it fits; the rest of its budget is spread evenly over the lengths, and the last few
words are fitted by a bounded-knapsack search over the lengths still available. The plan says
how many documents of each length to take; which ones is decided by a seeded order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantgraph.llm.text import row_key, unused_names
from variantgraph.operators.ordering import number_rows
from variantgraph.session import written

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words in a text; none in a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` for ``(source, source_size)``.

    Sources in order (null last) get ``weights`` in turn and share the sum of all sizes. A target
    stops at ``max_repeats`` times its source; what is over is shared again by weight.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], name="rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = written(ranked.withColumn("weight", weight), "source-weights")
    most = F.col("source_size") * F.lit(float(max_repeats))
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight. Sources that reach their limit leave more to the others, so it
    # rises until no further source is full; each pass fills one at least.
    per_weight = 0.0
    while True:
        full = most <= F.col("weight") * per_weight
        taken, left = ranked.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not left:
            break
        risen = (total - (taken or 0.0)) / left
        if risen <= per_weight:
            break
        per_weight = risen
    target = F.least(most, F.col("weight") * per_weight) if per_weight else F.lit(0.0)
    return ranked.select("source", "source_size", target.alias("target"))


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below.

    ``lengths`` are distinct and positive. The same share of every length is taken first, so the
    choice keeps the source's mix of short and long texts.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    share = min(1.0, budget / total) if total else 0.0
    taken, due = [], 0.0
    for c in counts:
        before, due = int(due), due + share * c
        taken.append(min(c, int(due) - before))
    left = budget - sum(n * k for n, k in zip(lengths, taken))
    by_length = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in by_length:  # the even share can be over by a few documents
        while left < 0 and taken[i]:
            taken[i] -= 1
            left += lengths[i]
    for i in by_length:  # or under
        more = min(counts[i] - taken[i], max(0, left - 2 * lengths[by_length[0]]) // lengths[i])
        taken[i] += more
        left -= more * lengths[i]
    for i, more in _fill(lengths, [c - k for c, k in zip(counts, taken)], left).items():
        taken[i] += more
    return taken


def _fill(lengths: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """Bounded knapsack: a choice whose sum is the largest possible up to ``budget``.

    Bit b of ``reachable`` says that b words can be reached. A count is cut into powers of two,
    each of which is one shift of all reachable sums.
    """
    reachable, within, steps = 1, (1 << (budget + 1)) - 1, []
    for i, (n, c) in enumerate(zip(lengths, counts)):
        pack = 1
        c = min(c, budget // n)
        while c and not reachable >> budget & 1:
            pack = min(pack, c)
            steps.append((i, pack, reachable))
            reachable |= (reachable << (n * pack)) & within
            c -= pack
            pack *= 2
    at, chosen = reachable.bit_length() - 1, {}
    for i, pack, before in reversed(steps):
        if not before >> at & 1:
            chosen[i] = chosen.get(i, 0) + pack
            at -= pack * lengths[i]
    return chosen


def _plan(rows: pd.DataFrame, max_repeats: int) -> pd.DataFrame:
    """For one source: whole rounds, and documents taken once more, per length."""
    rows = rows.sort_values("size", ignore_index=True)
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    rounds = min(max_repeats, int(target // total)) if total else 0
    rest = 0 if rounds == max_repeats else round(target - rounds * total)
    some = rows["size"] > 0
    extra = pd.Series(0, index=rows.index)
    extra[some] = fit_budget(rows["size"][some].tolist(), rows["n"][some].tolist(), rest)
    return rows.assign(rounds=rounds, extra=extra)[["source", "size", "n", "source_size", "target", "rounds", "extra"]]


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = 3,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``size`` in words, its source's size and target, and ``copies`` to take.

    Columns: id_col, source, size, source_size, target, copies, taken (size x copies), key. Null
    texts have size 0; a null source is a source of its own, last in order; documents of size 0
    are taken as often as their whole source; repeated rows each get a result. The same input and
    seed give the same mix. An empty table gives no rows.
    """
    key = row_key(id_col, text_col)
    sized = written(
        docs.select(
            F.col(id_col), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
            key.alias("key"), F.xxhash64(F.lit(seed), key).alias("lot"),
        ),
        "document-sizes",
    )
    counts = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "documents-by-length")
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    budgets = counts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    source_type = docs.schema[source_col].dataType.simpleString()
    # One row per distinct length: a source of w words has fewer than sqrt(2 w) of them.
    plan = written(
        budgets.groupBy("source").applyInPandas(
            lambda rows: _plan(rows, max_repeats),
            f"source {source_type}, size long, n long, source_size long, target double, rounds long, extra long",
        ),
        "mix-plan",
    )
    same = sized["source"].eqNullSafe(plan["source"]) & (sized["size"] == plan["size"])
    planned = sized.join(plan, same).drop(plan["source"]).drop(plan["size"])
    # Only where some documents of a length are taken once more does their order matter.
    clear = F.col("extra").isin(0) | (F.col("extra") == F.col("n"))
    drawn = _first_by_lot(planned.where(~clear))
    once_more = (F.col("extra") > 0).cast("long")
    copies = planned.where(clear).withColumn("copies", F.col("rounds") + once_more).unionByName(drawn)
    return copies.select(
        id_col, "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), "key"
    )


def _first_by_lot(planned: DataFrame) -> DataFrame:
    """Add ``copies``: one more for the first ``extra`` documents of each source and length by lot.

    Rows are numbered in one order over all groups; a group starts after the documents of all
    groups before it, so no group has to meet in one task.
    """
    numbered = number_rows(planned, ["source", "size", "lot", "key"], name="pos")
    groups = number_rows(planned.select("source", "size", "n").distinct(), ["source", "size"], name="group")
    # Running totals over the groups, again without one task for all: totals of blocks first.
    blocked = groups.withColumn("block", F.floor(F.col("group") / 4096))
    blocks = blocked.groupBy("block").agg(F.sum("n").alias("docs"))
    before = blocks.select(
        F.col("block"), (F.sum("docs").over(Window.orderBy("block")) - F.col("docs")).alias("before")
    )
    inside = F.sum("n").over(Window.partitionBy("block").orderBy("group")) - F.col("n")
    starts = blocked.withColumn("inside", inside).join(before, "block").select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), (F.col("before") + F.col("inside")).alias("start")
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    placed = numbered.join(written(starts, "group-starts"), same)
    more = (F.col("pos") - F.col("start") <= F.col("extra")).cast("long")
    return placed.withColumn("copies", F.col("rounds") + more).drop("pos", "start", "_source", "_size")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    Rows repeated with one id and text are taken equally often.
    """
    taken = mix_sources(docs, id_col=id_col, text_col=text_col, **options).where("copies > 0")
    key, times, copy = unused_names(docs, "_key", "_times", "_copy")
    copies = written(taken.groupBy(F.col("key").alias(key)).agg(F.max("copies").alias(times)), "mix-copies")
    # The copies grow with the documents, so both sides are shuffled at every size.
    joined = docs.withColumn(key, row_key(id_col, text_col)).join(copies.hint("merge"), key)
    numbers = F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))).alias(copy)
    return joined.select(*docs.columns, numbers).drop(copy)
