"""From method comparisons to class relations.

A comparison row says how a method of class1 in program1 matches a method of class2 in
program2. Counting labels per class pair gives three shares, and the first share that reaches
its threshold names the relation type. Every operator here is one aggregation over the rows;
the whole relation table for all program pairs is a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.functions.labels import (
    DEFAULT_THRESHOLD,
    MATCH_LABELS,
    NO_MATCH,
    is_match,
    label_counts,
    relation_type,
    shares,
    total_matches,
)
from variantgraph.operators.ordering import number_rows, number_small
from variantgraph.sources.tables import PAIR_KEYS, RELATION_COLUMNS


def valid_matches(comparisons: DataFrame) -> DataFrame:
    """Rows whose result is a label: SQL nulls and the exact text NULL drop, nothing else."""
    return comparisons.where(is_match("result"))


def program_pair_filter(comparisons: DataFrame, program1: str, program2: str) -> DataFrame:
    """Valid rows of one ordered program pair; the names are compared as values."""
    return valid_matches(comparisons).where(
        (F.col("program1") == F.lit(program1)) & (F.col("program2") == F.lit(program2))
    )


def match_counts(comparisons: DataFrame) -> DataFrame:
    """Valid rows per class pair and label; repeated rows each count, nulls group together."""
    return valid_matches(comparisons).groupBy(*PAIR_KEYS, "result").agg(F.count("*").alias("n"))


def sorted_matches(comparisons: DataFrame) -> DataFrame:
    """match_counts with ``pos``: its place in ascending key order, nulls first."""
    return number_rows(match_counts(comparisons), [*PAIR_KEYS, "result"], name="pos")


def program_pairs(comparisons: DataFrame) -> DataFrame:
    """Distinct ordered program pairs with at least one valid comparison."""
    return valid_matches(comparisons).select("program1", "program2").distinct()


def first_program_pairs(comparisons: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` program pairs in ascending order, nulls first, with ``pos``."""
    order = [F.col("program1").asc_nulls_first(), F.col("program2").asc_nulls_first()]
    top = program_pairs(comparisons).orderBy(*order).limit(n)
    return number_small(top, order).withColumn("pos", F.col("pos").cast("int"))


def remaining_program_pairs(comparisons: DataFrame, n: int = 10) -> DataFrame:
    """Program pairs left after taking the first ``n``; a distinct set difference."""
    first = first_program_pairs(comparisons, n).select("program1", "program2")
    return program_pairs(comparisons).subtract(first)


def match_pivot(comparisons: DataFrame) -> DataFrame:
    """Five zero-filled label counts per class pair, in one aggregation."""
    return valid_matches(comparisons).groupBy(*PAIR_KEYS).agg(*label_counts("result"))


def similarity_ratios(comparisons: DataFrame) -> DataFrame:
    """Total of recognised matches and the three shares per class pair."""
    return match_pivot(comparisons).select(
        *PAIR_KEYS, total_matches().alias("total"), *shares()
    )


def relation_types(comparisons: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Relation type per class pair with one shared threshold."""
    return (
        match_pivot(comparisons)
        .select(*PAIR_KEYS, *shares())
        .select(*PAIR_KEYS, relation_type(threshold).alias("type"))
    )


def relations_from_counts(
    counts: DataFrame,
    parametric_threshold: float = DEFAULT_THRESHOLD,
    subtyping_threshold: float | None = None,
    overloading_threshold: float | None = None,
) -> DataFrame:
    """Complete label counts (keys plus n_*) into the 14-column relation table."""
    with_shares = counts.select(*PAIR_KEYS, *[F.col(c) for c in RELATION_COLUMNS[4:9]],
                                *shares(), total_matches().alias("total"))
    return with_shares.select(
        *RELATION_COLUMNS[:13],
        relation_type(parametric_threshold, subtyping_threshold, overloading_threshold).alias("type"),
    )


def class_relations(
    comparisons: DataFrame,
    parametric_threshold: float = DEFAULT_THRESHOLD,
    subtyping_threshold: float | None = None,
    overloading_threshold: float | None = None,
) -> DataFrame:
    """The relation table for every ordered program pair at once.

    One row per class pair with valid rows: five label counts, their total, three shares
    (null when the total is 0) and the type. Unknown labels make a row but count nowhere.
    """
    return relations_from_counts(
        match_pivot(comparisons), parametric_threshold, subtyping_threshold, overloading_threshold
    )


def class_relations_for_pair(
    comparisons: DataFrame, program1: str, program2: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The relation table of one ordered program pair; the filter reaches the scan."""
    return class_relations(program_pair_filter(comparisons, program1, program2), threshold)


def threshold_sweep(
    comparisons: DataFrame, thresholds: Sequence[float] = (0.5, 0.6, 0.7, 0.8, 0.9)
) -> DataFrame:
    """Relations per program pair and type for each shared threshold, in one pass.

    The label counts are computed once; each class pair is then typed under every threshold
    by exploding a literal array, so no join is needed.
    """
    pivot = match_pivot(comparisons).select(*PAIR_KEYS, *shares())
    swept = pivot.select(
        "program1", "program2", "parametric", "subtyping", "overloading",
        F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"),
    )
    typed = swept.select(
        "threshold", "program1", "program2", relation_type(F.col("threshold")).alias("type")
    )
    return typed.groupBy("threshold", "program1", "program2", "type").agg(
        F.count("*").alias("n_relations")
    )


def top_compared_classes(comparisons: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` class pairs with the most valid comparisons, ties by keys, with ``rank``."""
    counts = valid_matches(comparisons).groupBy(*PAIR_KEYS).agg(F.count("*").alias("n"))
    order = [F.col("n").desc()] + [F.col(k).asc_nulls_first() for k in PAIR_KEYS]
    top = counts.orderBy(*order).limit(n)
    return number_small(top, order, name="rank").withColumn("rank", F.col("rank").cast("int"))


def approx_distinct_classes(comparisons: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct classes per program (HyperLogLog++), from both sides of every row."""
    sides = comparisons.select(
        F.explode(
            F.array(
                F.struct(F.col("program1").alias("program"), F.col("class1").alias("class")),
                F.struct(F.col("program2").alias("program"), F.col("class2").alias("class")),
            )
        ).alias("s")
    ).select("s.program", "s.class")
    return (
        sides.where(F.col("program").isNotNull() & F.col("class").isNotNull())
        .groupBy("program")
        .agg(F.approx_count_distinct("class", rsd=relative_error).cast("double").alias("n_classes"))
    )


def comparison_validation(comparisons: DataFrame) -> DataFrame:
    """Per comparison file: rows, null keys, no-match rows, unknown labels, repeats, time span.

    Identical rows are first collapsed with their multiplicity, by a SHA-256 digest of the whole row, so
    long texts aren't shuffled. The per-file report is a second, tiny aggregation over that.
    """
    null_key = (
        F.col("program1").isNull() | F.col("program2").isNull()
        | F.col("class1").isNull() | F.col("class2").isNull()
    )
    no_match = F.col("result").isNull() | (F.col("result") == F.lit(NO_MATCH))
    unknown = F.col("result").isNotNull() & ~F.col("result").isin(NO_MATCH, *MATCH_LABELS)
    # Every value is preceded by its length, -1 for null, so different rows never give the same text.
    texts = [F.col(c).cast("string") for c in comparisons.columns]
    marked = [x for t in texts for x in (F.coalesce(F.char_length(t), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(t, F.lit("")))]
    digest = F.unhex(F.sha2(F.concat(*marked), 256))
    # Equal rows agree on the flags and the time.
    kinds = comparisons.select(
        "source_file", digest.alias("row"), null_key.alias("null_key"), no_match.alias("no_match"), unknown.alias("unknown"), "compared_at"
    ).groupBy("source_file", "row").agg(
        F.count("*").alias("n"), *[F.bool_or(c).alias(c) for c in ("null_key", "no_match", "unknown")], F.min("compared_at").alias("compared_at")
    )

    def weighted(flag):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(F.lit(0))).cast("long")

    return kinds.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("n_rows"),
        weighted("null_key").alias("n_null_key"),
        weighted("no_match").alias("n_no_match"),
        weighted("unknown").alias("n_unknown_label"),
        F.sum(F.col("n") - 1).cast("long").alias("n_repeated"),
        F.min("compared_at").alias("first_at"),
        F.max("compared_at").alias("last_at"),
    )


def null_key_rows(comparisons: DataFrame) -> DataFrame:
    """Rows with a null program or class: kept aside, never counted."""
    return comparisons.where(
        F.col("program1").isNull() | F.col("program2").isNull()
        | F.col("class1").isNull() | F.col("class2").isNull()
    )


def keyed_rows(comparisons: DataFrame) -> DataFrame:
    """Rows whose four keys are all present."""
    return comparisons.where(
        F.col("program1").isNotNull() & F.col("program2").isNotNull()
        & F.col("class1").isNotNull() & F.col("class2").isNotNull()
    )
