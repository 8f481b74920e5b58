"""What to do after a comparison run: changed relations, pairs to compare next, methods to merge.

All three read comparison rows or relation tables and return plain tables; text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.functions.labels import is_not_none_type
from variantgraph.operators.relations import class_relations, keyed_rows, valid_matches
from variantgraph.sources.tables import PAIR_KEYS

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def relation_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Class pairs whose relation was added, removed or changed: ``(keys, change, old_types, new_type)``.

    Both tables have the four keys and ``type``. A pair may stand in several earlier rows;
    ``old_types`` lists their distinct types and is null for a pair without any.
    """
    old = earlier.groupBy(*PAIR_KEYS).agg(F.array_sort(F.collect_set("type")).alias("old_types"))
    now = new.select(*PAIR_KEYS, F.col("type").alias("new_type"))
    change = (
        F.when(F.col("old_types").isNull(), "added").when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_types") != F.array("new_type"), "changed")
    )
    found = now.join(old, PAIR_KEYS, "full").withColumn("change", change).where("change is not null")
    return found.select(*PAIR_KEYS, "change", "old_types", "new_type")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """``(a, b)``, each a struct of program and class, in both orders and once each."""
    left = F.struct(F.col("program1").alias("program"), F.col("class1").alias("class"))
    right = F.struct(F.col("program2").alias("program"), F.col("class2").alias("class"))
    both = F.explode(F.array(F.struct(left.alias("a"), right.alias("b")), F.struct(right.alias("a"), left.alias("b"))))
    return pairs.select(both.alias("_p")).select("_p.a", "_p.b").where("a <> b").distinct()


def next_comparisons(comparisons: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of classes of different programs never compared, though both are related to a third class.

    ``(program1, class1, program2, class2, n_common)`` with program1 before program2; ``n_common``
    counts the third classes. The more there are, the likelier a relation was missed.
    """
    rows = keyed_rows(comparisons)
    related = _both_ways(class_relations(rows, threshold).where(is_not_none_type("type")))
    one = related.select(F.col("b").alias("third"), F.col("a").alias("x"))
    other = related.select(F.col("b").alias("third"), F.col("a").alias("y"))
    shared = one.join(other, "third").where("x.program < y.program").groupBy("x", "y").agg(F.count("*").alias("n_common"))
    compared = _both_ways(rows).select(F.col("a").alias("x"), F.col("b").alias("y"))
    return shared.join(compared, ["x", "y"], "left_anti").select(
        F.col("x.program").alias("program1"), F.col("x.class").alias("class1"),
        F.col("y.program").alias("program2"), F.col("y.class").alias("class2"), "n_common",
    )


def method_counterparts(comparisons: DataFrame) -> DataFrame:
    """Every method's closest counterpart in each other program, by the tool's ``deep`` score.

    A score that is no finite number is null and comes last. Ties go to the least class, method and
    parameters. One aggregation, combined before the shuffle, so repeated rows change nothing.
    """
    sides = [F.col(f"{c}{i}") for c in ("program", "class", "method") for i in (1, 2)]
    rows = valid_matches(comparisons).where("program1 <> program2")
    for side in sides:
        rows = rows.where(side.isNotNull())

    def side(i: int):
        return F.struct(*[F.col(f"{c}{i}").alias(c) for c in ("program", "class", "method", "params")])

    text = F.col("deep").cast("string")
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    score = F.when(F.abs(number) < float("inf"), number)
    both = F.explode(F.array(F.struct(side(1).alias("m"), side(2).alias("to")), F.struct(side(2).alias("m"), side(1).alias("to"))))
    candidates = rows.select(score.alias("score"), both.alias("_p")).select("score", "_p.*")
    order = F.struct(
        F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("below"), F.col("to.class").alias("to_class"),
        F.col("to.method").alias("to_method"), F.col("to.params").alias("to_params"), "score",
    )
    best = candidates.groupBy("m", F.col("to.program").alias("other_program")).agg(F.min(order).alias("_b"))
    return best.select("m.*", "other_program", "_b.to_class", "_b.to_method", "_b.to_params", "_b.score")
