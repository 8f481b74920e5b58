"""How the relation of two classes changed as their methods were compared again.

A comparison of two methods holds until the same methods are compared anew. Each one adds its label to its
class pair when it begins and takes it away when it ends; running sums of these changes give the label
counts, and so the relation type, at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantgraph.functions.labels import COUNT_COLUMNS, DEFAULT_THRESHOLD, NO_MATCH, relation_type, shares
from variantgraph.operators.relations import keyed_rows
from variantgraph.sources.tables import PAIR_KEYS

METHODS = [*PAIR_KEYS, "method1", "method2", "params1", "params2"]


def relation_history(comparisons: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(keys, type, valid_from, valid_to)``: the longest periods in which a class pair had one relation type.

    ``valid_from`` is inclusive, ``valid_to`` exclusive and null while the period lasts. While all comparisons in force
    say that nothing matches, there is no relation and no row. Rows without a key or a result are left out; of
    several at one time for the same methods, the least result counts.
    """
    rows = keyed_rows(comparisons).where("result IS NOT NULL")
    verdicts = rows.groupBy(*METHODS, F.col("compared_at").alias("at")).agg(F.min("result").alias("label"))
    again = F.lead("at").over(Window.partitionBy(*METHODS).orderBy("at"))
    changes = verdicts.withColumn("until", again).select(
        *PAIR_KEYS, "label", F.explode(F.array(F.struct("at", F.lit(1).alias("by")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("by")))).alias("c")
    ).select(*PAIR_KEYS, "label", "c.*").where("at IS NOT NULL AND label <> '" + NO_MATCH + "'")
    counted = {"matches": F.lit(True)} | {column: F.col("label") == label for label, column in COUNT_COLUMNS.items()}
    steps = changes.groupBy(*PAIR_KEYS, "at").agg(*[F.sum(F.when(c, F.col("by")).otherwise(0)).alias(name) for name, c in counted.items()])
    in_time = Window.partitionBy(*PAIR_KEYS).orderBy("at")
    counts = steps.select(*PAIR_KEYS, "at", *[F.sum(name).over(in_time).alias(name) for name in counted])
    types = counts.select(*PAIR_KEYS, "at", "matches", *shares()).select(
        *PAIR_KEYS, "at", F.when(F.col("matches") > 0, relation_type(threshold)).alias("type")
    )
    begins = types.withColumn("earlier", F.lag("type").over(in_time)).where("NOT type <=> earlier")
    periods = begins.withColumn("valid_to", F.lead("at").over(in_time)).where("type IS NOT NULL")
    return periods.select(*PAIR_KEYS, "type", F.col("at").alias("valid_from"), "valid_to")
