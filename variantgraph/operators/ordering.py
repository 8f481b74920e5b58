"""Positions in a total order, numbered without gathering a group into one task.

A window ``row_number() over (partition by g order by o)`` sends each group to one task, so a
group holding a third of the rows would run on one core. Here the rows are range-partitioned
on (g, o) across all tasks, each task numbers its own slice, and a tiny table of per-slice
counts turns local numbers into global ones. A group's position is its global position minus
that of its first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantgraph.session import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order, restarting in every ``group_by`` group.

    Order keys should make the order total; ties get distinct positions in an arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_by] + [
        (_as_col(o) if isinstance(o, Column) else F.col(o).asc_nulls_first()) for o in order_by
    ]
    sliced = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    # Fix the slices once: the range boundaries are sampled, and both uses below must agree.
    sliced = written(sliced, "slices")
    counts = sliced.groupBy("_slice").agg(F.count("*").alias("_n"))
    # One row per slice, so this single-partition window and the broadcast stay tiny.
    offsets = counts.select(
        "_slice",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = sliced.join(F.broadcast(offsets), "_slice").withColumn(
        "_global",
        F.col("_offset") + (F.col("_local") - F.shiftleft(F.col("_slice").cast("long"), _LOCAL_BITS)) + 1,
    )
    if group_by:
        renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)]
        firsts = ranked.groupBy(*renamed).agg(F.min("_global").alias("_first"))
        cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group_by)]
        ranked = ranked.join(firsts, cond).drop(*[f"_g{i}" for i in range(len(group_by))])
        pos = F.col("_global") - F.col("_first") + 1
    else:
        pos = F.col("_global")
    return ranked.withColumn(name, pos.cast("long")).drop("_slice", "_local", "_offset", "_global", "_first")


def number_small(df: DataFrame, order_by: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """Positions over a result already cut to a few rows (a top-k), in one task."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
