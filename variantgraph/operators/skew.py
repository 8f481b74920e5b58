"""Joins of a large table with an aggregate of it, kept splittable when one key is hot.

After ``groupBy(k)`` the aggregate already lies in partitions by ``k``, so Spark joins it in
place, and adaptive execution can only split a hot key where both sides are shuffled for the
join itself. Recomputing the key hides the old partitioning: the join then shuffles the (small)
aggregate once more, and a hot key of the large table is dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def rekeyed(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal values in ``keys`` (whole numbers or text), to be shuffled by the next join."""
    same = {}
    for k in keys:
        if isinstance(df.schema[k].dataType, StringType):
            same[k] = F.concat(F.col(k), F.lit(""))
        else:
            same[k] = F.col(k).bitwiseXOR(F.lit(0))
    return df.withColumns(same)
