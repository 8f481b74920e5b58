"""Stable 64-bit vertex ids computed from key columns, with a collision check inside the plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_id(*cols: str | Column) -> Column:
    """64-bit id of a key. Each column is hashed as a separate value, so ('a_b','c') and
    ('a','b_c') differ. The same key gives the same id in every run."""
    return F.xxhash64(*cols)


def nullable_key_id(col: str | Column) -> Column:
    """64-bit id of a nullable text key; null gets an id of its own."""
    c = F.col(col) if isinstance(col, str) else col
    return F.xxhash64(c.isNull(), F.coalesce(c, F.lit("")))


def distinct_keys_with_ids(df: DataFrame, key_cols: list[str], id_col: str = "id") -> DataFrame:
    """One row per distinct key with its id. Two keys sharing an id make the job fail.

    Grouping by the id alone is one shuffle; it also de-duplicates the keys because the id
    is a function of the key, so a group holding two different keys is exactly a collision.
    """
    key = F.struct(*key_cols)
    grouped = (
        df.select(key_id(*key_cols).alias(id_col), key.alias("_k"))
        .groupBy(id_col)
        .agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    )
    checked = grouped.select(
        id_col,
        F.when(
            F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo")
        ).otherwise(F.raise_error(F.lit("vertex id collision: two keys hash to the same 64-bit id")))
        .alias("_k"),
    )
    return checked.select(*[F.col(f"_k.{c}").alias(c) for c in key_cols], id_col)
