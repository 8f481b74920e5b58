"""Schemas of the inputs and the cleaning rules every relation-based job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 17 text columns the method comparison tool writes, in its order.
COMPARISON_COLUMNS = (
    "method1", "class1", "program1", "method2", "class2", "program2",
    "params1", "params2", "return1", "return2", "used1", "used2",
    "mod1", "mod2", "shallow", "deep", "result",
)
COMPARISON_DDL = ", ".join(f"{c} string" for c in COMPARISON_COLUMNS)

# The 14 columns of an exported relation file, bound by position.
EXPORT_COLUMNS = (
    "prog1", "prog2", "class1", "class2", "use", "over", "ext", "ref", "ref_ext",
    "parametric", "subtyping", "overloading", "total", "type",
)
EXPORT_DDL = (
    "prog1 string, prog2 string, class1 string, class2 string, use int, over int, ext int, "
    "ref int, ref_ext int, parametric double, subtyping double, overloading double, "
    "total double, type string"
)

# The relation table this library writes.
RELATION_COLUMNS = (
    "program1", "program2", "class1", "class2", "n_use", "n_overloading", "n_extension",
    "n_refinement", "n_refined_extension", "parametric", "subtyping", "overloading", "total", "type",
)
RELATION_DDL = (
    "program1 string, program2 string, class1 string, class2 string, n_use bigint, "
    "n_overloading bigint, n_extension bigint, n_refinement bigint, n_refined_extension bigint, "
    "parametric double, subtyping double, overloading double, total bigint, type string"
)

PAIR_KEYS = ["program1", "program2", "class1", "class2"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def usable_exports(exports: DataFrame) -> DataFrame:
    """Exported relation rows that can be used: keys and total present, each row once.

    Rows equal in all 14 relation columns count once, whichever part file they came from;
    header lines read as data have a null total and drop out here.
    """
    keys_present = (
        F.col("prog1").isNotNull() & F.col("prog2").isNotNull()
        & F.col("class1").isNotNull() & F.col("class2").isNotNull() & F.col("total").isNotNull()
    )
    return exports.where(keys_present).select(*EXPORT_COLUMNS).dropDuplicates(list(EXPORT_COLUMNS))


def unusable_exports(exports: DataFrame) -> DataFrame:
    """The complement of :func:`usable_exports` before de-duplication: header lines, null keys."""
    keys_present = (
        F.col("prog1").isNotNull() & F.col("prog2").isNotNull()
        & F.col("class1").isNotNull() & F.col("class2").isNotNull() & F.col("total").isNotNull()
    )
    return exports.where(~keys_present)


def exports_as_relations(usable: DataFrame) -> DataFrame:
    """Rename usable export rows to the relation table's names and types."""
    return usable.select(
        F.col("prog1").alias("program1"),
        F.col("prog2").alias("program2"),
        "class1",
        "class2",
        F.col("use").cast("long").alias("n_use"),
        F.col("over").cast("long").alias("n_overloading"),
        F.col("ext").cast("long").alias("n_extension"),
        F.col("ref").cast("long").alias("n_refinement"),
        F.col("ref_ext").cast("long").alias("n_refined_extension"),
        "parametric",
        "subtyping",
        "overloading",
        F.col("total").cast("long").alias("total"),
        "type",
    )
