"""Where iterative operators cut lineage and where jobs put their working folders.

Both live under the shared folder the session names in ``spark.checkpoint.dir`` so that
every executor can read them and a lost executor never loses a finished round.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, making sure Spark uses it."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative graph operators need a shared "
                "folder to checkpoint into"
            )
        sc.setCheckpointDir(configured)
    return configured or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/variantgraph/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint root and read back.

    Unlike a checkpoint, the files tell Spark their true size, so a later join broadcasts the
    table if it is small enough and shuffles it otherwise.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``written`` for steps on the way to a large result, to need little disk.

    Its tables are removed at the end of the ``with`` block, and the shuffle files of each step once it is written.
    """
    folder, before = scratch_path(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")

    def write(df: DataFrame, part: str) -> DataFrame:
        path = f"{folder}/{part}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield write
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
