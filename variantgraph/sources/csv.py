"""CSV comparison files and relation part files.

Writers and readers share one set of options so that a round trip returns exactly what was
written: null is an empty field, empty text is a quoted empty field, quotes are doubled as in
RFC 4180, and leading or trailing blanks are kept (Spark's CSV writer trims them by default,
which would change class names ending in a blank).
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from variantgraph.session import written
from variantgraph.sources.tables import COMPARISON_COLUMNS, EXPORT_DDL, PAIR_KEYS, RELATION_DDL

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "mode": "PERMISSIVE"}

# Spark reads a quoted empty field as null when null is written as an empty field. Reading it
# as this marker first, then turning the marker into empty text, keeps the two apart.
EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str, header: bool, mode: str = "errorifexists", max_rows_per_file: int = 100_000) -> None:
    """Write ``df`` as comma CSV with the library's quoting rules.

    A file whose fields may hold line breaks is read by one task, so files end at ``max_rows_per_file`` (0: never).
    """
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("header", str(header).lower())
    writer.option("maxRecordsPerFile", max_rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], header: bool, schema: str | StructType | None = None,
             infer: bool = False, sampling_ratio: float = 1.0, recursive: bool = False,
             file_col: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read comma CSV written by :func:`write_csv` (or a tool using the same conventions);
    ``recursive`` also reads files in sub-folders, ``file_col`` names a column for each row's
    file. Text fields keep null and empty apart. Where no field holds a line break, ``line_breaks``
    may be false: several tasks then share a large file."""

    def reader(empty_value: str):
        r = spark.read.options(**READ_OPTIONS).option("header", str(header).lower()).option("emptyValue", empty_value)
        r = r.option("multiLine", str(line_breaks).lower())
        return r.option("recursiveFileLookup", "true") if recursive else r

    if schema is None:
        if infer:
            # Types come from a pass in which empty text counts as missing, so a score column
            # holding some empty fields is still numeric.
            schema = (reader("").option("inferSchema", "true").option("samplingRatio", sampling_ratio)
                      .csv(path).schema)
        else:
            schema = reader("").csv(path).schema
    df = reader(EMPTY_MARK).schema(schema).csv(path)
    fields = df.schema.fields
    cols = [
        (F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)) if isinstance(f.dataType, StringType)
         else F.col(f.name)).alias(f.name)
        for f in fields
    ]
    if file_col:
        cols.append(F.col("_metadata.file_path").alias(file_col))
    return df.select(*cols)


@dataclass(frozen=True)
class FileHeader:
    """A CSV file and the columns that its first line names; ``file`` is how rows refer to it."""

    path: str
    file: str
    columns: tuple[str, ...]


def files_below(spark: SparkSession, path: str) -> list[str]:
    """All files under ``path``, sub-folders included; nothing of them is read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    return sorted(r["path"] for r in found.collect())


def file_headers(spark: SparkSession, paths: list[str]) -> list[FileHeader]:
    """The header of each file. Only the head of a file is read, however long it is.

    Files may be compressed, as told by the end of their names (``.gz``).
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read(path: str) -> FileHeader:
        place = jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(conf)
        # Rows name their file with its scheme, even if ``path`` has none.
        place = jvm.org.apache.hadoop.fs.Path(files.makeQualified(place).toString())
        stream, codec = files.open(place), codecs.getCodec(place)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
        finally:
            stream.close()
        columns = next(csv.reader([line.lstrip("\ufeff")]), [])
        return FileHeader(path, place.toUri().toString(), tuple(c.strip() for c in columns))

    with ThreadPoolExecutor(32) as readers:
        return list(readers.map(read, paths))


def read_by_header(spark: SparkSession, headers: list[FileHeader], columns: Sequence[str]) -> DataFrame:
    """``columns`` of all files as text, bound by each file's header, with ``input_file`` and ``broken``.

    Columns that a file lacks are null. ``broken`` is the text of a row with fewer or more fields than its
    header, else null. Files are read by position, in one pass for all with equally many columns.
    """
    text = ", ".join(f"{c} string" for c in columns)
    result = spark.createDataFrame([], f"{text}, input_file string, broken string")
    for width in sorted({len(h.columns) for h in headers}):
        alike = [h for h in headers if len(h.columns) == width]
        fields = [f"c{i}" for i in range(width)]
        rows = (
            spark.read.options(**READ_OPTIONS).option("header", "true").option("emptyValue", EMPTY_MARK)
            .option("columnNameOfCorruptRecord", "broken")
            .schema(", ".join(f"{c} string" for c in [*fields, "broken"]))
            # Broken rows are told by their fields, so all are read even where a query needs few.
            .option("columnPruning", "false")
            .csv([h.path for h in alike])
            .select(
                F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("input_file"),
                F.when(F.col("broken").isNotNull(), F.concat("broken", F.coalesce(F.left("c0", F.lit(0)), F.lit("")))).alias("broken"),
            )
        )
        places = spark.createDataFrame(
            [(h.file, [h.columns.index(c) if c in h.columns else -1 for c in columns]) for h in alike],
            "input_file string, places array<int>",
        )
        values = [F.get("fields", F.get("places", F.lit(i))) for i in range(len(columns))]
        result = result.unionByName(
            # One row per file: without the hint all rows of the files would be shuffled to meet them.
            rows.join(F.broadcast(places), "input_file").select(
                *[F.when(v == EMPTY_MARK, F.lit("")).otherwise(v).alias(c) for v, c in zip(values, columns)], "input_file", "broken"
            )
        )
    return result


def _needed_headers(spark: SparkSession, path: str, needed: Sequence[str]) -> list[FileHeader]:
    headers = file_headers(spark, files_below(spark, path))
    if not headers:
        raise ValueError(f"no comparison files in {path}")
    lacking = {h.path: missing for h in headers if (missing := [c for c in needed if c not in h.columns])}
    if lacking:
        raise ValueError(f"comparison files lack columns: {dict(list(lacking.items())[:5])}")
    return headers


def read_comparisons_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Comparison CSV files with a header: columns bound by each file's header, types inferred
    from the data (the scores become double; 'NaN' reads as NaN, an empty field as null)."""
    by_order: dict[tuple[str, ...], list[str]] = {}
    for h in _needed_headers(spark, path, COMPARISON_COLUMNS):
        by_order.setdefault(h.columns, []).append(h.path)
    parts = []
    for columns, files in by_order.items():
        rows = read_csv(spark, files, header=True, infer=True, sampling_ratio=sampling_ratio)
        parts.append(rows.toDF(*columns).select(*COMPARISON_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def read_comparisons_text(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """Comparison CSV files with a header, as the 17 declared text columns bound by each file's
    header, plus the file each row came from. A file that lacks a column fails the read by name.

    Rows that don't fit their header are left out; ``streaming.intake`` keeps and reports them.
    """
    rows = read_by_header(spark, _needed_headers(spark, path, COMPARISON_COLUMNS), COMPARISON_COLUMNS)
    return rows.where("broken IS NULL").select(*COMPARISON_COLUMNS, *(["input_file"] if with_file else []))


def read_relation_exports(spark: SparkSession, path: str, header: bool = False, with_file: bool = True) -> DataFrame:
    """Relation part files bound by position to the fixed 14-column export schema.

    Header lines inside the data stay rows; their numbers read as null.
    """
    return read_csv(spark, path, header=header, schema=EXPORT_DDL, file_col="export_file" if with_file else None)


def append_relations(relations: DataFrame, folder: str, header: bool = False, max_rows_per_file: int = 5_000_000) -> None:
    """Append relation rows to a folder of CSV part files, each in order of program pair; earlier
    parts are never touched.

    Rows are dealt out by pair and class, so a pair with many rows is written by several tasks.
    """
    (relations.repartitionByRange(*PAIR_KEYS).sortWithinPartitions(*PAIR_KEYS)
     .write.mode("append").options(**CSV_OPTIONS).option("header", str(header).lower())
     .option("maxRecordsPerFile", max_rows_per_file).csv(folder))


def read_relations(spark: SparkSession, folder: str, header: bool = False) -> DataFrame:
    """Relation rows written by this library, bound by position to the relation schema."""
    return read_csv(spark, folder, header=header, schema=RELATION_DDL)


def consolidate(spark: SparkSession, source: str, target: str, schema: str, n_files: int = 1,
                source_header: bool = False, header: bool = True) -> DataFrame:
    """Rewrite a folder of CSV parts into ``target`` with ``n_files`` part files.

    Refuses an existing target and never removes the source. One file means one writing task,
    which is what a single-file target asks for. That task reads the rows from a columnar copy,
    much smaller than their text, and many tasks read the file back unless a field holds a line break.
    """
    rows = written(read_csv(spark, source, header=source_header, schema=schema), "csv-rows")
    texts = [F.col(f.name) for f in rows.schema.fields if isinstance(f.dataType, StringType)]
    breaks = reduce(Column.__or__, [F.coalesce(t.rlike("[\\r\\n]"), F.lit(False)) for t in texts], F.lit(False))
    placed = rows.coalesce(1) if n_files == 1 else rows.repartition(n_files)
    write_csv(placed, target, header=header, mode="errorifexists", max_rows_per_file=0)
    return read_csv(spark, target, header=header, schema=schema, line_breaks=not rows.where(breaks).isEmpty())
