"""What a word is, and how texts reach Python code in batches.

Words are runs of bytes other than space and the control characters tab to carriage return.
``bytes.split()`` cuts at exactly these six, and ``bytes.lower()`` changes A-Z alone, so the
helpers work on UTF-8 bytes, which Arrow hands over without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(
    df: DataFrame, schema: str, rows: Callable[[Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Run ``rows`` over each partition's rows as tuples; text columns arrive as UTF-8 bytes.

    ``rows`` yields tuples in ``schema``'s column order. Output goes back in batches of a few
    thousand rows, so memory holds one input batch and one output batch.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    fields = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tuples() -> Iterator[tuple]:
            for batch in batches:
                # Small slices keep the Python copies of long texts few.
                for start in range(0, batch.num_rows, 256):
                    columns = [
                        c.cast(pa.binary()).to_pylist() if pa.types.is_string(c.type) else c.to_pylist()
                        for c in batch.slice(start, 256).columns
                    ]
                    yield from zip(*columns)

        waiting: list[tuple] = []
        for row in rows(tuples()):
            waiting.append(row)
            if len(waiting) == 4096:
                yield _batch(waiting, fields)
                waiting = []
        if waiting:
            yield _batch(waiting, fields)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema
    )


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key of a row by id and text, to join decisions back to it where ids are null or repeated."""
    return F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col).isNull(), F.col(text_col))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for helper columns, with underscores in front until ``df`` has no such column."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found
