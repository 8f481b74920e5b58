"""Compare a Spark report with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("method_comparisons", "relation_exports", "class_vertices", "class_edges", "link_pairs", "path_requests")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            # pandas shows a null number as NaN; the reports hold no NaN of their own
            return ("0null",)
        return ("2num", round(v, 9))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("4ts", v.tz_convert("UTC").value if v.tzinfo else v.value)
    if isinstance(v, bool):
        return ("5bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    return ("6str", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x) and not isinstance(x, float)) else x) for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """(equal, message): same columns and the same multiset of rows."""
    s = spark_df.toPandas()
    d = duckdb_result(data_dir, sql)
    if list(s.columns) != list(d.columns):
        return False, f"columns differ: spark {list(s.columns)} vs sql {list(d.columns)}"
    a, b = rows_of(s, list(s.columns)), rows_of(d, list(d.columns))
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_s = [r for r in a if repr(r) not in sb][:3]
    only_d = [r for r in b if repr(r) not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_s}; only sql: {only_d}"
