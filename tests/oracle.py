"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(spark_df, data_dir: str, sql: str, digits: int = 6):
    """Return (ok, message). Columns are matched by name, rows as multisets."""
    cols, drows = duck(data_dir, sql)
    srows = spark_df.select(*[f"`{c}`" for c in cols]).collect()
    s = sorted((tuple(_norm(v, digits) for v in r) for r in srows), key=_key)
    d = sorted((tuple(_norm(v, digits) for v in r) for r in drows), key=_key)
    if len(s) != len(d):
        return False, f"row count {len(s)} != {len(d)}"
    for a, b in zip(s, d):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not (x == y or abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, f"{len(s)} rows"
