"""Order-independent comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["bed_stays", "encounters", "code_dictionary", "assessments", "lab_results", "medications", "feature_spec",
          "score_log", "score_models", "outcomes", "score_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row: tuple):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.sql(sql)
    names = res.columns
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets, floats within a relative 1e-9."""
    return len(a) == len(b) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [x for x in a if x not in sb][:limit]
    only_b = [x for x in b if x not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
