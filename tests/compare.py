"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is pd.NA or v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm_value(x) for k, x in v.asDict().items()}
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in v.items()}
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return v
    return v


def _rows(df: pd.DataFrame) -> list[dict]:
    return [{c: _norm_value(r[c]) for c in df.columns} for _, r in df.iterrows()]


def _sort_key(row, key):
    out = []
    for k in key:
        v = row[k]
        if hasattr(v, "date") and hasattr(v, "hour"):
            v = v.isoformat()
        elif hasattr(v, "isoformat"):
            v = v.isoformat() + "T00:00:00"
        num = isinstance(v, (int, float)) and not isinstance(v, bool)
        out.append((v is None, 0 if num else 1, v if num else 0, "" if num else str(v)))
    return tuple(out)


def _close(a, b, rel):
    import datetime as dt
    if isinstance(a, dt.date) and isinstance(b, dt.datetime) and not isinstance(a, dt.datetime):
        b = b.date()
    if isinstance(b, dt.date) and isinstance(a, dt.datetime) and not isinstance(b, dt.datetime):
        a = a.date()
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) or isinstance(b, float):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
        return a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key: list[str], approx=(),
                rel: float = 1e-9, ordered: bool = False, spark_pdf=None):
    """Spark rows equal DuckDB rows, matched on ``key``.

    Columns in ``approx`` are approximate distinct counts that must lie within
    15% of DuckDB's exact count.
    """
    got = _rows(spark_pdf if spark_pdf is not None else spark_df.toPandas())
    want = _rows(duck(data_dir).execute(sql).fetchdf())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if want:
        assert list(got[0].keys()) == list(want[0].keys()), (list(got[0]), list(want[0]))
    if not ordered:
        got = sorted(got, key=lambda r: _sort_key(r, key))
        want = sorted(want, key=lambda r: _sort_key(r, key))
    for g, w in zip(got, want):
        for c in w:
            if c in approx:
                assert abs(g[c] - w[c]) <= 0.15 * w[c], (c, g, w)
            else:
                assert _close(g[c], w[c], rel), (c, g[c], w[c], g, w)
