"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(v):
    v = _norm(v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6):.6f}")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, int):
        return (1, f"{v:.6f}")
    return (1, str(v))


def _close(a, b, rel=1e-6, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or a == b
    return a == b


def compare(spark_rows: list[dict], duck: pd.DataFrame, columns: list[str], key: list[str] | None = None) -> list[str]:
    """Order-insensitive comparison; returns a list of differences (empty when equal)."""
    missing = [c for c in columns if c not in duck.columns]
    if missing:
        return [f"oracle lacks columns {missing}"]
    d_rows = [{c: _norm(r[c]) for c in columns} for r in duck.to_dict("records")]
    s_rows = [{c: _norm(r[c]) for c in columns} for r in spark_rows]
    problems = []
    if len(d_rows) != len(s_rows):
        problems.append(f"row count spark={len(s_rows)} oracle={len(d_rows)}")
    sort_cols = key or columns
    fk = lambda r: tuple(_key(r[c]) for c in sort_cols) + tuple(_key(r[c]) for c in columns)
    s_sorted, d_sorted = sorted(s_rows, key=fk), sorted(d_rows, key=fk)
    for s, d in zip(s_sorted, d_sorted):
        bad = [c for c in columns if not _close(s[c], d[c])]
        if bad:
            problems.append(f"row differs in {bad}: spark={ {c: s[c] for c in bad} } oracle={ {c: d[c] for c in bad} } "
                            f"at { {c: s[c] for c in sort_cols[:3]} }")
            if len(problems) > 5:
                break
    return problems


def strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)
