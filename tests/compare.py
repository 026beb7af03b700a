"""Compare a Spark result with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ("patients", "admissions", "icustays", "chartevents", "labevents", "outputevents",
                 "inputevents_cv", "inputevents_mv", "procedureevents_mv", "noteevents",
                 "services", "diagnoses_icd", "holdout_patients", "datetimeevents", "d_items")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.timestamp())
    import datetime as _dt
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return int(_dt.datetime(v.year, v.month, v.day, tzinfo=_dt.timezone.utc).timestamp())
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        import datetime as dt
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "shape")
                                        and getattr(v, "shape", ()) != ()):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, root: str, max_report: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and reference SQL (empty when equal)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, root)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
    else:
        common = list(want.columns)
    g = sorted(_rows(got, common), key=_key)
    w = sorted(_rows(want, common), key=_key)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} vs {len(w)}")
    bad = 0
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                diff = {c: (x, y) for c, x, y in zip(common, a, b) if not _close(x, y)}
                problems.append(f"row differs: {diff}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
