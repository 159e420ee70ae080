"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_rows(sql: str, data_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and isinstance(v, float):
        return v
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _orderable(x):
    return x if isinstance(x, (int, float, str)) else repr(x)


def assert_same_rows(spark_df, expected_names, expected_rows, key=None, rel=1e-9, abs_=1e-12):
    """Compare a Spark DataFrame with expected rows as multisets (or by key)."""
    got_names = spark_df.columns
    assert got_names == list(expected_names), f"columns {got_names} != {list(expected_names)}"
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected_rows]
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    idx = [got_names.index(k) for k in key] if key else list(range(len(got_names)))

    def sort_key(r):
        cols = (r[i] for i in idx)
        if key is None:
            # without a key, float columns are rounded for ordering only
            return tuple((x is None, round(x, 6) if isinstance(x, float) else _orderable(x)) for x in cols)
        return tuple((x is None, _orderable(x)) for x in cols)

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"row {g} != {e}"
