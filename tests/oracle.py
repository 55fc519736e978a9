"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["observations", "measurement_lines", "partial_summaries", "station_climate",
          "station_pages", "timing_log", "size_labels", "method_groups",
          "timed_readings"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (7, str(v))


def _close(a, b, rel: float, near: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= max(near, rel * max(abs(x), abs(y), 1e-300))
    if a[0] in (5,):
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel, near) for p, q in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows: list[tuple], expected_rows: list[tuple], rel: float = 1e-9,
                     key_len: int | None = None, near: float = 0.0) -> None:
    """Multiset equality with relative tolerance on floats, or for values around zero an absolute one."""
    got = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    exp = sorted(tuple(_norm(v) for v in r) for r in expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, near) for a, b in zip(g, e)), f"row differs:\n got {g}\n exp {e}"


def check_against_sql(df, sql: str, data_dir: str, rel: float = 1e-9, near: float = 0.0) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    rows = [tuple(r) for r in df.collect()]
    assert_same_rows(rows, expected, rel, near=near)
