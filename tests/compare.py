"""Helpers comparing Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("env_points", "export_files", "export_lines", "stored_history", "query_responses")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> None:
    """Equal as multisets; floats equal within a relative tolerance."""
    order = [normalized(rows, 6) for rows in (spark_rows, duck_rows)]
    full = [normalized(rows, 17) for rows in (spark_rows, duck_rows)]
    a, b = full
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    ka = sorted(range(len(a)), key=lambda i: _key(order[0][i]))
    kb = sorted(range(len(b)), key=lambda i: _key(order[1][i]))
    for i, j in zip(ka, kb):
        x, y = a[i], b[j]
        assert len(x) == len(y) and all(_close(u, v, rel) for u, v in zip(x, y)), (
            f"first differing row:\n spark     {x}\n reference {y}"
        )
