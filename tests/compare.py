"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["order_log", "order_feed", "customer_labels", "model_runs", "run_predictions"]


def data_dir(name: str) -> str:
    """Folder ``name`` (such as ``sf0.001`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 9, columns: list[str] | None = None):
    """The Spark DataFrame and the SQL result hold the same rows (as multisets)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    use = columns or cols
    assert set(use) <= set(spark_df.columns), (use, spark_df.columns)
    got = [tuple(r[c] for c in use) for r in spark_df.select(*use).collect()]
    idx = [cols.index(c) for c in use]
    exp = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalised(got, digits), normalised(exp, digits)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b, digits), f"{a} != {b}"


def _close(a: tuple, b: tuple, digits: int) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 10 ** (-digits + 1) * max(1.0, abs(y)):
                return False
        elif x != y:
            return False
    return True
