"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "user_records", "user_feed_lines", "products", "product_sales", "catalog_file_lines", "sales_file_lines", "delivered_files"
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "asDict"):
        return ("map", tuple((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return ("map", tuple((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    return (type(v).__name__, v)


def _key(row) -> str:
    return repr(tuple(_round(x) for x in row))


def _round(v):
    if v[0] == "num" and v[1] is not None and not math.isnan(v[1]):
        return ("num", float(f"{v[1]:.6g}"))
    if v[0] == "seq":
        return ("seq", tuple(_round(x) for x in v[1]))
    return v


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a[0] == "seq" and b[0] == "seq":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, max_show: int = 5) -> int:
    """Rows of ``spark_df`` equal the rows of ``sql`` as multisets (column
    order by name, numbers within 1e-9 relative).  Returns the row count."""
    names, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    assert [n.lower() for n in names] == [c.lower() for c in got_cols], (names, got_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_show]}"
    return len(got)
