"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["forecast_plan", "plan_draft", "plan_edits", "plan_uploads", "option_values", "game_sales"]


def canon(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, Decimal)):
        return ("num", format(Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        return ("num", format(Decimal(repr(round(v, 6))).normalize(), "f"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x) for x in v))
    return ("str", str(v))


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The DataFrame holds the same columns and rows as the SQL result."""
    cur = con.execute(sql)
    names = [d[0].upper() for d in cur.description]
    expected = cur.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert [c.upper() for c in df.columns] == names, (df.columns, names)
    if ordered:
        assert [tuple(canon(v) for v in r) for r in got] == [tuple(canon(v) for v in r) for r in expected]
    else:
        g, e = canon_rows(got), canon_rows(expected)
        missing, extra = e - g, g - e
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.elements())[:3]}; "
            f"extra {list(extra.elements())[:3]}"
        )
