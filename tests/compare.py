"""Compare a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["stock_prices", "topic_records", "feed_frames", "watchlist"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str], tol: float = 1.5e-6,
                     ordered: bool = False) -> None:
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = []
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            same = (x == y) or (isinstance(x, (int, float)) and isinstance(y, (int, float))
                                and not isinstance(x, bool) and abs(x - y) <= tol * max(1.0, abs(y)))
            if not same:
                bad.append((i, c, x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False) -> None:
    expected = duckdb_frame(folder, sql)
    assert list(expected.columns) == df.columns, f"columns {df.columns} != {list(expected.columns)}"
    actual = [tuple(r) for r in df.collect()]
    exp_rows = [tuple(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT or x is pd.NA else x for x in r)
                for r in expected.itertuples(index=False, name=None)]
    assert_same_rows(actual, exp_rows, df.columns, ordered=ordered)
