"""Result comparison between Spark and DuckDB, order-insensitive and type-tolerant."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from pyspark.sql import DataFrame, Row

TABLES = ("page_views", "click_lines", "user_actions", "behavior_rules", "word_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain(v):
    """Turn a value from either engine into comparable plain Python data."""
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        if set(v.keys()) >= {"key", "value"} and len(v) == 2:
            return (("map", plain(v["key"]), plain(v["value"])),)
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(plain_map(x) for x in r))
    return out


def plain_map(v):
    if isinstance(v, dict):
        return tuple(sorted((("map", plain(k), plain(x)),) for k, x in v.items()))
    return plain(v)


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    is_map = [str(ty).upper().startswith("MAP") for ty in rel.types]
    out = []
    for r in rel.fetchall():
        out.append(tuple(plain_map(x) if m else plain(x) for x, m in zip(r, is_map)))
    return out


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    for x, y in zip(a, e):
        assert close(x, y), f"{x} != {y}"


def close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(float(x), float(y), rel_tol=1e-9)
    return x == y


def assert_same_in_duckdb(df: DataFrame, con, sql: str, scratch: str) -> None:
    """Compare a large flat result inside DuckDB: both multiset differences empty."""
    path = f"{scratch}/actual"
    df.write.mode("overwrite").parquet(path)
    con.execute(f"CREATE OR REPLACE VIEW actual AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW expected AS {sql}")
    extra = con.sql("SELECT count(*) FROM (SELECT * FROM actual EXCEPT ALL SELECT * FROM expected)").fetchall()[0][0]
    missing = con.sql("SELECT count(*) FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM actual)").fetchall()[0][0]
    assert (extra, missing) == (0, 0), f"{extra} unexpected rows, {missing} missing rows"
