"""Table folders of the tests, and comparison of rows with those that DuckDB SQL returns."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["cab_rides", "weather_readings", "raw_feed_lines", "cab_products", "embeddings"]


def data_dir(name: str) -> str:
    """Folder of one table set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_equal(got, want, rel=1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison of two row lists, floats to a relative tolerance."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def assert_matches_sql(df, folder: str, sql: str):
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in duck(folder).execute(sql).fetchall()]
    ok, msg = rows_equal(got, want)
    assert ok, msg
