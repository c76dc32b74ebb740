"""Helpers to compare a Spark result with a DuckDB reference query as bags of rows."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("aq_readings", "subscribers", "hour_manifest", "trigger_messages", "pollutant_limits")


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``odd``...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _json_equal(a, b, rel=1e-9):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_json_equal(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_json_equal(x, y, rel) for x, y in zip(a, b))
    return _value_equal(a, b, rel)


def _value_equal(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_bag(actual, expected, columns, json_columns=("json",), rel=1e-9):
    """Equal multisets of rows; floats to ``rel``, JSON text compared parsed."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a_sorted = sorted(actual, key=_sort_key)
    e_sorted = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        for name, va, ve in zip(columns, ra, re_):
            if name in json_columns and va is not None and ve is not None:
                ok = _json_equal(json.loads(va), json.loads(ve), rel)
            else:
                ok = _value_equal(va, ve, rel)
            assert ok, f"column {name}: {va!r} != {ve!r}\nrow {ra}\nvs  {re_}"
