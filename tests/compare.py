"""Comparing a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["delivery_sheets", "payout_rules", "hubs", "payroll_payments", "orders"]


def duck(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(microsecond=v.microsecond)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9):
    a = normalise([tuple(r) for r in spark_rows])
    b = normalise(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: widths differ"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), f"row {i} col {j}: {x} vs {y}"
            else:
                assert u == v, f"row {i} col {j}: {x} vs {y}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
