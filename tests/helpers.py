"""Comparison helpers for DataFrame results."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def assert_same(a: list[tuple], b: list[tuple], ordered: bool = False):
    if ordered:
        assert a == b
        return
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if sa != sb:
        extra = [r for r in sa if r not in sb][:5]
        missing = [r for r in sb if r not in sa][:5]
        raise AssertionError(f"{len(sa)} vs {len(sb)} rows; extra={extra} missing={missing}")


def write_tables(spark, tables: dict[str, tuple[str, list]]) -> str:
    """Write small hand-built tables as Parquet into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-tables-")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
