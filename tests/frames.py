"""Helpers to compare a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "quote_messages", "tick_history", "series_state", "overshoot_messages", "dchange_messages", "scale_sets",
)


def duck(tables_dir: str, sql: str, views: dict[str, str] | None = None) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the tables of ``tables_dir``; ``views`` replaces tables by statements."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    for name, statement in (views or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS {statement}")
    return con.sql(sql).df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    # DuckDB hands a null double to pandas as NaN, so NaN and null compare equal
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) if not (isinstance(v, float) and pd.isna(v) and not math.isnan(v)) else None
                         for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (str(v) if not isinstance(v, (int, float)) else v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel: float = 0.0) -> None:
    """Same multiset of rows; doubles equal within ``rel`` relative difference (exact by default)."""
    columns = list(columns or expected.columns)
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual, columns), key=_key)
    b = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for name, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                if va == vb or (rel and abs(va - vb) <= rel * max(abs(va), abs(vb))):
                    continue
            elif (va is None and (vb is None or (isinstance(vb, float) and math.isnan(vb)))) or va == vb:
                continue
            raise AssertionError(f"column {name}: {va!r} != {vb!r}\nrow {ra}\nexpected {rb}")


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns, dtype=object)
