"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pandas as pd

STAGING = [
    "application_train", "application_test", "previous_application", "installments_payments",
    "bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance", "column_descriptions",
]


def duckdb_for(data_dir: str, tables: Iterable[str] = STAGING) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        # Compare instants: aware values in UTC, naive values are already UTC.
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v).value
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9, label: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), (
        f"{label}: columns differ\n{list(actual.columns)}\n{list(expected.columns)}")
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        for c, va, ve in zip(actual.columns, ra, re):
            if va is None or ve is None:
                assert va is None and ve is None, f"{label}: row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re}"
            elif isinstance(va, float) or isinstance(ve, float):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (
                    f"{label}: row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re}")
            else:
                assert va == ve, f"{label}: row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re}"
