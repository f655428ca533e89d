"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["rating_events", "movie_catalog", "dump_lines", "archives"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float) else (False, "f", round(v, 6)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal as multisets of rows; floats within tolerance."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    a = sorted(rows_of(actual, columns), key=_sort_key)
    e = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for ra, re in zip(a, e):
        for ca, ce, name in zip(ra, re, columns):
            if isinstance(ce, float) and isinstance(ca, float):
                assert math.isclose(ca, ce, rel_tol=rel, abs_tol=abs_tol), f"{name}: {ca} != {ce} in {ra} vs {re}"
            elif hasattr(ce, "to_pydatetime") or hasattr(ca, "to_pydatetime"):
                assert pd.Timestamp(ca) == pd.Timestamp(ce), f"{name}: {ca} != {ce}"
            else:
                assert ca == ce, f"{name}: {ca!r} != {ce!r} in {ra} vs {re}"
