"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("cities", "grid_regions", "ingest_runs",
          "weather_responses", "grid_responses", "series_responses")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _cell(v):
    """A plain Python value: nulls of every kind become None, dates ISO text."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else
                 (1, round(v, 6)) if isinstance(v, float) else
                 (1, str(v)) for v in row)


def _normalise_dates(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = [None if pd.isna(v) else v.to_pydatetime() for v in df[c]]
    return df


def differences(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
                limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the two results are equal as bags of rows."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    a = sorted(_rows(_normalise_dates(spark_pdf)), key=_key)
    b = sorted(_rows(_normalise_dates(duck_pdf)), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if len(problems) >= limit:
            break
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and \
                    not isinstance(x, bool) and not isinstance(y, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{ra} != {rb}")
                    break
            elif x != y:
                problems.append(f"{ra} != {rb}")
                break
    return problems
