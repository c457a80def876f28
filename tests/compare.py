"""Compare a Spark result with rows computed another way, as unordered multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "crawl_catalog", "url_patterns", "capture_index", "archive_members",
    "stored_corpus", "pages", "documents",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bool, int)) else False:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, label: str = "") -> None:
    columns = spark_df.columns
    assert list(expected.columns) == columns, f"{label}: columns {list(expected.columns)} != {columns}"
    got = rows(spark_df.toPandas(), columns)
    exp = rows(expected, columns)
    assert len(got) == len(exp), f"{label}: {len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{label}: first difference\n got {g!r}\n exp {e!r}"
