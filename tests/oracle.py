"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "corpus_files", "text_lines", "point_files", "point_lines", "fit_requests",
    "search_terms", "documents", "embeddings", "conversations",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _sortable(value, digits):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits) + 0.0
    if isinstance(value, tuple):
        return str(tuple(_sortable(v, digits) for v in value))
    return value


def _key(row, digits):
    return tuple((v is None, str(type(v)), _sortable(v, digits)) for v in row)


def normalise(rows, digits=6):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: _key(r, digits))


def _close(a, b, digits) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=10.0 ** -digits, abs_tol=10.0 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def spark_rows(df, digits=6):
    return normalise([tuple(r) for r in df.collect()], digits)


def duck_rows(tables_dir, sql, digits=6):
    return normalise(duck(tables_dir).execute(sql).fetchall(), digits)


def assert_same(df, tables_dir, sql, digits=6):
    """Same rows in any order; floats equal to ``digits`` places (relative or absolute)."""
    got = spark_rows(df, digits)
    want = duck_rows(tables_dir, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the SQL"
    for g, w in zip(got, want):
        assert _close(g, w, digits), f"first difference: {g} != {w}"
