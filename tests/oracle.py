"""Comparison of Spark results with the DuckDB versions of the reports."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from slicewise.sources.raw import RAW_SCHEMAS, raw_path


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (environment TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_path(data_dir, name)}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e9 else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def mismatch(spark_df, data_dir: str, sql: str, sorted_by: str | None = None) -> str | None:
    """None when the Spark frame and the SQL give the same columns and rows (as multisets), and
    the Spark rows are in ascending ``sorted_by`` order when given; else a summary."""
    columns, expected = duckdb_rows(data_dir, sql)
    if list(spark_df.columns) != columns:
        return f"columns differ: spark {spark_df.columns} vs sql {columns}"
    got = [tuple(r) for r in spark_df.collect()]
    if sorted_by is not None:
        keys = [r[columns.index(sorted_by)] for r in got]
        if keys != sorted(keys):
            return f"rows are not sorted by {sorted_by}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return None
    extra = [r for r in a if r not in b][:3]
    missing = [r for r in b if r not in a][:3]
    return (f"{len(a)} spark rows vs {len(b)} sql rows; only spark: {extra}; "
            f"only sql: {missing}")
