"""Shared test helpers: the test-table folder and row comparison with DuckDB SQL.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if v is not None and type(v).__name__ == "Decimal":
        return round(float(v), 9)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=repr)


def assert_same_rows(df, sql: str, folder: str):
    got, want = rows_of(df), duckdb_rows(sql, folder)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def copy_warehouse(spark, src: str) -> str:
    """A private copy of a table folder, so jobs that save can change it."""
    import tempfile

    from diamondlake.sources.tables import LANDING_DDL, TABLE_DDL, table_path

    root = tempfile.mkdtemp(prefix="warehouse-copy-")
    for name in (*TABLE_DDL, *LANDING_DDL):
        spark.read.parquet(table_path(src, name)).write.parquet(table_path(root, name))
    return root


def table_rows(spark, root: str, name: str) -> list[tuple]:
    """Rows of a stored table without its load time, columns in declared order, sorted."""
    from diamondlake.sources.tables import Warehouse, table_schema

    df = Warehouse(spark, root).table(name)
    return rows_of(df.select(*[f.name for f in table_schema(name).fields if f.name != "created_at"]))
