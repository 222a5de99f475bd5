"""Run reference SQL in DuckDB over the raw tables and compare with Spark results."""

import datetime as dt
import glob
import os

import duckdb

from tests.helpers import assert_rows_close


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()]


def normalise(value):
    """Plain tuples of plain values: structs, rows and lists flattened, instants as naive UTC."""
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def spark_rows(df):
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def assert_same(df, tables_dir, sql, rel=1e-9, abs_=1e-9):
    assert_rows_close(spark_rows(df), duckdb_rows(tables_dir, sql), rel=rel, abs_=abs_)
