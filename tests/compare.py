"""Order-insensitive comparison of Spark results with expected-result SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from importlib import resources

import duckdb

TABLES = ("trip_records", "trip_csv_lines", "gazetteer")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.6g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_duck(con, sql: str):
    rel = con.sql(sql)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()], rel.columns


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()], df.columns


def expected(folder, name: str, **views):
    """Rows that the library's reference SQL `name` gives over DataFrames, handed over as Parquet files in `folder`."""
    con = duckdb.connect()
    for view, df in views.items():
        df.write.parquet(f"{folder}/{view}")
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM '{folder}/{view}/*.parquet'")
    sql = resources.files("tripzones.operators").joinpath(f"sql/{name}.sql").read_text()
    return rows_of_duck(con, sql)[0]


def diff(a, b, limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).items())[:limit], list((cb - ca).items())[:limit]
