"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["shop_customers", "shop_orders", "shop_items", "raw_listings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB views over ``<data_dir>/<table>.parquet`` (a file, or a folder of part files)."""
    import os

    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return con


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, float_places)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, tuple):
        return tuple(_norm(x, float_places) for x in v)
    return v


def rows(values, float_places: int = 6) -> Counter:
    return Counter(tuple(_norm(x, float_places) for x in r) for r in values)


def assert_same_rows(spark_df, con, sql: str, float_places: int = 6) -> None:
    got = rows([tuple(r) for r in spark_df.collect()], float_places)
    want = rows(con.execute(sql).fetchall(), float_places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
