"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["sales_messages", "sales_csv_lines", "shop_customers", "shop_products", "shop_orders",
          "order_lines", "landing_events", "load_log_history"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def sql_rows(folder: str, sql: str):
    return normalise(duck(folder).execute(sql).fetchall())


def spark_rows(df):
    return normalise(tuple(r) for r in df.collect())
