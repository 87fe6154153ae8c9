"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import tempfile
from pathlib import Path

import duckdb

from cadenza.plans.queries import warehouse

TABLES = (
    "playback_events",
    "raw_deliveries",
    "accounts",
    "plans",
    "subscriptions",
    "plan_changes",
    "media",
    "artists",
    "devices",
    "purge_requests",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


WAREHOUSE = ("silver", "history", "dim_user", "dim_content", "dim_device", "dim_date", "fact")


def duck_with_warehouse(spark, source_dir: str):
    """The source tables and the tables of a warehouse built from them, as views."""
    con, store, folder = duck(source_dir), warehouse(spark, source_dir), tempfile.mkdtemp(prefix="star-")
    for table in WAREHOUSE:
        store.read(table).coalesce(1).write.parquet(f"{folder}/{table}")
        file = next(Path(folder, table).glob("*.parquet"))
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", repr(round(v, 9)))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(v))
    if v is None:
        return ("null", "")
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows (and the same column count), else a description."""
    a = sorted(rows_of_spark(spark_df))
    b = sorted(rows_of_duck(con, sql))
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {only_a}\n only sql: {only_b}"
