"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("machine_logs", "resent_logs", "isolated_events", "log_lines", "log_files", "state_archives")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return normalise(v.item())
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(raw_rows, ordered: bool):
    rows = [tuple(normalise(x) for x in r) for r in raw_rows]
    return rows if ordered else sorted(rows, key=_key)


def assert_same(spark_df, sql: str, root: str, ordered: bool = False):
    got_cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], ordered)
    names, exp_raw = duckdb_rows(sql, root)
    assert got_cols == names, f"columns differ: {got_cols} vs {names}"
    exp = rows_of(exp_raw, ordered)
    if got != exp:
        gs, es = set(got), set(exp)
        only_got = [r for r in got if r not in es][:5]
        only_exp = [r for r in exp if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} vs {len(exp)} rows; only in spark: {only_got}; only in duckdb: {only_exp}"
        )
