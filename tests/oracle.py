"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from wardbook.sources.tables import SCHEMAS_DDL


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS_DDL:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):  # some tests build only the tables that their job reads
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, base_dir: str, sql: str, cols=None):
    cols = cols or df.columns
    s_rows = normalise(df.select(*cols).collect())
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    d_index = [d_cols.index(c) for c in cols]
    d_rows = normalise([tuple(r[i] for i in d_index) for r in d_rows])
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:5]
        only_d = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(
            f"spark {len(s_rows)} rows vs sql {len(d_rows)} rows\n only spark: {only_s}\n only sql: {only_d}")
