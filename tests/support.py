"""Helpers shared by the tests: DuckDB views over a data folder and
order-insensitive comparison of result sets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["backblasts", "attendance_log", "member_directory", "channel_directory", "site_leaders",
          "achievement_catalog", "award_ledger", "name_attendance", "schedule_pages", "q_overrides"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_views(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if type(v).__name__ == "Decimal":
        return _norm(float(v))
    return v


def normalise(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def compare(spark_df, con, sql) -> tuple[bool, str]:
    """Compare a Spark result with DuckDB SQL as multisets over the SQL's columns.

    Every column the SQL states must be in the Spark result; a data-driven
    result (a pivot over catalog codes) may have more.
    """
    duck = duck_rows(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return False, f"columns missing from the job: {missing}"
    s = normalise(spark_rows(spark_df), cols)
    d = normalise(duck, cols)
    if s == d:
        return True, f"{sum(s.values())} rows equal"
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return False, f"spark {sum(s.values())} vs duckdb {sum(d.values())}; spark-only {only_s}; duckdb-only {only_d}"
