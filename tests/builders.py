"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from muster.functions import calendar
from muster.sources.tables import SCHEMAS
from pyspark.sql import functions as F

D = dt.date
TS = dt.datetime


def reports(spark, rows):
    """Rows of (report_id, region, date, ao, backblast[, ingested_at, pax_count, fng_count])."""
    full = []
    for r in rows:
        rid, region, date, ao, text = r[:5]
        ingested = r[5] if len(r) > 5 else TS(2022, 1, 1)
        pax_count = r[6] if len(r) > 6 else 1
        fng = r[7] if len(r) > 7 else 0
        full.append((rid, region, date, ao, None, None, pax_count, None, fng, text, ingested))
    return spark.createDataFrame(full, SCHEMAS["backblasts"])


def posts(spark, rows):
    """Master-like posts from (pax, date, q_flag[, session_id, ao]) tuples."""
    data = []
    for i, r in enumerate(rows):
        pax, date, q = r[:3]
        sid = r[3] if len(r) > 3 else f"s{i}"
        ao = r[4] if len(r) > 4 else "ao-x"
        data.append((sid, pax, pax, date, q, ao, "C1"))
    df = spark.createDataFrame(
        data, "session_id string, pax_id string, pax string, date date, q_flag boolean, ao string, ao_id string")
    return df.withColumns({"week_monday": calendar.week_monday(F.col("date")), "year_num": F.year("date")})
