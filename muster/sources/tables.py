"""Declared schemas of the source tables and a reader that applies them.

Reading with a declared schema (never inference) keeps every job's column
types stable and lets Spark skip the footer-based schema merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROFILE = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("real_name", T.StringType()),
    T.StructField("title", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # Free-text session reports as delivered by the chat feed; one row per delivery.
    "backblasts": T.StructType([
        T.StructField("report_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ao", T.StringType()),
        T.StructField("q", T.StringType()),
        T.StructField("coq", T.StringType()),
        T.StructField("pax_count", T.LongType()),
        T.StructField("fngs", T.StringType()),
        T.StructField("fng_count", T.LongType()),
        T.StructField("backblast", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    # Member-by-session log kept by the chat bot.
    "attendance_log": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("ao_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("q_user_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    # Snapshots of the chat workspace's member list.
    "member_directory": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("real_name", T.StringType()),
        T.StructField("profile", PROFILE),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    # Chat channels: one per site plus chatter channels.
    "channel_directory": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("is_archived", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "site_leaders": T.StructType([
        T.StructField("ao", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("site_q", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]),
    "achievement_catalog": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("verb", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("threshold", T.LongType()),
    ]),
    "award_ledger": T.StructType([
        T.StructField("pax_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("granted_at", T.TimestampType()),
    ]),
    # Attendance exported by name from partner regions.
    "name_attendance": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ao", T.StringType()),
        T.StructField("pax", T.StringType()),
    ]),
    "schedule_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "q_overrides": T.StructType([
        T.StructField("pax", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("q_flag", T.BooleanType()),
        T.StructField("note", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a source table below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the source tables of one data folder.

    >>> t = Tables(spark, "/data/current")
    >>> t.backblasts.count()
    """

    def __init__(self, spark: SparkSession, base_dir: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced, e.g. a feed as of an earlier time."""
        return Tables(self.spark, self.base_dir, {**self._cache, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
