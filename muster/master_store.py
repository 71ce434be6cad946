"""The stored master posts: written once, then brought up to date by what changed.

Posts are stored by year and month.  A state file names the source files they
were made from and the folder of each month.  When only new files have arrived in
the feeds, the months they touch are written anew and the others stay where they
are; any other change of the sources rebuilds all months.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muster.plans import incremental
from muster.plans import master as mt
from muster.session import folder_key, work_dir
from muster.sources.generations import current_state, file_system, publish_state
from muster.sources.materialized import row_file, source_files
from muster.sources.tables import Tables

# Source tables the master is derived from; the feeds only ever gain rows.
FEEDS = ("backblasts", "attendance_log")
SOURCES = (*FEEDS, "member_directory", "channel_directory", "q_overrides")
# Raise this when report parsing or activity rules change, so stored posts are rebuilt.
RULES = "4"
COLUMNS = [*[c for c in mt.MASTER_COLUMNS if c not in ("home_ao", "backblast")], "q_flag_reported"]
MONTH = ["year_num", "month_num"]


def stored_posts(spark: SparkSession, base: str) -> DataFrame:
    """Master posts for the current state of the sources in ``base``, updated first if needed.

    They hold no home site, which depends on the date of a run, so runs for any
    date read them.  Nor do they hold report texts, which ``master.with_texts`` adds.
    """
    root = work_dir(spark, "tables", "master_posts", folder_key(base))
    files = source_files(spark, base, SOURCES)
    number, state = current_state(spark, root)
    while state.get("files") != files or state.get("rules") != RULES:
        t = Tables(spark, base)
        new = new_files(state, files)
        if new is None:
            posts = mt.posts_without_texts(t).select(*COLUMNS)
            state = {"schema": posts.schema.jsonValue(), "months": write_months(posts, root)}
        else:
            state = {**state, "months": {**state["months"], **refreshed(t, root, state, new)}}
        state |= {"files": files, "rules": RULES}
        if not publish_state(spark, root, number + 1, state):
            number, state = current_state(spark, root)      # another job was faster
    return read_months(spark, root, state)


def new_files(state: dict, files: dict[str, dict[str, str]]) -> dict[str, list[str]] | None:
    """The files that the feeds gained since ``state``; None if anything else changed."""
    known = state.get("files", {})
    grown = state.get("rules") == RULES and all(
        known[name].items() <= files[name].items() if name in FEEDS else known[name] == files[name] for name in SOURCES)
    return {name: sorted(files[name].keys() - known[name].keys()) for name in FEEDS} if grown else None


def refreshed(t: Tables, root: str, state: dict, new: dict[str, list[str]]) -> dict[str, str | None]:
    """Write the months that rows of the ``new`` files change; returns the folder of each, None for emptied ones."""
    path = row_file()
    change = incremental.changes(t, t.backblasts.where(~path.isin(new["backblasts"])).transform(incremental.report_places),
                                 t.backblasts.where(path.isin(new["backblasts"])),
                                 t.attendance_log.where(path.isin(new["attendance_log"])))
    # At most one row for each calendar month.
    months = change.dates.select(F.year("date"), F.month("date")).distinct().collect()
    if not months:
        return {}
    there = reduce(lambda a, b: a | b, [(F.col("year_num") == y) & (F.col("month_num") == m) for y, m in months])
    previous = read_months(t.spark, root, state)
    kept = change.marked(previous.where(there)).where(~F.col("stale")).select(*COLUMNS)
    written = write_months(kept.unionByName(change.posts.select(*COLUMNS)), root)
    return {f"year_num={y}/month_num={m}": None for y, m in months} | written


def write_months(posts: DataFrame, root: str) -> dict[str, str]:
    """Write ``posts`` into a new folder; returns the place of each month below ``root``.

    Files follow the size of the data: large months are split, small ones share tasks.
    """
    folder = f"posts/written={uuid.uuid4().hex}"
    (posts.hint("rebalance", *[F.col(c) for c in MONTH]).sortWithinPartitions(*MONTH, "date")
     .write.partitionBy(*MONTH).parquet(f"{root}/{folder}"))
    pattern, fs = file_system(posts.sparkSession, f"{root}/{folder}/year_num=*/month_num=*")
    found = [status.getPath() for status in fs.globStatus(pattern)]
    months = [f"{month.getParent().getName()}/{month.getName()}" for month in found]
    return {month: f"{folder}/{month}" for month in months}


def read_months(spark: SparkSession, root: str, state: dict) -> DataFrame:
    schema = T.StructType.fromJson(state["schema"])
    paths = [f"{root}/{place}" for place in state["months"].values() if place]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/posts").parquet(*paths).select(*schema.names)
