"""The materialised master: reused while its sources are unchanged, rebuilt when they change."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from muster import jobs
from muster.plans import master as mt
from muster.session import folder_key, work_dir
from muster.sources.generations import current_state, publish_state
from muster.sources.materialized import source_signature
from muster.sources.tables import Tables


def test_rebuilt_when_a_source_changes(spark, scratch_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = os.path.join(scratch_dir, "feed_copy")
    os.makedirs(base)
    for table in jobs.MASTER_SOURCES:       # file by file: folder modes of the source stay behind
        spark.read.parquet(f"{src}/{table}.parquet").coalesce(1).write.parquet(f"{base}/{table}.parquet")
    sig = source_signature(spark, base, jobs.MASTER_SOURCES)
    first = jobs.master_table(spark, base)
    assert first.count() == mt.build_master(Tables(spark, base)).count()
    assert source_signature(spark, base, jobs.MASTER_SOURCES) == sig
    # A new delivery file lands in the report feed folder.
    log = os.path.join(base, "attendance_log.parquet")
    extra = os.path.join(scratch_dir, "extra_log")
    one = spark.read.parquet(log).limit(3).withColumn("ao_id", F.lit("C-new-site"))
    one.coalesce(1).write.mode("overwrite").parquet(extra)
    moved = os.path.join(log, "extra.parquet")
    part = [f for f in os.listdir(extra) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(extra, part), moved)
    assert source_signature(spark, base, jobs.MASTER_SOURCES) != sig
    second = jobs.master_table(spark, base)
    assert second.exceptAll(mt.build_master(Tables(spark, base))).count() == 0
    assert second.count() == mt.build_master(Tables(spark, base)).count()


def test_runs_for_any_date_read_the_stored_posts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    weekly = jobs.master_table(spark, base, dt.date(2023, 6, 18))
    read = {os.path.dirname(f) for f in weekly.inputFiles()}
    # Texts are stored once, in the report feed; everything else comes from the stored posts.
    posts = {name for name in read if not name.endswith(base)}
    assert posts and all("master_posts" in name and "year_num=" in name for name in posts)
    assert {os.path.basename(f) for f in weekly.inputFiles() if os.path.dirname(f).endswith(base)} == {"backblasts.parquet"}
    expected = mt.build_master(Tables(spark, base), dt.date(2023, 6, 18))
    assert weekly.exceptAll(expected).count() == 0 and weekly.count() == expected.count()


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_delivery_rewrites_only_its_months(spark, scratch_dir):
    whole = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    base = os.path.join(scratch_dir, "growing feed+1")
    # The last sessions, and late rows and edits of one month, arrive as files of their own.
    recent = F.col("date").between(F.lit(dt.date(2023, 6, 20)), F.lit(dt.date(2023, 7, 31)))
    march = F.trunc("date", "month") == F.lit(dt.date(2021, 3, 1))
    late = {"backblasts": recent | (march & (F.datediff("ingested_at", "date") > 2)),
            "attendance_log": recent | (march & (F.datediff("logged_at", "date") > 2))}
    for table in jobs.MASTER_SOURCES:
        rows = getattr(whole, table)
        (rows.where(~late[table]) if table in late else rows).coalesce(1).write.parquet(f"{base}/{table}.parquet")
    root = work_dir(spark, "tables", "master_posts", folder_key(base))
    before = jobs.master_table(spark, base).count()
    _, first = current_state(spark, root)
    for table, condition in late.items():
        getattr(whole, table).where(condition).coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")
    after = jobs.master_table(spark, base)
    number, second = current_state(spark, root)
    assert number == 2 and after.count() > before
    assert same_rows(after, mt.build_master(Tables(spark, base)))
    moved = {month for month, place in second["months"].items() if first["months"].get(month) != place}
    assert "year_num=2021/month_num=3" in moved and moved <= {f"year_num={m}" for m in (
        "2021/month_num=3", "2023/month_num=6", "2023/month_num=7")}
    # A change of names concerns every month.
    names = spark.read.parquet(f"{base}/member_directory.parquet").limit(1)
    names.coalesce(1).write.mode("append").parquet(f"{base}/member_directory.parquet")
    assert same_rows(jobs.master_table(spark, base), mt.build_master(Tables(spark, base)))
    assert not set(current_state(spark, root)[1]["months"].values()) & set(second["months"].values())


def test_a_slower_writer_gives_way(spark, scratch_dir):
    root = os.path.join(scratch_dir, "states_of_two_writers")
    assert current_state(spark, root) == (0, {})
    assert publish_state(spark, root, 1, {"by": "the first"})
    assert not publish_state(spark, root, 1, {"by": "the second"})
    assert current_state(spark, root) == (1, {"by": "the first"})
    assert publish_state(spark, root, 2, {"by": "the second"}) and current_state(spark, root)[1]["by"] == "the second"
