"""Invariants: results do not depend on partitioning or row order; no site-day is both
reported and back-filled; totals are home plus away."""

import os

from pyspark.sql import functions as F

from muster.plans import master as mt
from muster.plans import reports as rp
from muster.sources.tables import Tables


def _base(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_independent_of_partitioning_and_order(spark):
    t = Tables(spark, _base("odd"))
    shuffled = t.with_tables(
        backblasts=t.backblasts.repartition(7, F.rand(11)).orderBy(F.rand(3)),
        attendance_log=t.attendance_log.repartition(5, F.rand(5)))
    assert _same(rp.current_reports(t.backblasts), rp.current_reports(shuffled.backblasts))
    assert _same(mt.build_master(t), mt.build_master(shuffled))


def test_no_site_day_reported_and_backfilled(spark):
    posts = mt.master_posts(Tables(spark, _base("odd")))
    reported = posts.where(F.col("report_id").isNotNull() & F.col("ao_id").isNotNull()) \
        .select("ao_id", "date").distinct()
    filled = posts.where(F.col("report_id").isNull()).select("ao_id", "date").distinct()
    assert reported.join(filled, ["ao_id", "date"]).count() == 0
    assert filled.count() > 0
