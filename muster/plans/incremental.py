"""Incremental refresh of the master table after new feed rows arrive.

A report edit changes only that report's posts and the back-fill of the
site-days its old and new versions fall on; a new log row changes only the
back-fill of its site-day.  The refresh therefore

1. finds the changed report ids and the affected (ao_id, date) site-days,
2. rebuilds the posts of just those reports and site-days, and
3. keeps every other row of the previous master as it was.

The result equals a full rebuild as long as the member directory, channel
directory and overrides are unchanged; when they change, rebuild in full.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import calendar
from muster.plans import master as mt
from muster.plans import reports as rp
from muster.plans.directory import member_names

# What a report's place in the master depends on, besides its text.
PLACE = ["report_id", "region", "ao", "date"]


@dataclass
class Changes:
    """What new feed rows change: ``reports`` by id, ``site_days``, ``dates``, and the ``posts`` there now, without texts."""

    reports: DataFrame
    site_days: DataFrame
    dates: DataFrame
    posts: DataFrame

    def marked(self, posts: DataFrame) -> DataFrame:
        """Earlier ``posts`` with ``stale``: their report changed, or the site-day that they fill."""
        fills = F.when(F.col("report_id").isNull(), F.col("ao_id"))
        return (posts.withColumn("_fills", fills)
                .join(self.reports.withColumn("_changed", F.lit(True)), "report_id", "left")
                .join(self.site_days.select(F.col("ao_id").alias("_fills"), "date", F.lit(True).alias("_refilled")),
                      ["_fills", "date"], "left")
                .withColumn("stale", F.col("_changed").isNotNull() | F.col("_refilled").isNotNull()))


def report_places(backblasts: DataFrame) -> DataFrame:
    """``PLACE`` of the current reports, without reading their texts."""
    latest = rp.latest_versions(backblasts.select(*PLACE, "ingested_at"))
    return latest.where(rp.valid_date(F.col("date"))).select(*PLACE)


def _site_days(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("ao_id").isNotNull()).select("ao_id", "date")


def changes(t, previous_reports: DataFrame, new_reports: DataFrame, new_log: DataFrame) -> Changes:
    """What ``new_reports`` and ``new_log`` change.

    ``t`` holds the source tables including the new rows; ``previous_reports``
    has ``PLACE`` of the current reports before them.
    """
    channels = t.channel_directory
    changed = new_reports.where(F.col("report_id").isNotNull()).select("report_id").distinct()
    changed_now = rp.current_parsed_reports(t.backblasts.join(changed, "report_id", "left_semi"))
    changed_before = previous_reports.join(changed, "report_id", "left_semi").select(*PLACE)
    moved = changed_now.select(*PLACE).unionByName(changed_before)
    current = (previous_reports.select(*PLACE).join(changed, "report_id", "left_anti")
               .unionByName(changed_now.select(*PLACE)))
    site_days = (_site_days(mt.resolve_report_sites(moved, channels))
                 .unionByName(new_log.select("ao_id", "date")).distinct())

    # Posts of changed reports, and the back-fill of affected site-days against all reports there.
    reported = mt.reported_posts(mt.resolve_report_sites(changed_now, channels))
    log_there = t.attendance_log.join(site_days, ["ao_id", "date"], "left_semi")
    reports_there = (mt.resolve_report_sites(current, channels)
                     .join(site_days, ["ao_id", "date"], "left_semi"))
    filled = mt.backfill_posts(mt.missing_sessions(reports_there, log_there, channels), log_there)
    fresh = mt.named(reported.unionByName(filled, allowMissingColumns=True), member_names(t.member_directory))
    fresh = calendar.with_calendar(mt.apply_overrides(fresh, t.q_overrides))
    return Changes(changed, site_days, moved.select("date").unionByName(new_log.select("date")).distinct(), fresh)


def refresh_master(t, previous_master: DataFrame, previous_reports: DataFrame,
                   new_reports: DataFrame, new_log: DataFrame,
                   as_of: dt.date = mt.DEFAULT_AS_OF) -> DataFrame:
    """The master after ``new_reports`` / ``new_log`` arrived.

    ``previous_reports`` has ``PLACE`` of the reports the previous master was built
    from.  Home sites are worked out anew only for members whose posts changed.
    ``previous_master`` needs no report texts: they are joined last, from the feed.
    """
    columns = [c for c in mt.MASTER_COLUMNS if c != "backblast"]
    change = changes(t, previous_reports, new_reports, new_log)
    marked = change.marked(previous_master.select(*columns))
    kept = marked.where(~F.col("stale")).select(*columns)
    touched = marked.where("stale").select("pax").union(change.posts.select("pax")).distinct()

    posts = kept.unionByName(change.posts.withColumn("home_ao", F.lit(None).cast("string")).select(*columns))
    home = mt.home_site(posts.join(touched, "pax", "left_semi"), as_of).select(
        "pax", F.col("home_ao").alias("_new_home"))
    posts = posts.join(home, "pax", "left").withColumn("home_ao", F.coalesce("_new_home", "home_ao", F.lit("unknown")))
    return mt.with_texts(posts, t.backblasts).select(*mt.MASTER_COLUMNS)
