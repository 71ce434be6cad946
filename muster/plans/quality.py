"""Data-quality checks over the feeds, directories and parsed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import activity, calendar, text
from muster.operators.core import count_if, latest_per_key
from muster.plans import reports as rp
from muster.plans.master import resolve_report_sites

DUPLICATE_KEYS = ["region", "ao", "date", "q", "coq", "pax_count", "fng_count"]


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Sessions reported more than once under different report ids."""
    return (reports.groupBy(*DUPLICATE_KEYS)
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.array_sort(F.collect_list("report_id")).alias("report_ids"))
            .where(F.col("reports") > 1))


def headcount_reconciliation(reports: DataFrame, log: DataFrame, channels: DataFrame) -> DataFrame:
    """Parsed attendee counts beside logged counts for every logged site-day."""
    counted = rp.with_roster_lines(reports).select("region", "ao", "date", F.size(rp.attendees()).alias("n"))
    parsed = (resolve_report_sites(counted, channels).where(F.col("ao_id").isNotNull())
              .groupBy("ao_id", "date").agg(F.sum("n").cast("long").alias("parsed")))
    logged = log.groupBy("ao_id", "date").agg(F.count("user_id").alias("logged"))
    return (logged.join(parsed, ["ao_id", "date"], "left")
            .select("ao_id", "date", "logged", "parsed",
                    (F.col("parsed") - F.col("logged")).alias("difference")))


def _header_of(text_col, pattern: str):
    """The whole first match of a header pattern (header and captured line)."""
    return F.get(F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0)), 0)


def report_parse_issues(reports: DataFrame) -> DataFrame:
    """Reports whose roster text parses badly."""
    with_text = reports.where(F.col("backblast").isNotNull())
    body = F.col("backblast")
    member = _header_of(body, text.MEMBER_LINE)
    leader = _header_of(body, text.LEADER_LINE)
    lost_form = r"(?iuU)^(?:pax|q)(?:<@|\s<|:<)"
    parsed = F.size(rp.attendees())
    flagged = rp.with_roster_lines(with_text).select(
        "report_id",
        member.isNull().alias("no_member_line"),
        leader.isNull().alias("no_leader_line"),
        (F.coalesce(member.rlike(lost_form), F.lit(False))
         | F.coalesce(leader.rlike(lost_form), F.lit(False))).alias("lost_mention"),
        (F.coalesce("pax_count", F.lit(0)) != parsed + F.coalesce("fng_count", F.lit(0))).alias("count_mismatch"))
    flags = ["no_member_line", "no_leader_line", "lost_mention", "count_mismatch"]
    return (flagged.where(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]) | F.col(flags[3]))
            .select("report_id", *flags))


def unknown_mentions(reports: DataFrame, log: DataFrame, member_directory: DataFrame) -> DataFrame:
    """Ids mentioned in reports or logged that the member directory does not know."""
    known = member_directory.select(F.col("id").alias("pax_id")).distinct()
    mentioned = rp.report_rosters(reports, keep=("date",)).select(
        "pax_id", "date", F.lit(1).alias("r"), F.lit(0).alias("l"))
    logged = log.select(F.col("user_id").alias("pax_id"), "date",
                        F.lit(0).alias("r"), F.lit(1).alias("l"))
    both = mentioned.unionByName(logged).join(known, "pax_id", "left_anti")
    return both.groupBy("pax_id").agg(
        F.sum("r").cast("long").alias("report_posts"), F.sum("l").cast("long").alias("log_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def orphan_attendance(log: DataFrame, channels: DataFrame) -> DataFrame:
    """Log site ids that no channel lists."""
    return (log.join(channels.select(F.col("id").alias("ao_id")), "ao_id", "left_anti")
            .groupBy("ao_id").agg(F.count(F.lit(1)).alias("log_rows"),
                                  F.count_distinct("user_id").alias("members"),
                                  F.min("date").alias("first_date"),
                                  F.max("date").alias("last_date")))


def site_leader_conflicts(site_leaders: DataFrame, channels: DataFrame) -> DataFrame:
    """Leaders of several sites, listed sites with no channel, regular sites with no leader."""
    sl = site_leaders.select("region", "ao", "user_id")
    multi = (sl.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .select("user_id"))
    multi_rows = sl.join(multi, "user_id", "left_semi").select(
        F.lit("multi_site").alias("issue"), "region", "ao", "user_id")
    chan = channels.select("region", F.col("name").alias("ao"))
    no_channel = sl.join(chan, ["region", "ao"], "left_anti").select(
        F.lit("no_channel").alias("issue"), "region", "ao", "user_id")
    no_leader = (chan.where(activity.is_regular_site(F.col("ao")))
                 .join(sl, ["region", "ao"], "left_anti")
                 .select(F.lit("no_leader").alias("issue"), "region", "ao",
                         F.lit(None).cast("string").alias("user_id")))
    return multi_rows.unionByName(no_channel).unionByName(no_leader)


def report_lateness(backblasts: DataFrame) -> DataFrame:
    """How late reports arrive after their session, per region and month."""
    feed = backblasts.where(F.col("report_id").isNotNull()).select(
        "report_id", "ingested_at", "date", "region")
    first = latest_per_key(feed, ["report_id"], "ingested_at", newest=False)
    first = first.where(rp.valid_date(F.col("date")))
    late_s = calendar.epoch_seconds(F.col("ingested_at")) - calendar.utc_midnight_seconds(F.col("date"))
    day = 86400
    first = first.withColumn("late_s", late_s)
    return first.groupBy("region", calendar.month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        count_if(F.col("late_s") <= day).alias("on_time"),
        count_if((F.col("late_s") > day) & (F.col("late_s") <= 7 * day)).alias("late"),
        count_if(F.col("late_s") > 7 * day).alias("very_late"),
        F.floor(F.max("late_s") / day).cast("long").alias("max_late_days"))
