"""Follow-up lists for leaders, and repairs of what reports lose.

Sessions without a report, newcomers to welcome, reports filed under the wrong
site, and attendees whose mention the header patterns take up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions import text
from muster.plans import reports as rp
from muster.plans.alerts import alert_sets, leader_alerts
from muster.plans.master import DEFAULT_AS_OF, channel_keys

NEWCOMER_DAYS = 28
SITE_LINE = r"(?i)(?:ao|location|where):([^\n]*)\n"
# The roster headers of ``functions.text``, but the "<" of a mention that follows
# a header stays part of the captured line.
REPAIRED_MEMBER_LINE = r"(?iuU)(?:pax(?::\s|\s(?=<)|(?=<@)|:(?=<)|\s:)|_pax:)([^\n]*)\n"
REPAIRED_LEADER_LINE = r"(?iuU)(?:q(?::\s|\s(?=<)|(?=<@)|:(?=<)|\s:)|_q:)([^\n]*)\n"


def report_reminders(missing: DataFrame, log: DataFrame, channels: DataFrame, site_leaders: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Who should report each session that has none: its leaders, else the site's leader, else nobody."""
    led = (log.where(F.col("q_user_id").isNotNull())
           .select("ao_id", "date", F.col("q_user_id").alias("leader")).distinct())
    in_charge = (site_leaders.join(channel_keys(channels), ["region", "ao"])
                 .select("ao_id", F.col("user_id").alias("site_leader")))
    return (missing.where(F.col("date") <= F.lit(as_of))
            .join(led, ["ao_id", "date"], "left").join(in_charge, "ao_id", "left")
            .select("ao_id", "date", F.coalesce("leader", "site_leader").alias("recipient"), "ao", "pax_count",
                    F.datediff(F.lit(as_of), "date").alias("days_open")).distinct())


def newcomer_lines(reports: DataFrame, site_leaders: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   days: int = NEWCOMER_DAYS) -> DataFrame:
    """Reports of the last ``days`` days that count newcomers, for the leader of their site."""
    recent = (F.col("date") > F.lit(as_of - dt.timedelta(days=days))) & (F.col("date") <= F.lit(as_of))
    leaders = site_leaders.select("region", "ao", F.col("user_id").alias("recipient")).distinct()
    return (reports.where(recent & (F.col("fng_count") > 0)).join(leaders, ["region", "ao"])
            .select("recipient", "report_id", "ao", "date", "fng_count", "fngs"))


def messages(lines: DataFrame, kind: str, wording: Column) -> DataFrame:
    """One outbox row per line that has a recipient."""
    return (lines.where(F.col("recipient").isNotNull())
            .select(F.lit(kind).alias("kind"), "recipient", wording.alias("text"),
                    F.lit(None).cast("string").alias("reaction")))


def reminder_messages(reminders: DataFrame) -> DataFrame:
    return messages(reminders, "reminder", F.concat(
        F.lit("The session at "), F.coalesce("ao", "ao_id"), F.lit(" on "), F.col("date").cast("string"),
        F.lit(" has no report yet; the log shows "), F.col("pax_count").cast("string"), F.lit(" attendees.")))


def newcomer_messages(lines: DataFrame) -> DataFrame:
    return messages(lines, "newcomers", F.concat(
        F.lit("Newcomers at "), F.col("ao"), F.lit(" on "), F.col("date").cast("string"), F.lit(": "),
        F.col("fng_count").cast("string"), F.coalesce(F.concat(F.lit(" ("), text.strip_space(F.col("fngs")), F.lit(")")),
                                                      F.lit(""))))


def report_sites(reports: DataFrame, channels: DataFrame, missing: DataFrame) -> DataFrame:
    """Each report's site as its text names it, and whether the log counts the session once more.

    The site in the text goes before the channel the report was filed under.
    A session is counted twice if no channel has the report's site name, so that
    the site-day looks unreported and is filled from the log as well.
    """
    ids = channels.groupBy("region", F.col("name").alias("site")).agg(F.min("id").alias("id"))
    named = F.nullif(text.strip_space(text.first_capture(F.col("backblast"), SITE_LINE)), F.lit(""))
    by_text = ids.select("region", F.col("site").alias("actual_ao"), F.col("id").alias("text_id"))
    by_channel = ids.select("region", F.col("site").alias("ao"), F.col("id").alias("channel_id"))
    unreported = missing.select("ao_id", "date", F.lit(True).alias("unreported"))
    return (reports.select("report_id", "region", "date", "ao", named.alias("actual_ao"))
            .join(by_text, ["region", "actual_ao"], "left").join(by_channel, ["region", "ao"], "left")
            .withColumn("ao_id", F.coalesce("text_id", "channel_id")).join(unreported, ["ao_id", "date"], "left")
            .select("report_id", "ao", "actual_ao", "ao_id",
                    (F.col("channel_id").isNull() & F.col("unreported").isNotNull()).alias("double_counted")))


def roster_repairs(reports: DataFrame, member_pattern: str = REPAIRED_MEMBER_LINE,
                   leader_pattern: str = REPAIRED_LEADER_LINE) -> DataFrame:
    """Posts and leads that other header patterns find and the usual ones lose."""
    usual = rp.with_roster_lines(reports).select(
        "report_id", "backblast", rp.attendees().alias("posted"), text.mentions(F.col("q_line")).alias("led"))
    found = rp.report_rosters(usual, ("posted", "led"), member_pattern, leader_pattern)
    change = (F.when(~F.array_contains("posted", F.col("pax_id")), "post")
              .when(F.col("q_flag") & ~F.array_contains("led", F.col("pax_id")), "lead"))
    return found.select("report_id", "pax_id", change.alias("change"), "q_flag").where(F.col("change").isNotNull())


def alerts_by_member_id(posts: DataFrame, site_leaders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Weekly alerts with namesakes apart; ``by_name`` tells which of them the alerts by name have too."""
    by_id = leader_alerts(*alert_sets(posts, as_of, member_key="pax_id"), site_leaders)
    by_name = (leader_alerts(*alert_sets(posts, as_of), site_leaders)
               .select("recipient", "pax", "kind", F.lit(True).alias("found")))
    names = posts.groupBy("pax_id").agg(F.min("pax").alias("pax"))
    return (by_id.withColumnRenamed("pax", "pax_id").join(names, "pax_id")
            .join(by_name, ["recipient", "pax", "kind"], "left")
            .select("recipient", "pax_id", "kind", "pax", "days_since_last_q",
                    F.col("found").isNotNull().alias("by_name")))
