"""The master fact table: one row per member per session.

Reported sessions come from the parsed report text; sessions that the
attendance log knows but no report covers are back-filled from the log.
Posts are named from the member directory, leader flags are corrected by
hand overrides, and every member gets a home site.

Plan shape: the report parse is narrow (regex + explode); the back-fill is
one aggregate and one anti join on ``(ao_id, date)``; lookups against the
channel directory, member names and overrides are equi-joins that AQE turns
into broadcasts when the measured side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions import activity, calendar
from muster.operators.core import latest_per_key
from muster.plans import reports as rp
from muster.plans.directory import member_names

# The date the alert and home-site jobs look back from, unless told otherwise.
DEFAULT_AS_OF = dt.date(2023, 6, 25)
# Home site: most-attended regular site over this many weeks before as_of.
HOME_WEEKS = 8

MASTER_COLUMNS = [
    "session_id", "report_id", "region", "date", "ao", "ao_id", "pax_id", "pax",
    "q_flag", "pax_count", "fng_count", "backblast", "achievement", "points",
    "ruck_flag", "qsource_flag", "blackops_flag", "forge_flag", "bd_flag",
    "month_name", "day_of_week", "year_num", "month_num", "week_num", "day_num",
    "iso_year", "iso_dow", "week_monday", "home_ao",
]


def channel_keys(channels: DataFrame) -> DataFrame:
    return channels.select("region", F.col("name").alias("ao"), F.col("id").alias("ao_id"))


def resolve_report_sites(reports: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``ao_id``: the channel with the report's (region, name); null if none."""
    return reports.join(channel_keys(channels), ["region", "ao"], "left")


def log_site_days(log: DataFrame) -> DataFrame:
    """Log rows with a member per (ao_id, date), repeats included."""
    return log.groupBy("ao_id", "date").agg(F.count("user_id").alias("log_rows"))


def report_site_days(resolved: DataFrame) -> DataFrame:
    return (resolved.where(F.col("ao_id").isNotNull())
            .groupBy("ao_id", "date").agg(F.count(F.lit(1)).alias("reports")))


def session_counts(resolved: DataFrame, log: DataFrame) -> DataFrame:
    """Reports and logged attendees per site-day, zero where a source has none."""
    return (report_site_days(resolved)
            .join(log_site_days(log), ["ao_id", "date"], "full")
            .select("ao_id", "date",
                    F.coalesce("reports", F.lit(0)).alias("reports"),
                    F.coalesce("log_rows", F.lit(0)).alias("log_rows")))


def missing_sessions(resolved: DataFrame, log: DataFrame, channels: DataFrame) -> DataFrame:
    """Site-days of the log that no current report covers."""
    # Distinct pairs: a hot site meets many times a day, and the aggregate
    # collapses its reports map-side before the anti join's shuffle.
    reported = resolved.where(F.col("ao_id").isNotNull()).select("ao_id", "date").distinct()
    names = channels.select(F.col("id").alias("ao_id"), F.col("name").alias("ao"))
    return (log_site_days(log)
            .join(reported, ["ao_id", "date"], "left_anti")
            .join(names, "ao_id", "left")
            .select("ao_id", "date", "ao", F.col("log_rows").alias("pax_count")))


def backfill_posts(missing: DataFrame, log: DataFrame) -> DataFrame:
    """One post per log row at a site-day that has no report."""
    joined = log.join(missing, ["ao_id", "date"], "inner")
    session_id = F.concat(F.lit("a:"), F.col("ao_id"), F.lit(":"),
                          F.date_format("date", "yyyy-MM-dd"))
    false = F.lit(False)
    return joined.select(
        session_id.alias("session_id"),
        "ao_id", "date", "ao", "region",
        F.col("user_id").alias("pax_id"),
        F.coalesce(F.col("user_id") == F.col("q_user_id"), false).alias("q_flag"),
        "pax_count",
        F.lit(0).cast("long").alias("fng_count"),
        false.alias("ruck_flag"), false.alias("qsource_flag"),
        false.alias("blackops_flag"), false.alias("forge_flag"),
        activity.standard_flag(false, false, false, F.col("ao")).alias("bd_flag"),
    )


def reported_posts(parsed: DataFrame) -> DataFrame:
    """One post per member that a report mentions; ``parsed`` as from ``reports.parsed_reports``, with ``ao_id``."""
    return parsed.select(
        "report_id", "region", "date", "ao", "ao_id", "pax_count", "fng_count", "achievement", "points",
        "ruck_flag", "qsource_flag", "blackops_flag", "forge_flag", "bd_flag", F.inline("attendees"),
        session_of_report().alias("session_id"))


def session_of_report() -> Column:
    return F.concat(F.lit("r:"), F.col("report_id").cast("string"))


def named(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Attach member names; posts of unknown or unnamed members are dropped."""
    known = names.where(F.col("pax").isNotNull()).select(F.col("id").alias("pax_id"), "pax")
    return posts.join(known, "pax_id", "inner")


def posts_from(parsed: DataFrame, log: DataFrame, channels: DataFrame, names: DataFrame) -> DataFrame:
    """Named posts of parsed reports, and of logged sessions that none of them covers."""
    resolved = resolve_report_sites(parsed, channels)
    filled = backfill_posts(missing_sessions(resolved, log, channels), log)
    return named(reported_posts(resolved).unionByName(filled, allowMissingColumns=True), names)


def with_texts(posts: DataFrame, backblasts: DataFrame) -> DataFrame:
    """Add each post's report text from the report feed, the last step of a build.

    A text is shuffled once, to where its report's posts are, and repeated only in the
    output.  Sessions of the log have keys of their own, so they are spread over the join's tasks.
    """
    feed = backblasts.where(F.col("report_id").isNotNull())
    texts = latest_per_key(feed.select(session_of_report().alias("session_id"), "ingested_at", "backblast"),
                           ["session_id"], "ingested_at")
    return posts.join(texts.select("session_id", "backblast"), "session_id", "left")


def override_matches(posts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Master posts matched by a hand correction on (pax, date), with old and new flag.

    Several overrides of one post resolve to true when any says true.
    """
    fixes = (overrides.groupBy("pax", "date")
             .agg(F.bool_or("q_flag").alias("q_flag_after")))
    return (posts.join(fixes, ["pax", "date"], "inner")
            .select("session_id", "pax_id", F.col("q_flag_reported").alias("q_flag_before"),
                    "q_flag_after"))


def apply_overrides(posts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Correct the leader flags; ``q_flag_reported`` keeps what the report or log said."""
    fixes = (overrides.groupBy("pax", "date")
             .agg(F.bool_or("q_flag").alias("_fixed")))
    return (posts.join(fixes, ["pax", "date"], "left")
            .withColumns({"q_flag": F.coalesce(F.col("_fixed"), F.col("q_flag")), "q_flag_reported": F.col("q_flag")})
            .drop("_fixed"))


def home_site(posts: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
              weeks: int = HOME_WEEKS) -> DataFrame:
    """Most-attended regular site of each member name in the weeks before as_of.

    Ties go to the alphabetically first site; members without such a post
    get 'unknown' and 0 posts.  Two chained partial aggregates, keyed by
    (pax, ao) and then pax, so the posts are read once and never joined back.
    """
    start = as_of - dt.timedelta(days=7 * weeks)
    in_window = ((F.col("date") > F.lit(start)) & (F.col("date") <= F.lit(as_of))
                 & activity.is_regular_site(F.col("ao")))
    counts = (posts.where(F.col("pax").isNotNull())
              .groupBy("pax", "ao").agg(F.count(F.when(in_window, 1)).alias("n")))
    best = F.min(F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("neg"),
                                                   F.col("ao").alias("ao"))))
    top = counts.groupBy("pax").agg(best.alias("_top"))
    return top.select(
        "pax",
        F.coalesce(F.col("_top.ao"), F.lit("unknown")).alias("home_ao"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("posts"))


def posts_without_texts(t, rules=activity.ACTIVITY_RULES) -> DataFrame:
    """Master posts with corrected leader flags and calendar columns, but no report texts.

    This is what analytics read; a text would be repeated in every post of its session.
    """
    posts = posts_from(rp.current_parsed_reports(t.backblasts, rules), t.attendance_log, t.channel_directory,
                       member_names(t.member_directory))
    return calendar.with_calendar(apply_overrides(posts, t.q_overrides))


def master_posts(t, rules=activity.ACTIVITY_RULES) -> DataFrame:
    """The master without ``home_ao``.  Report texts join last."""
    return with_texts(posts_without_texts(t, rules), t.backblasts)


def attach_home_site(posts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    home = home_site(posts, as_of).select("pax", "home_ao")
    return (posts.join(home, "pax", "left")
            .withColumn("home_ao", F.coalesce("home_ao", F.lit("unknown"))))


def build_master(t, as_of: dt.date = DEFAULT_AS_OF, rules=activity.ACTIVITY_RULES) -> DataFrame:
    """The full master fact table from the source tables ``t``.

    ``rules`` chooses the activity rules (``activity.EARLIER_ACTIVITY_RULES``
    reproduces the earlier classification).
    """
    posts = attach_home_site(posts_without_texts(t, rules), as_of)
    return with_texts(posts, t.backblasts).select(*MASTER_COLUMNS)
