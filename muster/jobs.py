"""Job entry points: each takes a session and the folder holding the source
tables, and returns the job's result as a DataFrame.

Parameters (dates, years, regions) have the defaults the jobs are normally
run with and can be passed by keyword.  Jobs whose purpose includes writing
(the weekly alerts, the award run, exports) write below the session's work
folder (see ``muster.session.work_dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.master_store import SOURCES as MASTER_SOURCES
from muster.master_store import stored_posts
from muster.plans import achievements as ach
from muster.plans import award_history as history
from muster.plans import (alert_history, alerts, directory, followups, graph, members, models, quality, regions,
                          restated, schedule, summaries)
from muster.plans import master as mt
from muster.plans import reports as rp
from muster.sources import readers
from muster.sources.materialized import materialized
from muster.session import folder_key, new_run_dir, work_dir
from muster.sources.tables import SCHEMAS, Tables

AS_OF = mt.DEFAULT_AS_OF
YEAR = ach.DEFAULT_YEAR


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def master_table(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The master table with each member's home site as of ``as_of``."""
    posts = mt.attach_home_site(_posts(spark, base), as_of)
    return mt.with_texts(posts, _t(spark, base).backblasts).select(*mt.MASTER_COLUMNS)


def _posts(spark: SparkSession, base: str) -> DataFrame:
    """Master posts, stored by month and kept up to date with their sources; see ``muster.master_store``."""
    return stored_posts(spark, base)


def _current(spark: SparkSession, base: str) -> DataFrame:
    """Current reports, written once per state of the feed and read back."""
    t = _t(spark, base)
    return materialized(spark, "reports_current", base, ("backblasts",),
                        lambda: rp.current_reports(t.backblasts), sort_by=("date",))


# ---------------------------------------------------------------- report feed

def reports_current(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every valid report."""
    return _current(spark, base)


def report_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Current versions rejected by validation, with the reason."""
    return rp.report_quarantine(_t(spark, base).backblasts)


def report_rosters(spark: SparkSession, base: str) -> DataFrame:
    return rp.report_rosters(_current(spark, base))


def report_labelled_fields(spark: SparkSession, base: str) -> DataFrame:
    return rp.labelled_fields(_current(spark, base))


def session_activity_flags(spark: SparkSession, base: str) -> DataFrame:
    return rp.session_activity_flags(_current(spark, base))


def flag_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return rp.flag_conflicts(rp.session_activity_flags(_current(spark, base)))


# ------------------------------------------------------------ directories/log

def attendance_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Per logged site-day: rows, members, leaders, late rows and site name."""
    t = _t(spark, base)
    log = t.attendance_log
    late = (F.unix_micros("logged_at")
            > (F.unix_date("date").cast("long") + 7) * F.lit(86_400_000_000))
    counts = log.groupBy("ao_id", "date").agg(
        F.count("user_id").alias("log_rows"),
        F.count_distinct("user_id").alias("members"),
        F.count_distinct("q_user_id").alias("leaders"),
        F.count(F.when(late, 1)).alias("late_rows"))
    names = t.channel_directory.select(F.col("id").alias("ao_id"), F.col("name").alias("ao"))
    return (counts.join(names, "ao_id", "left")
            .select("ao_id", "date", "ao", "log_rows", "members", "leaders", "late_rows"))


def member_names(spark: SparkSession, base: str) -> DataFrame:
    return directory.member_names(_t(spark, base).member_directory)


def site_directory(spark: SparkSession, base: str) -> DataFrame:
    return directory.site_directory(_t(spark, base).channel_directory)


def namesake_members(spark: SparkSession, base: str) -> DataFrame:
    return directory.namesake_members(directory.member_names(_t(spark, base).member_directory))


# -------------------------------------------------------------------- master

def _resolved(t: Tables) -> DataFrame:
    return mt.resolve_report_sites(_current(t.spark, t.base_dir), t.channel_directory)


def session_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return mt.session_counts(_resolved(t), t.attendance_log)


def missing_sessions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return mt.missing_sessions(_resolved(t), t.attendance_log, t.channel_directory)


def backfill_posts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    missing = mt.missing_sessions(_resolved(t), t.attendance_log, t.channel_directory)
    return mt.backfill_posts(missing, t.attendance_log).select(
        "session_id", "ao_id", "date", "ao", "pax_id", "q_flag", "pax_count", "fng_count",
        "bd_flag")


def build_master_table(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The full master fact table, home site included."""
    return master_table(spark, base, as_of)


def home_site(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return mt.home_site(_posts(spark, base), as_of)


def apply_q_overrides(spark: SparkSession, base: str) -> DataFrame:
    return mt.override_matches(_posts(spark, base), _t(spark, base).q_overrides)


# -------------------------------------------------------------------- alerts

def week_spine(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return alerts.week_spine(_posts(spark, base), as_of)


def member_week_rolling_posts(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return alerts.member_week_rolling_posts(_posts(spark, base), as_of)


def report_week(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return alerts.report_week(alerts.week_spine(_posts(spark, base), as_of), as_of)


def lapsed_members(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return alerts.lapsed_members(_posts(spark, base), as_of)


def last_lead(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return alerts.last_lead(_posts(spark, base), as_of)


def overdue_leaders(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return alerts.overdue_leaders(_posts(spark, base), as_of)


def _alert_lines(spark: SparkSession, base: str, as_of: dt.date):
    t = _t(spark, base)
    lapsed, overdue = alerts.alert_sets(_posts(spark, base), as_of)
    return alerts.leader_alerts(lapsed, overdue, t.site_leaders), lapsed, overdue


def weekly_leader_alerts(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The weekly alert job; see ``muster.pipelines.run_weekly_alerts``."""
    from muster import pipelines
    return pipelines.run_weekly_alerts(spark, base, as_of=as_of)


def alert_run_summary(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    lines, lapsed, overdue = _alert_lines(spark, base, as_of)
    return alerts.alert_run_summary(lines, lapsed, overdue)


def site_q_digest_history(spark: SparkSession, base: str, end: dt.date = AS_OF) -> DataFrame:
    """Per site leader and past Sunday: alerted members, and those who posted again within four weeks."""
    return alert_history.digest_history(_posts(spark, base), _t(spark, base).site_leaders, end)


def alerts_by_member_id(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return followups.alerts_by_member_id(_posts(spark, base), _t(spark, base).site_leaders, as_of)


# ---------------------------------------------------------------- follow-ups

def report_reminders(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _t(spark, base)
    return followups.report_reminders(missing_sessions(spark, base), t.attendance_log, t.channel_directory,
                                      t.site_leaders, as_of)


def newcomer_digests(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return followups.newcomer_lines(_current(spark, base), _t(spark, base).site_leaders, as_of)


def report_sites(spark: SparkSession, base: str) -> DataFrame:
    return followups.report_sites(_current(spark, base), _t(spark, base).channel_directory,
                                  missing_sessions(spark, base))


def roster_repairs(spark: SparkSession, base: str) -> DataFrame:
    return followups.roster_repairs(_current(spark, base))


# -------------------------------------------------------------- achievements

def member_site_period_counts(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.member_site_period_counts(_posts(spark, base), year)


def member_period_peaks(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.member_period_peaks(_posts(spark, base), year)


def travel_bonus(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.travel_bonus(_posts(spark, base), year)


def study_weeks(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.study_weeks(_posts(spark, base), year)


def peak_week_posts(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.peak_week_posts(_posts(spark, base), year)


def peak_month_special(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.peak_month_special(_posts(spark, base), year)


def peak_month_sites_led(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.peak_month_sites_led(_posts(spark, base), year)


def annual_totals(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.annual_totals(_posts(spark, base), year)


def peak_site_posts(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.peak_site_posts(_posts(spark, base), year)


def member_features(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.member_features(_posts(spark, base), year)


def _earned(t: Tables, posts: DataFrame, year: int):
    threshold = ach.threshold_achievements(ach.member_features(posts, year), t.achievement_catalog)
    manual = ach.manual_achievements(posts, year)
    return threshold, manual


def threshold_achievements(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    t = _t(spark, base)
    return ach.threshold_achievements(ach.member_features(_posts(spark, base), year),
                                      t.achievement_catalog)


def manual_achievements(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return ach.manual_achievements(_posts(spark, base), year)


def manual_tag_pivot(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    t = _t(spark, base)
    codes = ach.hand_tag_codes(t.achievement_catalog)
    return ach.manual_tag_pivot(ach.manual_achievements(_posts(spark, base), year), codes)


def _pending(t: Tables, year: int) -> DataFrame:
    threshold, manual = _earned(t, _posts(t.spark, t.base_dir), year)
    return ach.pending_awards(ach.earned_awards(threshold, manual), t.achievement_catalog,
                              t.award_ledger, year)


def pending_awards(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return _pending(_t(spark, base), year)


def award_ordinals(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    t = _t(spark, base)
    return ach.award_ordinals(_pending(t, year), t.award_ledger, year)


def award_messages(spark: SparkSession, base: str, year: int = YEAR,
                   channel: str = "achievements") -> DataFrame:
    t = _t(spark, base)
    ordinals = ach.award_ordinals(_pending(t, year), t.award_ledger, year)
    return ach.award_messages(ordinals, t.achievement_catalog, channel)


def award_run_summary(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    t = _t(spark, base)
    posts = _posts(spark, base)
    threshold, manual = _earned(t, posts, year)
    earned = ach.earned_awards(threshold, manual)
    pending = ach.pending_awards(earned, t.achievement_catalog, t.award_ledger, year)
    ordinals = ach.award_ordinals(pending, t.award_ledger, year)
    return ach.award_run_summary(ordinals, earned, t.achievement_catalog)


def daily_award_run(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """The daily award job with the ledger kept for this data folder; see ``muster.pipelines``."""
    from muster import pipelines
    root = work_dir(spark, "daily_awards", folder_key(base))
    return pipelines.run_daily_awards(spark, base, f"{root}/ledger", f"{root}/runs", year=year)


def award_history(spark: SparkSession, base: str) -> DataFrame:
    """Awards earned in any year, with the day and whether the ledger has them."""
    t = _t(spark, base)
    return history.award_history(_posts(spark, base), t.achievement_catalog, t.award_ledger)


def next_awards(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """Which award comes next for each member and metric, and how much is missing."""
    return ach.next_awards(ach.member_features(_posts(spark, base), year), _t(spark, base).achievement_catalog)


def ledger_anomalies(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ach.ledger_anomalies(t.award_ledger, t.achievement_catalog, t.member_directory)


def award_counts_by_code(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ach.award_counts_by_code(t.award_ledger, t.achievement_catalog)


# ----------------------------------------------------------------- summaries

def weekly_summary(spark: SparkSession, base: str, start=summaries.SUMMARY_START,
                   end=summaries.SUMMARY_END) -> DataFrame:
    return summaries.weekly_summary(_posts(spark, base), start, end)


def legacy_week_totals(spark: SparkSession, base: str) -> DataFrame:
    return summaries.legacy_week_totals(_posts(spark, base))


def weekly_summary_restated(spark: SparkSession, base: str) -> DataFrame:
    """Weekly participation as first published, and as it is now."""
    return restated.weekly_summary_restated(_posts(spark, base), _t(spark, base))


def region_weekly_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.region_weekly_summary(_posts(spark, base))


def weekly_study(spark: SparkSession, base: str, start=summaries.SUMMARY_START,
                 end=summaries.SUMMARY_END) -> DataFrame:
    return summaries.weekly_study(_posts(spark, base), start, end)


def weekly_standard_sessions(spark: SparkSession, base: str) -> DataFrame:
    return summaries.weekly_standard_sessions(_posts(spark, base))


def site_weekly_attendance(spark: SparkSession, base: str) -> DataFrame:
    return summaries.site_weekly_attendance(_posts(spark, base))


def site_leader_rotation(spark: SparkSession, base: str) -> DataFrame:
    return summaries.site_leader_rotation(_posts(spark, base))


def top_posters_by_region(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return summaries.top_posters_by_region(_posts(spark, base), year)


def member_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.member_lifetime_summary(_posts(spark, base))


def member_streaks(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return summaries.member_streaks(_posts(spark, base), as_of)


def member_site_history(spark: SparkSession, base: str, pax_id: str | None = None) -> DataFrame:
    """History of one member; by default the member with the most posts."""
    posts = _posts(spark, base)
    if pax_id is None:
        top = (posts.groupBy("pax_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), "pax_id").select("pax_id").first())
        pax_id = top["pax_id"] if top else ""
    return summaries.member_site_history(posts, pax_id)


def approx_weekly_distinct_posters(spark: SparkSession, base: str) -> DataFrame:
    return summaries.approx_weekly_distinct_posters(_posts(spark, base))


def approx_site_headcount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of session heads per site."""
    t = _t(spark, base)
    resolved = (_resolved(t).where(F.col("ao_id").isNotNull() & F.col("pax_count").isNotNull()))
    q = F.percentile_approx("pax_count", [0.5, 0.9], 10000)
    return (resolved.groupBy("ao_id").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("ao_id", "sessions", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))


# ------------------------------------------------------------------- regions

def clean_away_names(spark: SparkSession, base: str) -> DataFrame:
    return regions.clean_away_names(_t(spark, base).name_attendance)


def cross_region_totals(spark: SparkSession, base: str, year: int = YEAR,
                        out_dir: str | None = None) -> DataFrame:
    """Home, partner-region and total posts per member, written as a report table ordered by name."""
    t = _t(spark, base)
    totals = regions.cross_region_totals(_posts(spark, base), t.name_attendance, year)
    path = out_dir or new_run_dir(spark, "cross_region_totals")
    totals.orderBy("pax").write.mode("overwrite").parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def weekday_index(spark: SparkSession, base: str, region: str | None = None) -> DataFrame:
    reports = _current(spark, base)
    return regions.weekday_index(reports, region or regions.widest_region(reports))


def weekday_relativity(spark: SparkSession, base: str, region: str | None = None) -> DataFrame:
    reports = _current(spark, base)
    return regions.weekday_relativity(reports, region or regions.widest_region(reports))


def daily_total_relativity(spark: SparkSession, base: str, region: str | None = None) -> DataFrame:
    reports = _current(spark, base)
    return regions.daily_total_relativity(reports, region or regions.widest_region(reports))


def weekly_totals(spark: SparkSession, base: str, region: str | None = None) -> DataFrame:
    reports = _current(spark, base)
    return regions.weekly_totals(reports, region or regions.widest_region(reports))


def region_coverage(spark: SparkSession, base: str) -> DataFrame:
    feed = _t(spark, base).backblasts.select("report_id", "region", "date", "ao", "ingested_at")
    return regions.region_coverage(rp.latest_versions(feed))


# ------------------------------------------------------------------- quality

def duplicate_reports(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_reports(_current(spark, base))


def headcount_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.headcount_reconciliation(_current(spark, base), t.attendance_log,
                                            t.channel_directory)


def report_parse_issues(spark: SparkSession, base: str) -> DataFrame:
    return quality.report_parse_issues(_current(spark, base))


def unknown_mentions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.unknown_mentions(_current(spark, base), t.attendance_log, t.member_directory)


def orphan_attendance(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.orphan_attendance(t.attendance_log, t.channel_directory)


def site_leader_conflicts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.site_leader_conflicts(t.site_leaders, t.channel_directory)


def report_lateness(spark: SparkSession, base: str) -> DataFrame:
    return quality.report_lateness(_t(spark, base).backblasts)


# ------------------------------------------------------------------ schedule

def schedule_rows(spark: SparkSession, base: str) -> DataFrame:
    return schedule.schedule_rows(_t(spark, base).schedule_pages)


def schedule_adherence(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    rows = schedule.schedule_rows(t.schedule_pages)
    entries = schedule.schedule_entries(rows, t.schedule_pages)
    return schedule.schedule_adherence(entries, _current(spark, base))


# ------------------------------------------------------------ graph / models

def leader_influence_rank(spark: SparkSession, base: str) -> DataFrame:
    return graph.leader_influence_rank(_posts(spark, base))


def lapse_risk_scores(spark: SparkSession, base: str, cutoff: dt.date = models.CUTOFF) -> DataFrame:
    return models.lapse_risk_scores(_posts(spark, base), cutoff)


def site_attendance_forecast(spark: SparkSession, base: str,
                             cutoff: dt.date = models.CUTOFF) -> DataFrame:
    return models.site_attendance_forecast(_posts(spark, base), cutoff)


def member_weekly_reach(spark: SparkSession, base: str) -> DataFrame:
    """First-time and returning members per site and week."""
    return summaries.member_weekly_reach(_posts(spark, base))


def weekly_points(spark: SparkSession, base: str) -> DataFrame:
    """Points that reports award, per member and week."""
    return members.weekly_points(_posts(spark, base))


def member_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Share of each month's first-time members who post in later months."""
    return members.member_retention_cohorts(_posts(spark, base))


def leader_turnout(spark: SparkSession, base: str) -> DataFrame:
    """Heads at each leader's sessions, relative to the site's monthly mean."""
    return members.leader_turnout(_posts(spark, base))


def year_in_review(spark: SparkSession, base: str, year: int = members.REVIEW_YEAR) -> DataFrame:
    """Each member's year in figures; see ``muster.pipelines.run_year_in_review`` for the messages."""
    t = _t(spark, base)
    return members.year_in_review(_posts(spark, base), t.award_ledger, t.achievement_catalog, year)


def missed_away_members(spark: SparkSession, base: str) -> DataFrame:
    """Members whose posts in partner regions are lost to a slightly different spelling."""
    t = _t(spark, base)
    return members.missed_away_members(t.name_attendance, directory.member_names(t.member_directory))


def lead_gaps(spark: SparkSession, base: str) -> DataFrame:
    """How evenly each member's leads are spread: mean, longest and latest gap."""
    return summaries.lead_gaps(_posts(spark, base))


def combined_region_sessions(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Sessions of all regional datasets below ``root`` whose names begin with ``prefix``."""
    return regions.combined_sessions(readers.read_regions(spark, root, prefix, SCHEMAS["backblasts"]))
