"""The report feed: current versions, validation, and parsing of report text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions import activity, text
from muster.operators.core import latest_per_key

# Session dates outside this range are corrupt feed values.
VALID_FROM = dt.date(2019, 1, 1)
VALID_TO = dt.date(2023, 12, 31)

REPORT_COLUMNS = ["report_id", "region", "date", "ao", "q", "coq", "pax_count",
                  "fngs", "fng_count", "backblast", "ingested_at"]


def latest_versions(backblasts: DataFrame) -> DataFrame:
    """One row per report_id: its most recently ingested version."""
    return latest_per_key(backblasts.where(F.col("report_id").isNotNull()),
                          ["report_id"], "ingested_at")


def valid_date(d, start=VALID_FROM, end=VALID_TO):
    return d.between(F.lit(start), F.lit(end))


def current_reports(backblasts: DataFrame, start=VALID_FROM, end=VALID_TO) -> DataFrame:
    """Current version of every report whose session date is plausible."""
    latest = latest_versions(backblasts)
    return latest.where(valid_date(F.col("date"), start, end)).select(*REPORT_COLUMNS)


def report_quarantine(backblasts: DataFrame, start=VALID_FROM, end=VALID_TO) -> DataFrame:
    """Current versions that fail validation, with the first failing check."""
    # Only whether there is a text matters, so texts are not shuffled.
    latest = latest_versions(backblasts.select(
        "report_id", "date", "ao", F.col("backblast").isNotNull().alias("has_text"), "ingested_at"))
    reason = (F.when(~F.coalesce(valid_date(F.col("date"), start, end), F.lit(False)), "bad_date")
              .when(F.col("ao").isNull(), "no_site")
              .when(~F.col("has_text"), "no_text"))
    return (latest.select("report_id", reason.alias("reason"), "date", "ingested_at")
            .where(F.col("reason").isNotNull()))


def with_roster_lines(reports: DataFrame, member_pattern: str = text.MEMBER_LINE,
                      leader_pattern: str = text.LEADER_LINE) -> DataFrame:
    """Add the raw member and leader header lines of each report."""
    return reports.withColumns({
        "pax_line": text.member_line(F.col("backblast"), member_pattern),
        "q_line": text.leader_line(F.col("backblast"), leader_pattern),
    })


def attendees() -> Column:
    """Distinct members that the roster lines of a report mention."""
    return F.array_distinct(text.mentions(F.concat_ws("", "pax_line", "q_line")))


def report_rosters(reports: DataFrame, keep: tuple[str, ...] = (), member_pattern: str = text.MEMBER_LINE,
                   leader_pattern: str = text.LEADER_LINE) -> DataFrame:
    """One row per distinct (report, mentioned member) with a leader flag.

    Members are the mentions of the member line followed by the leader line,
    so leaders also count as attendees.  The parse is a narrow projection
    plus ``explode``; it needs no join back to the report.  Other patterns for
    the header lines can save mentions that a header without a colon takes up.
    """
    lines = with_roster_lines(reports, member_pattern, leader_pattern)
    leaders = text.mentions(F.col("q_line"))
    return (lines
            .select("report_id", *keep, F.explode(attendees()).alias("pax_id"),
                    leaders.alias("_leaders"))
            .withColumn("q_flag", F.array_contains("_leaders", F.col("pax_id")))
            .drop("_leaders"))


def parsed_reports(reports: DataFrame, rules=activity.ACTIVITY_RULES) -> DataFrame:
    """What the text of each report says, in place of the text.

    Adds the labelled fields, the activity flags and ``attendees``, an array of
    ``(pax_id, q_flag)`` with each mentioned member once.  Later steps then never
    carry texts.
    """
    body = F.col("backblast")
    lines = with_roster_lines(reports.withColumns({
        "title": text.report_title(body),
        "achievement": text.labelled_field(body, "achievement"),
        "points": text.labelled_field(body, "points")}))
    lines = lines.withColumns({"_posted": attendees(), "_led": text.mentions(F.col("q_line"))})

    def people(ids: Column, led: bool) -> Column:
        return F.transform(ids, lambda m: F.struct(m.alias("pax_id"), F.lit(led).alias("q_flag")))

    # Set operations parse the leader line once a report; a test of each member would parse it for each.
    everyone = F.concat(people(F.array_except("_posted", "_led"), False), people(F.array_intersect("_posted", "_led"), True))
    return (with_activity_flags(lines, rules=rules).withColumn("attendees", everyone)
            .drop("backblast", "title", "pax_line", "q_line", "_posted", "_led"))


def current_parsed_reports(backblasts: DataFrame, rules=activity.ACTIVITY_RULES) -> DataFrame:
    """``parsed_reports`` of the current reports; every version is parsed first, so no text is shuffled."""
    return latest_versions(parsed_reports(backblasts, rules)).where(valid_date(F.col("date")))


def labelled_fields(reports: DataFrame) -> DataFrame:
    """Title, achievement tag and points field of each report."""
    body = F.col("backblast")
    return reports.select(
        "report_id",
        text.report_title(body).alias("title"),
        text.labelled_field(body, "achievement").alias("achievement"),
        text.labelled_field(body, "points").alias("points"),
    )


def with_activity_flags(df: DataFrame, title_col: str = "title", ao_col: str = "ao",
                        rules=activity.ACTIVITY_RULES, date_col: str = "date") -> DataFrame:
    """Add ruck/qsource/blackops/forge flags and the standard-session flag."""
    date = F.col(date_col) if date_col in df.columns else None
    df = df.withColumns(activity.activity_flags(F.col(title_col), F.col(ao_col), rules, date))
    return df.withColumn("bd_flag", activity.standard_flag(
        F.col("ruck_flag"), F.col("qsource_flag"), F.col("blackops_flag"), F.col(ao_col)))


def session_activity_flags(reports: DataFrame, rules=activity.ACTIVITY_RULES) -> DataFrame:
    """Activity flags per report, classified from title and site."""
    titled = reports.select("report_id", "ao", "date",
                            text.report_title(F.col("backblast")).alias("title"))
    return with_activity_flags(titled, rules=rules).select(
        "report_id", "ruck_flag", "qsource_flag", "blackops_flag", "forge_flag", "bd_flag")


def flag_conflicts(flags: DataFrame) -> DataFrame:
    """Reports whose activity flags contradict each other."""
    study_blackops = F.col("qsource_flag") & F.col("blackops_flag")
    forge_mixed = F.col("forge_flag") & (F.col("ruck_flag") | F.col("blackops_flag")
                                         | F.col("qsource_flag"))
    return (flags.where(study_blackops | forge_mixed)
            .select("report_id", F.when(study_blackops, "qsource_blackops")
                    .otherwise("forge_mixed").alias("conflict")))
