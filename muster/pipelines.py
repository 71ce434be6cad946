"""Scheduled jobs that write: master rebuild, weekly alerts, daily awards, exports.

Each job first brings the master table up to date with its sources (the
table is keyed by a signature of the source files and rebuilt whenever
they change) and stops if that fails, so a consumer never runs on stale
facts.  Outputs are written with overwrite
semantics keyed by the run, and the award ledger is appended only after
the run's outbox is written, so repeating a failed run is safe.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.plans import achievements as ach
from muster.plans import alerts, directory, followups, members
from muster.plans import master as mt
from muster.plans import reports as rp
from muster.session import folder_key, new_run_dir, path_exists, work_dir
from muster.sources import readers, sinks
from muster.sources.generations import current_state, publish_state
from muster.sources.tables import SCHEMAS, Tables, read_table, table_path

def current_master(spark: SparkSession, base: str, as_of: dt.date = mt.DEFAULT_AS_OF) -> DataFrame:
    """The master table for the current state of the sources, rebuilt if they changed."""
    from muster import jobs
    return jobs.master_table(spark, base, as_of)


def run_report_intake(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the current reports table and the quarantine of rejected rows."""
    t = Tables(spark, base)
    rp.current_reports(t.backblasts).write.mode("overwrite").parquet(f"{out_dir}/reports_current")
    rp.report_quarantine(t.backblasts).write.mode("overwrite").parquet(f"{out_dir}/report_quarantine")
    return spark.read.schema(SCHEMAS["backblasts"]).parquet(f"{out_dir}/reports_current")


def reports_current_table(spark: SparkSession, base: str) -> DataFrame:
    """Report intake into the session's work folder; returns the current reports."""
    return run_report_intake(spark, base, new_run_dir(spark, "intake"))


def run_weekly_alerts(spark: SparkSession, base: str, out_dir: str | None = None,
                      as_of: dt.date = mt.DEFAULT_AS_OF,
                      operator: str = "alerts-operator") -> DataFrame:
    """Weekly alert job.

    1. bring the master up to date (an exception stops the job here);
    2. find lapsed members and overdue leaders and route them to site leaders;
    3. write the outbox, one digest per leader with alerts;
    4. write a confirmation for each leader notified.
    Returns the alert lines written.
    """
    out_dir = out_dir or new_run_dir(spark, "weekly_alerts")
    t = Tables(spark, base)
    posts = current_master(spark, base, as_of)
    lapsed, overdue = alerts.alert_sets(posts, as_of)
    lines = alerts.leader_alerts(lapsed, overdue, t.site_leaders)
    lines.write.mode("overwrite").parquet(f"{out_dir}/alert_lines")
    lines = spark.read.parquet(f"{out_dir}/alert_lines")
    sinks.write_outbox(alerts.digest_messages(lines), f"{out_dir}/outbox")
    notified = lines.select("recipient", "site_q").distinct()
    sinks.write_outbox(sinks.confirmation(notified, "site_q", operator,
                                          "Weekly digest sent to: "), f"{out_dir}/confirmation")
    return lines


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def member_names_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the member name snapshot."""
    from muster import jobs
    return written(jobs.member_names(spark, base), "member_names")


def report_quarantine_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the reports that validation rejects."""
    from muster import jobs
    return written(jobs.report_quarantine(spark, base), "report_quarantine")


def load_chat_directory(spark: SparkSession, members: str, channels: str, out_dir: str) -> DataFrame:
    """Write the member and channel lists from the chat service's saved responses.

    ``members`` and ``channels`` are folders of JSON documents, each with a list
    under the key of the same name; how the lists are spread over documents does
    not matter.  They are written to ``out_dir`` as the tables
    ``member_directory`` and ``channel_directory``, which all jobs read.  Returns the newest entry
    of each id: ``(kind, id, name, region, active)``.
    """
    lists = {}
    for table, path, key in (("member_directory", members, "members"), ("channel_directory", channels, "channels")):
        readers.read_directory(spark, path, key, SCHEMAS[table]).write.parquet(table_path(out_dir, table))
        lists[table] = read_table(spark, out_dir, table)
    return directory.current_entries(lists["member_directory"], lists["channel_directory"])


def award_message_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Write one outbox row per pending award."""
    from muster import jobs
    return written(jobs.award_messages(spark, base), "award_messages")


def run_report_reminders(spark: SparkSession, base: str, as_of: dt.date = mt.DEFAULT_AS_OF) -> DataFrame:
    """Write a reminder for each session without a report to the outbox; returns all such sessions."""
    from muster import jobs
    reminders = written(jobs.report_reminders(spark, base, as_of), "report_reminders")
    sinks.write_outbox(followups.reminder_messages(reminders), new_run_dir(spark, "report_reminder_outbox"))
    return reminders


def run_newcomer_digests(spark: SparkSession, base: str, as_of: dt.date = mt.DEFAULT_AS_OF) -> DataFrame:
    """Write a line for each recent session with newcomers to the outbox; returns the lines."""
    from muster import jobs
    lines = written(jobs.newcomer_digests(spark, base, as_of), "newcomer_lines")
    sinks.write_outbox(followups.newcomer_messages(lines), new_run_dir(spark, "newcomer_outbox"))
    return lines


def run_year_in_review(spark: SparkSession, base: str, year: int = members.REVIEW_YEAR) -> DataFrame:
    """Write every member's review of ``year`` to the outbox; returns the figures."""
    from muster import jobs
    reviews = written(jobs.year_in_review(spark, base, year), "year_in_review")
    sinks.write_outbox(members.review_messages(reviews, year), new_run_dir(spark, "year_in_review_outbox"))
    return reviews


def seed_ledger(spark: SparkSession, source: DataFrame, ledger_path: str) -> None:
    """Create the run ledger from the source ledger unless it was completely written before."""
    if not path_exists(spark, f"{ledger_path}/_SUCCESS"):
        source.write.mode("overwrite").parquet(ledger_path)


def run_daily_awards(spark: SparkSession, base: str, ledger_path: str, out_dir: str,
                     year: int = ach.DEFAULT_YEAR, run_key: str | None = None,
                     channel: str = "achievements", operator: str = "awards-operator",
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Daily award job; returns the awards it granted.

    1. finish the ledger's open run, if an earlier one stopped halfway;
    2. bring the master up to date (an exception stops the job here);
    3. compute this year's earned awards and diff them against the ledger;
    4. write the new awards and name this run as the ledger's open one;
    5. write its outbox, append the new grants to the ledger, and write a
       confirmation with the award count; then close the run.

    An open run is taken up from the awards it wrote, whatever the day: its outbox
    is written anew in the same place, and the ledger gets the grants it lacks.  So
    no award is announced by two runs.  A finished run is never written again.
    ``run_key`` (by default the day) names the run's folder.  ``run_time`` is in
    UTC unless it names a zone.
    """
    t = Tables(spark, base)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    seed_ledger(spark, t.award_ledger, ledger_path)
    runs = f"{ledger_path.rstrip('/')}_runs"

    def finish(number: int, run: dict) -> DataFrame:
        """Announce and record the awards of the open ``run``, then close it."""
        awards = spark.read.parquet(run["awards"])
        sinks.write_outbox(ach.award_messages(awards, t.achievement_catalog, channel), run["outbox"])
        ledger = spark.read.schema(SCHEMAS["award_ledger"]).parquet(ledger_path)
        held = ledger.where(F.col("year") == run["year"]).select("pax_id", "code").distinct()
        granted_at = F.lit(dt.datetime.fromisoformat(run["time"])).cast("timestamp")
        grants = awards.join(held, ["pax_id", "code"], "left_anti").select(
            "pax_id", F.lit(run["year"]).cast("int").alias("year"), "code", granted_at.alias("granted_at"))
        grants.write.mode("append").parquet(ledger_path)
        sinks.write_outbox(sinks.text_row(spark, operator, f"Award run {run['key']}: {awards.count()} awards granted."),
                           run["confirmation"])
        publish_state(spark, runs, number + 1, {"closed": run["key"]})
        return awards

    number, state = current_state(spark, runs)
    resumed = finish(number, state["open"]) if "open" in state else None
    number += 1 if resumed is not None else 0

    key, posts = run_key or dt.date.today().isoformat(), current_master(spark, base)
    places = {part: f"{out_dir}/run={key}/{part}/number={number}" for part in ("awards", "outbox", "confirmation")}
    ledger = spark.read.schema(SCHEMAS["award_ledger"]).parquet(ledger_path)
    earned = ach.earned_awards(ach.threshold_achievements(ach.member_features(posts, year), t.achievement_catalog),
                               ach.manual_achievements(posts, year))
    pending = ach.pending_awards(earned, t.achievement_catalog, ledger, year)
    ach.award_ordinals(pending, ledger, year).write.mode("overwrite").parquet(places["awards"])
    run = {**places, "key": key, "year": year, "time": run_time.isoformat()}
    if not publish_state(spark, runs, number + 1, {"open": run}):
        raise RuntimeError("another award run works on this ledger")
    awards = finish(number + 1, run)
    return awards if resumed is None else resumed.unionByName(awards)


def export_master_csv(spark: SparkSession, base: str, out_dir: str | None = None,
                      as_of: dt.date = mt.DEFAULT_AS_OF) -> DataFrame:
    """Write the master as CSV, check the read-back, and report per-column counts.

    ``out_dir`` holds one export: the new one takes the place of the earlier one
    when it is complete and checked.  ``exported_csv`` finds it.
    """
    out_dir = out_dir or work_dir(spark, "master_csv", folder_key(base))
    master = current_master(spark, base, as_of).select(*mt.MASTER_COLUMNS)
    number, _ = current_state(spark, out_dir)
    folder = f"written={uuid.uuid4().hex}/master.csv"
    sinks.write_csv(master, f"{out_dir}/{folder}")
    counts = sinks.assert_same_rows(master, sinks.read_csv(spark, f"{out_dir}/{folder}", master.schema))
    while not publish_state(spark, out_dir, number + 1, {"folder": folder}):
        number, _ = current_state(spark, out_dir)       # the export that ends last counts
    return counts


def exported_csv(spark: SparkSession, out_dir: str) -> str:
    """The folder of the complete export in ``out_dir``."""
    return f"{out_dir}/{current_state(spark, out_dir)[1]['folder']}"
