"""Plan checks: no cartesian products, Python only where HTML is parsed,
year filters pruned into the master's partitions, narrow report scans."""

import datetime as dt
import os
import re

import pytest

from muster import jobs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


JOBS = ["weekly_summary", "region_weekly_summary", "member_features", "threshold_achievements",
        "award_ordinals", "lapsed_members", "overdue_leaders", "member_week_rolling_posts",
        "home_site", "cross_region_totals", "weekday_relativity", "site_weekly_attendance",
        "headcount_reconciliation", "report_parse_issues", "unknown_mentions", "top_posters_by_region",
        "member_streaks", "approx_weekly_distinct_posters", "missing_sessions", "backfill_posts"]


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_and_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, _base()))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
               "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan, f"{name} plans {op}"


def test_year_filter_prunes_partitions(spark):
    plan = _plan(jobs.annual_totals(spark, _base()))
    assert "PartitionFilters: [isnotnull(year_num" in plan and "(year_num#" in plan


def test_report_scan_reads_only_needed_columns(spark):
    df = jobs.region_coverage(spark, _base())
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("backblast:" not in s for s in scans)


def test_schedule_is_the_python_step(spark):
    plan = _plan(jobs.schedule_rows(spark, _base()))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan or "MapInArrow" in plan


@pytest.mark.parametrize("name", ["weekly_summary", "member_features", "lapsed_members"])
def test_analytics_read_the_written_master(spark, name):
    plan = _plan(getattr(jobs, name)(spark, _base()))
    assert "muster/tables/master" in plan
    assert "backblasts.parquet" not in plan and "regexp_extract_all" not in plan


@pytest.mark.parametrize("name", [
    "last_lead",
    "site_attendance_forecast",
    "legacy_week_totals",
    "lapse_risk_scores",
])
def test_analytics_need_no_stored_texts(spark, name):
    files = getattr(jobs, name)(spark, _base()).inputFiles()
    assert files and "backblast" not in spark.read.parquet(files[0]).columns


def test_top_k_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_posters_by_region(spark, _base()))
    assert "WindowGroupLimit" in plan


def test_latest_version_aggregates_partially(spark):
    from muster.plans import reports as rp
    from muster.sources.tables import Tables
    plan = _plan(rp.current_reports(Tables(spark, _base()).backblasts))
    # A map-side partial aggregate before the exchange and a final one after it.
    aggregates = plan.count("SortAggregate") + plan.count("HashAggregate") + plan.count("ObjectHashAggregate")
    assert aggregates >= 2 and "Exchange" in plan


def test_texts_join_last(spark):
    from muster.plans import master as mt
    from muster.sources.tables import Tables
    plan = mt.master_posts(Tables(spark, _base()))._jdf.queryExecution().executedPlan()
    lines = plan.toString().splitlines()
    texts = [n for n, line in enumerate(lines) if "backblast#" in line]
    members = [n for n, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\((pax_id|pax)#", line)]
    assert texts and members
    for n in members:       # what an exchange moves is the output of the step below it
        assert "backblast#" not in lines[n + 1].split("], [")[0], lines[n + 1]


def test_stored_posts_are_built_without_moving_texts(spark):
    from muster.plans import master as mt
    from muster.sources.tables import Tables
    plan = mt.posts_without_texts(Tables(spark, _base()))._jdf.queryExecution().executedPlan().toString().splitlines()
    moves = [n for n, line in enumerate(plan) if "Exchange" in line]
    assert moves and not any("backblast#" in plan[n + 1].split("], [")[0] for n in moves)
    # No member is looked up by parsing the leader line again.
    assert not any("lambda" in part and "regexp_extract_all" in part for line in plan for part in line.split(" AS "))


def test_rolling_posts_are_not_shuffled_once_expanded(spark):
    df = jobs.member_week_rolling_posts(spark, _base())
    steps = df._jdf.queryExecution().executedPlan().toString().splitlines()
    expanded = [n for n, line in enumerate(steps) if "Generate inline(transform(counts" in line]
    assert expanded and not any("Exchange" in line or "Join" in line for line in steps[:expanded[0]])


def test_lapse_scores_do_not_repeat_the_past_examples(spark):
    plan = _plan(jobs.lapse_risk_scores(spark, _base(), dt.date(2023, 3, 26)))
    assert "2023-03-26" in plan and "2023-02-26" not in plan
