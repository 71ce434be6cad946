"""Days on which awards were earned, against the yearly metrics replayed day by day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from muster import jobs
from muster.functions import calendar
from muster.plans import achievements as ach
from muster.plans import award_history as history
from muster.sources.tables import SCHEMAS, Tables

POSTS = ("pax_id string, date date, ao_id string, q_flag boolean, bd_flag boolean, forge_flag boolean, qsource_flag boolean, "
         "blackops_flag boolean, report_id long, achievement string")


def master(spark, rows):
    return (spark.createDataFrame(rows, POSTS).withColumn("pax", F.col("pax_id"))
            .withColumns({"week_monday": calendar.week_monday(F.col("date")), "year_num": F.year("date")}))


def made_up_posts(seed):
    draw = random.Random(seed)
    days = [dt.date(2021, 12, 20) + dt.timedelta(days=n) for n in range(0, 60)]
    rows = []
    for pax in ("U1", "U2"):
        for _ in range(70):
            bd, special = draw.random() < 0.7, draw.random()
            rows.append((pax, draw.choice(days), draw.choice(["C1", "C2", "C3", None]), draw.random() < 0.4, bd,
                         draw.random() < 0.3, special < 0.3, special > 0.7, draw.choice([1, None]),
                         draw.choice([None, None, "iron", "unlisted"])))
    return rows


def test_history_equals_daily_replay(spark):
    rows = made_up_posts(3)
    metrics = [*ach.FEATURE_COLUMNS, "bd_blackops_sum_year"]
    rules = [(f"{m}-{t}", m, "v", i, m, t) for i, m in enumerate(metrics) for t in (1, 2, 3, 5, 8)]
    catalog = spark.createDataFrame([*rules, ("iron", "Iron", "v", 200, None, None), ("odd", "Odd", "v", 201, "no_such", 1)],
                                    SCHEMAS["achievement_catalog"])
    ledger = spark.createDataFrame([("U1", 2022, "iron", None), ("U1", 2022, "iron", None)], SCHEMAS["award_ledger"])
    got = {(r["pax_id"], r["year"], r["code"]): (r["earned_on"], r["granted"])
           for r in history.award_history(master(spark, rows), catalog, ledger).collect()}
    # One member per day that stands for the real member's posts up to that day.
    replay = [(f"{r[0]} {day}", *r[1:]) for day in sorted({r[1] for r in rows}) for r in rows
              if r[1] <= day and r[1].year == day.year]
    expected = {}
    for year in (2021, 2022):
        features = ach.member_features(master(spark, replay), year).collect()
        for f in sorted(features, key=lambda f: f["pax_id"]):
            pax, day = f["pax_id"].split()
            for code, _, _, _, metric, threshold in rules:
                if f[metric] >= threshold and day.startswith(str(year)):
                    expected.setdefault((pax, year, code), dt.date.fromisoformat(day))
    for r in sorted((r for r in rows if r[8] and r[9] == "iron"), key=lambda r: r[1]):
        expected.setdefault((r[0], r[1].year, "iron"), r[1])
    assert {key: day for key, (day, _) in got.items()} == expected
    assert {key for key, (_, granted) in got.items() if granted} == {("U1", 2022, "iron")} & set(expected)


def test_every_year_has_the_awards_of_its_yearly_run(spark, sf001):
    t = Tables(spark, sf001)
    found = jobs.award_history(spark, sf001)
    found.cache()
    assert found.where(F.year("earned_on") != F.col("year")).count() == 0
    for year in (2020, 2022):
        earned = ach.earned_awards(jobs.threshold_achievements(spark, sf001, year), jobs.manual_achievements(spark, sf001, year))
        listed = earned.join(t.achievement_catalog, "code", "left_semi").select("pax_id", "code")
        mine = found.where(F.col("year") == year).select("pax_id", "code")
        assert listed.count() and mine.exceptAll(listed).count() == 0 and listed.exceptAll(mine).count() == 0
    found.unpersist()


def test_award_tasks_grow_with_the_posts(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_POSTS", 10)
    catalog = spark.createDataFrame([("few", "Few", "v", 1, "bd_sum_year", 2)], SCHEMAS["achievement_catalog"])
    days = history.threshold_days(master(spark, made_up_posts(5)), catalog)
    assert "RepartitionByExpression [pax_id" in (plan := days._jdf.queryExecution().logical().toString())
    assert "], 15" in next(line for line in plan.splitlines() if "RepartitionByExpression" in line)
