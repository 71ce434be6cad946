"""Roster, field and activity parsing on hand-written report texts."""

import pytest
from pyspark.sql import functions as F

from builders import D, reports
from muster.functions import activity, calendar, text
from muster.plans import reports as rp

# Made-up report texts covering the header forms the parser must handle.
ROSTER_CASES = [
    ("T\nQ: <@U1>\nPAX: <@U2> <@U3> <@U2>\n", {"U1": True, "U2": False, "U3": False}),
    ("T\nQ: <@U1>\nPAX: <@U2>", {"U1": True}),
    ("T\nQ:<@U1>\nPAX <@U2> <@U3>\n", {"U3": False}),
    ("T\nCoQ: <@U2>\nQ: <@U1>\nPAX: <@U3>\n", {"U2": True, "U3": False}),
    ("T\nPAX:\n<@U2>\n", {"U2": False}),
    ("T\r\nQ: <@U1>\r\nPAX: <@U2>\r\n", {"U1": True, "U2": False}),
    ("T\nPAX: <@U2|bo>\n", {"U2|bo": False}),
    ("T\n_PAX:_ <@U2>\nQ : <@U2>\n", {"U2": True}),
    (None, {}),
]


@pytest.mark.parametrize("body,expected", ROSTER_CASES)
def test_rosters(spark, body, expected):
    df = reports(spark, [(1, "r", D(2022, 1, 3), "ao-a", body)])
    got = {r["pax_id"]: r["q_flag"] for r in rp.report_rosters(df).collect()}
    assert got == expected


def test_labelled_fields(spark):
    body = "Title line\nAchievement:  iron \r\npatch_points: 5\n"
    df = reports(spark, [(1, "r", D(2022, 1, 3), "ao-a", body),
                         (2, "r", D(2022, 1, 3), "ao-a", "No newline at all"),
                         (3, "r", D(2022, 1, 3), "ao-a", "T\nachievement:   \n")])
    got = {r["report_id"]: r for r in rp.labelled_fields(df).collect()}
    assert got[1]["title"] == "Title line"
    assert got[1]["achievement"] == "iron"
    assert got[1]["points"] == "5"
    assert got[2]["title"] == "No newline at all" and got[2]["achievement"] is None
    assert got[3]["achievement"] is None


@pytest.mark.parametrize("title,ao,flag", [
    ("Pre-Ruck at dawn", "ao-a", "ruck_flag"),
    ("Ruck", "rucking", "ruck_flag"),
    ("QSource night", "ao-a", "qsource_flag"),
    ("Chapter Q1.2", "ao-a", "qsource_flag"),
    ("BlackOps", "ao-a", "blackops_flag"),
    ("Forge", "ao-a", "forge_flag"),
    ("anything", "ao-forge", "forge_flag"),
])
def test_activity_flags_set(spark, title, ao, flag):
    df = reports(spark, [(1, "r", D(2022, 1, 3), ao, title + "\nbody\n")])
    row = rp.session_activity_flags(df).first()
    assert row[flag] is True


@pytest.mark.parametrize("title", ["Ruck", "forged", "Q0.1", "qsourcery"])
def test_near_misses_set_no_flag(spark, title):
    df = reports(spark, [(1, "r", D(2022, 1, 3), "ao-a", title + "\nbody\n")])
    row = rp.session_activity_flags(df).first()
    assert not any(row[f] for f in ("ruck_flag", "qsource_flag", "blackops_flag", "forge_flag"))
    assert row["bd_flag"] is True


def test_standard_flag_excluded_and_null_sites(spark):
    df = reports(spark, [(1, "r", D(2022, 1, 3), "2nd-f", "T\n"), (2, "r", D(2022, 1, 3), None, "T\n"),
                         (3, "r", D(2022, 1, 3), "ao-forge", "T\n")])
    got = {r["report_id"]: r["bd_flag"] for r in rp.session_activity_flags(df).collect()}
    assert got == {1: False, 2: True, 3: True}


@pytest.mark.parametrize("day,iso_year,monday", [
    (D(2022, 1, 1), 2021, D(2021, 12, 27)),
    (D(2021, 1, 1), 2020, D(2020, 12, 28)),
    (D(2024, 12, 30), 2025, D(2024, 12, 30)),
])
def test_iso_calendar(spark, day, iso_year, monday):
    row = spark.createDataFrame([(day,)], "d date").select(
        calendar.iso_year(F.col("d")).alias("y"), calendar.week_monday(F.col("d")).alias("m"),
        calendar.iso_dow(F.col("d")).alias("w")).first()
    assert row["y"] == iso_year and row["m"] == monday
    assert row["w"] == day.isoweekday()


@pytest.mark.parametrize("raw,clean", [("Ace (North)", "Ace"), ("Ace ", "Ace"), ("(guest)", None),
                                       ("Ace  Bo (x) (y)", "Ace  Bo"), (None, None), ("Ace \n(x)", "Ace \n"),
                                       ("Ace\t  ", "Ace\t"), ("  ", None)])
def test_clean_name(spark, raw, clean):
    row = spark.createDataFrame([(raw,)], "n string").select(text.clean_name(F.col("n")).alias("c")).first()
    assert row["c"] == clean


def test_site_kind(spark):
    names = ["ao-forge", "ao-x", "rucking", "qsource", "blackops", "1st-f", "general", "AO-x"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r["k"] for r in df.select(activity.site_kind(F.col("name")).alias("k")).collect()]
    assert got == ["forge", "regular", "ruck", "study", "blackops", "excluded", "other", "other"]


def test_current_version_and_quarantine(spark):
    from builders import TS
    df = reports(spark, [
        (1, "r", D(2022, 1, 3), "ao-a", "old", TS(2022, 1, 3)),
        (1, "r", D(2022, 1, 3), "ao-a", "new", TS(2022, 1, 4)),
        (1, "r", D(2022, 1, 3), "ao-a", "new", TS(2022, 1, 4)),
        (2, "r", D(2099, 12, 31), "ao-a", "x", TS(2022, 1, 4)),
        (3, "r", D(2022, 1, 3), None, "x", TS(2022, 1, 4)),
        (4, "r", D(2022, 1, 3), "ao-a", None, TS(2022, 1, 4)),
    ])
    cur = {r["report_id"]: r["backblast"] for r in rp.current_reports(df).collect()}
    assert cur == {1: "new", 3: "x", 4: None}
    q = {r["report_id"]: r["reason"] for r in rp.report_quarantine(df).collect()}
    assert q == {2: "bad_date", 3: "no_site", 4: "no_text"}


def test_earlier_rule_set(spark):
    # 2022-01-05 is a Wednesday, 2022-01-06 a Thursday.
    df = reports(spark, [(1, "r", D(2022, 1, 5), "ao-a", "Forge\n"), (2, "r", D(2022, 1, 6), "ao-a", "Forge\n"),
                         (3, "r", D(2022, 1, 6), "ao-a", "Ruck\n"), (4, "r", D(2022, 1, 6), "ao-a", "Q1.2\n")])
    got = {r["report_id"]: r for r in rp.session_activity_flags(df, activity.EARLIER_ACTIVITY_RULES).collect()}
    assert got[1]["forge_flag"] and not got[2]["forge_flag"]
    assert got[3]["ruck_flag"] and not got[4]["qsource_flag"]
    now = {r["report_id"]: r for r in rp.session_activity_flags(df).collect()}
    assert now[2]["forge_flag"] and not now[3]["ruck_flag"] and now[4]["qsource_flag"]
