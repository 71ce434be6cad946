"""Yearly metrics, regional series and options of the parsers, each worked out by hand on a few rows."""

import pytest
from builders import D, posts, reports
from pyspark.sql import functions as F

from muster.plans import achievements
from muster.plans import reports as rp

FLAGS = ("bd", "q", "forge", "qsource", "blackops")


def flagged(spark, rows):
    """Posts of one member from ``(date, site, flags)``."""
    data = [("m", "Moss", day, ao, *[f in flags.split() for f in FLAGS]) for day, ao, flags in rows]
    frame = spark.createDataFrame(data, "pax_id string, pax string, date date, ao_id string, "
                                  + ", ".join(f"{f}_flag boolean" for f in FLAGS))
    return frame.withColumns({"week_monday": F.date_trunc("week", "date").cast("date"), "year_num": F.year("date")})


def test_member_metrics(spark):
    got = achievements.member_features(flagged(spark, [
        (D(2022, 1, 31), "A", "bd q"), (D(2022, 2, 1), "B", "bd q"), (D(2022, 2, 2), "B", "bd"),    # one week, two months
        (D(2022, 2, 3), None, "bd q"), (D(2022, 2, 4), "C", "blackops"),                            # a site no channel lists
        (D(2022, 2, 8), "B", "bd forge"), (D(2022, 2, 9), "S", "qsource"), (D(2022, 2, 10), "S", "qsource q"),
        (D(2021, 12, 31), "A", "bd q")]), 2022).first().asDict()
    assert got == {
        "pax_id": "m", "pax": "Moss", "bd_sum_week_max": 3, "q_sum_week_max": 2, "bd_ao_count_week_max": 2,
        "q_ao_count_week_max": 2, "bd_sum_month_max": 3, "q_sum_month_max": 1, "bd_ao_count_month_max": 1,
        "q_ao_count_month_max": 1, "bd_ao_count_week_extra_year": 1, "qsource_week_count": 1,
        "bd_blackops_week_max": 5, "qsource_sum_month_max": 2, "blackops_sum_month_max": 1, "q_ao_month_max": 2,
        "bd_sum_year": 4, "q_sum_year": 2, "forge_sum_year": 1, "bd_ao_count_year": 2, "q_ao_count_year": 2,
        "forge_count": 1, "qsource_sum_year": 2, "blackops_sum_year": 1, "bd_sum_ao_max": 3,
        "bd_blackops_sum_year": 5}


def test_patterns_can_save_a_lost_mention(spark):
    # A header without a colon takes up the first mention; the report is made up for the test.
    frame = reports(spark, [(1, "r", D(2022, 1, 3), "ao-a", "Title\nPAX<@U1> <@U2>\nQ: <@U3>\n")])
    assert {r["pax_id"] for r in rp.report_rosters(frame).collect()} == {"U2", "U3"}
    saved = rp.report_rosters(frame, member_pattern=r"(?i)pax(?=<@)([^\n]*)\n")
    assert {r["pax_id"] for r in saved.collect()} == {"U1", "U2", "U3"}
