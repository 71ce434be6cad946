"""Follow-up lists and roster repairs on a few made-up rows."""

from builders import D, TS, posts, reports
from muster.plans import followups

CHANNELS = [("C1", "ao-oak", "r1"), ("C2", "ao-elm", "r1"), ("C3", "ao-oak", "r2")]


def channels(spark):
    return spark.createDataFrame(CHANNELS, "id string, name string, region string")


def leaders(spark, rows):
    return spark.createDataFrame(rows, "region string, ao string, user_id string, site_q string")


def missing(spark, rows):
    return spark.createDataFrame(rows, "ao_id string, date date, ao string, pax_count long")


def test_reminders_go_to_session_leaders_then_site_leaders(spark):
    days = [D(2023, 6, 1), D(2023, 6, 2), D(2023, 6, 26)]
    open_days = missing(spark, [("C1", days[0], "ao-oak", 3), ("C1", days[1], "ao-oak", 2),
                                ("C1", days[2], "ao-oak", 2), ("C9", days[0], None, 1)])
    log = spark.createDataFrame([("C1", days[0], "U1"), ("C1", days[0], "U1"), ("C1", days[0], "U2"),
                                 ("C1", days[1], None), ("C9", days[0], None)], "ao_id string, date date, q_user_id string")
    lines = followups.report_reminders(open_days, log, channels(spark), leaders(spark, [("r1", "ao-oak", "L1", "Lee")]))
    got = sorted((r["ao_id"], r["date"], r["recipient"] or "", r["days_open"]) for r in lines.collect())
    assert got == [("C1", days[0], "U1", 24), ("C1", days[0], "U2", 24), ("C1", days[1], "L1", 23), ("C9", days[0], "", 24)]
    assert followups.reminder_messages(lines).where("text is not null").count() == 3


def test_newcomers_of_the_last_days(spark):
    def report(number, day, newcomers, ao="ao-oak"):
        return (number, "r1", day, ao, "text", TS(2023, 6, 25), 5, newcomers)

    rows = reports(spark, [report(1, D(2023, 5, 28), 1), report(2, D(2023, 5, 29), 2), report(3, D(2023, 6, 25), 0),
                           report(4, D(2023, 6, 25), 1, None), report(5, D(2023, 6, 26), 1)])
    lines = followups.newcomer_lines(rows, leaders(spark, [("r1", "ao-oak", "L1", "Lee")]))
    assert [(r["recipient"], r["report_id"]) for r in lines.collect()] == [("L1", 2)]
    assert followups.newcomer_messages(lines).first()["text"] == "Newcomers at ao-oak on 2023-05-29: 2"


def test_site_named_in_the_text(spark):
    day = D(2022, 5, 2)
    rows = reports(spark, [(1, "r1", day, "ao-oka", "Run\nAO: ao-oak\r\nfun"), (2, "r1", day, "ao-elm", "Run\nAO: ao-oak\n"),
                           (3, "r1", day, None, "Run\nWhere:  \n"), (4, "r2", day, "ao-oak", None),
                           (5, "r1", D(2022, 5, 3), "x", "location:ao-oak\n")])
    got = {r["report_id"]: (r["actual_ao"], r["ao_id"], r["double_counted"]) for r in followups.report_sites(
        rows, channels(spark), missing(spark, [("C1", day, "ao-oak", 3)])).collect()}
    assert got == {1: ("ao-oak", "C1", True), 2: ("ao-oak", "C1", False), 3: (None, None, False),
                   4: (None, "C3", False), 5: ("ao-oak", "C1", False)}


def test_mentions_after_their_header_are_repaired(spark):
    day = D(2022, 5, 2)
    rows = reports(spark, [(1, "r1", day, "ao-oak", "Run\nPAX <@U1> <@U2>\nQ:<@U2>\n"),
                           (2, "r1", day, "ao-oak", "Run\nPAX: <@U1>\nQ: <@U2>\n"), (3, "r1", day, "ao-oak", None)])
    got = {(r["report_id"], r["pax_id"], r["change"], r["q_flag"]) for r in followups.roster_repairs(rows).collect()}
    assert got == {(1, "U1", "post", False), (1, "U2", "lead", True)}


def test_namesakes_have_alerts_of_their_own(spark):
    old, new = D(2022, 1, 3), D(2022, 1, 24)
    weeks = [("filler", d, False, None, "ao-oak") for d in (old, D(2022, 1, 10), D(2022, 1, 17), new)]
    rows = posts(spark, [*weeks, ("a", D(2022, 1, 10), False, None, "ao-oak"), ("b", new, False, None, "ao-oak"),
                         ("c", D(2022, 1, 10), False, None, "ao-oak")])
    # "a" and "b" share a name, so by name nobody lapsed; "c" did either way.
    rows = rows.replace({"a": "Sam", "b": "Sam"}, subset=["pax"])
    lines = followups.alerts_by_member_id(rows, leaders(spark, [("r1", "ao-oak", "L1", "Lee")]), D(2022, 1, 30))
    got = {(r["pax_id"], r["pax"], r["kind"], r["by_name"]) for r in lines.collect()}
    assert got == {("a", "Sam", "lapsed", False), ("c", "c", "lapsed", True)}
