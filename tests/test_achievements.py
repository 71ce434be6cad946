"""Achievement rules, ledger diff and ordinals."""

import os

import pytest
from pyspark.sql import functions as F

from muster.plans import achievements as ach
from muster.sources.tables import SCHEMAS, read_table

RULES = [("r1", "bd_blackops_sum_year", 25), ("r2", "bd_blackops_sum_year", 50),
         ("r3", "q_sum_month_max", 4), ("r4", "bd_sum_ao_max", 50)]


def _catalog(spark):
    rows = [(c, c.upper(), "doing " + c, i + 1, m, t) for i, (c, m, t) in enumerate(RULES)]
    rows.append(("iron", "Iron", "the iron thing", 9, None, None))
    return spark.createDataFrame(rows, SCHEMAS["achievement_catalog"])


@pytest.mark.parametrize("metric,threshold", [(m, t) for _, m, t in RULES])
def test_threshold_boundary(spark, metric, threshold):
    cols = [c for c in ach.FEATURE_COLUMNS] + ["bd_blackops_sum_year"]
    def feat(pax, value):
        return tuple([pax, pax] + [value if c == metric else 0 for c in cols])
    schema = "pax_id string, pax string, " + ", ".join(f"{c} long" for c in cols)
    features = spark.createDataFrame([feat("below", threshold - 1), feat("at", threshold)], schema)
    got = {(r["pax_id"], r["code"]) for r in ach.threshold_achievements(features, _catalog(spark)).collect()}
    codes_at = {c for c, m, t in RULES if m == metric and t <= threshold}
    codes_below = {c for c, m, t in RULES if m == metric and t <= threshold - 1}
    assert {c for p, c in got if p == "at"} == codes_at
    assert {c for p, c in got if p == "below"} == codes_below


def test_pending_and_ordinals(spark):
    catalog = _catalog(spark)
    earned = spark.createDataFrame([("U1", "r1"), ("U1", "r3"), ("U1", "nope"), ("U2", "r1"), ("U1", "r1")],
                                   "pax_id string, code string")
    ledger = spark.createDataFrame([("U1", 2022, "r2", None), ("U1", 2022, "r2", None),
                                    ("U2", 2021, "r1", None)], SCHEMAS["award_ledger"])
    pending = ach.pending_awards(earned.distinct(), catalog, ledger, 2022)
    got = {(r["pax_id"], r["code"]): r["ordinal"] for r in ach.award_ordinals(pending, ledger, 2022).collect()}
    assert got == {("U1", "r1"): 2, ("U1", "r3"): 3, ("U2", "r1"): 1}
    summary = ach.award_run_summary(ach.award_ordinals(pending, ledger, 2022), earned.distinct(), catalog).first()
    assert (summary["awards"], summary["members"], summary["unknown_codes"]) == (3, 2, 1)
    msgs = ach.award_messages(ach.award_ordinals(pending, ledger, 2022), catalog).collect()
    for m in msgs:
        assert f"<@{m['pax_id']}>" in m["text"] and m["reaction"] == "fire"


def test_manual_tag_pivot(spark):
    manual = spark.createDataFrame([("U1", "iron"), ("U1", "IRON"), ("U2", "other")], "pax_id string, code string")
    rows = ach.manual_tag_pivot(manual, ["iron", "mudrun"]).collect()
    assert [(r["pax_id"], r["iron"], r["mudrun"]) for r in rows] == [("U1", True, None)]


def test_daily_award_run_twice(spark, scratch_dir):
    from muster import pipelines
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = os.path.join(scratch_dir, "awards")
    first = pipelines.run_daily_awards(spark, base, f"{root}/ledger", f"{root}/runs", run_key="d1")
    first_rows = {(r["pax_id"], r["code"], r["ordinal"]) for r in first.collect()}
    from muster import jobs
    expected = {(r["pax_id"], r["code"], r["ordinal"]) for r in jobs.award_ordinals(spark, base).collect()}
    assert first_rows == expected and first_rows
    ledger = spark.read.parquet(f"{root}/ledger")
    source = read_table(spark, base, "award_ledger")
    assert ledger.count() == source.count() + len(first_rows)
    second = pipelines.run_daily_awards(spark, base, f"{root}/ledger", f"{root}/runs", run_key="d2")
    assert second.count() == 0
    assert spark.read.parquet(f"{root}/ledger").count() == source.count() + len(first_rows)
    outbox = spark.read.parquet(f"{root}/runs/run=d1/outbox")
    assert outbox.count() == len(first_rows)
    assert outbox.where(F.col("kind") == "award").count() == len(first_rows)
