"""Approximate and learned jobs, checked against exact answers and outcomes."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from muster import jobs
from muster.plans import master as mt
from muster.sources.tables import Tables


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_poster_estimates(spark):
    posts = mt.master_posts(Tables(spark, _base()))
    exact = {(r["region"], r["week_monday"]): r["n"] for r in
             posts.groupBy("region", "week_monday").agg(F.count_distinct("pax_id").alias("n")).collect()}
    est = {(r["region"], r["week_monday"]): r["posters_estimate"]
           for r in jobs.approx_weekly_distinct_posters(spark, _base()).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_ranks(spark):
    t = Tables(spark, _base())
    res = {r["ao_id"]: r for r in jobs.approx_site_headcount_quantiles(spark, _base()).collect()}
    values = {}
    resolved = jobs._resolved(t).where(F.col("ao_id").isNotNull() & F.col("pax_count").isNotNull())
    for r in resolved.select("ao_id", "pax_count").collect():
        values.setdefault(r["ao_id"], []).append(r["pax_count"])
    assert res.keys() == values.keys()
    for ao, vals in values.items():
        vals.sort()
        n = len(vals)
        assert res[ao]["sessions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == res[ao][col]]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_lapse_risk_auc(spark):
    cutoff = dt.date(2023, 3, 26)
    posts = mt.master_posts(Tables(spark, _base()))
    risk = {r["pax_id"]: r["risk"] for r in jobs.lapse_risk_scores(spark, _base()).collect()}
    active = {r["pax_id"] for r in posts.where(F.col("date").between(cutoff - dt.timedelta(days=55), cutoff))
              .select("pax_id").distinct().collect()}
    assert set(risk) == active
    came_back = {r["pax_id"] for r in posts.where(
        (F.col("date") > F.lit(cutoff)) & (F.col("date") <= F.lit(cutoff + dt.timedelta(days=28))))
        .select("pax_id").distinct().collect()}
    ids = sorted(risk)
    assert all(0.0 <= risk[i] <= 1.0 for i in ids)
    assert _auc([risk[i] for i in ids], [i not in came_back for i in ids]) >= 0.70


def test_forecast_beats_recent_mean(spark):
    cutoff = dt.date(2023, 3, 26)
    posts = mt.master_posts(Tables(spark, _base())).where(F.col("ao").startswith("ao") & F.col("ao_id").isNotNull())
    fc = {(r["ao_id"], r["week_monday"]): r["forecast"] for r in jobs.site_attendance_forecast(spark, _base()).collect()}
    weekly = {(r["ao_id"], r["week_monday"]): r["n"] for r in
              posts.groupBy("ao_id", "week_monday").agg(F.count(F.lit(1)).alias("n")).collect()}
    recent_start = cutoff - dt.timedelta(days=55)
    sites = {a for (a, w) in weekly if recent_start - dt.timedelta(days=6) <= w <= cutoff}
    weeks = [cutoff + dt.timedelta(days=1 + 7 * h) for h in range(4)]
    assert set(fc) == {(a, w) for a in sites for w in weeks}
    base_mean = {a: sum(weekly.get((a, cutoff - dt.timedelta(days=6 + 7 * j)), 0) for j in range(8)) / 8 for a in sites}
    mae = sum(abs(fc[k] - weekly.get(k, 0)) for k in fc) / len(fc)
    mae_base = sum(abs(base_mean[a] - weekly.get((a, w), 0)) for a in sites for w in weeks) / len(fc)
    assert all(v >= 0 for v in fc.values())
    assert mae <= 1.05 * mae_base


def test_lapse_risk_after_influence_rank(spark, sf001):
    assert jobs.leader_influence_rank(spark, sf001).count()
    risks = [r["risk"] for r in jobs.lapse_risk_scores(spark, sf001).collect()]
    assert risks and all(0 <= r <= 1 for r in risks)
