"""CSV round trip, HTML schedule extraction, stream replay and PageRank."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import D, TS, reports
from muster.plans import graph, schedule
from muster.plans import reports as rp
from muster.streaming import feeds


# Made-up calendar pages.
PAGES = [
    (1, '<table class="other"><tr><td>x</td></tr></table>'
        '<table class="big schedule-grid"><tr><th>Site</th><th>Day</th></tr>'
        '<tr><td>ao-a<td>Monday &amp; more<tr><td><b>ao-b</b> </td><td> tuesday </td></tr></table>'
        '<table class="schedule-grid"><tr><td>later</td></tr></table>'),
    (2, '<p>no schedule here</p>'),
    (3, '<table class="schedule-grid"><tr><td>ao-c</td><td>Friday'),
]


def test_schedule_rows(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, html string")
    got = {(r["page_id"], r["row_no"]): r["cells"] for r in schedule.schedule_rows(pages).collect()}
    assert got == {(1, 1): ["Site", "Day"], (1, 2): ["ao-a", "Monday & more"],
                   (1, 3): ["ao-b", "tuesday"], (3, 1): ["ao-c", "Friday"]}


def _brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for s, t, w in edges:
            new[idx[t]] += d * r[idx[s]] * w / out[idx[s]]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_brute_force(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("d", "c", 1)]
    got = graph.pagerank(spark.createDataFrame([(n,) for n in nodes], "pax_id string"),
                         spark.createDataFrame(edges, "src string, dst string, w long")).collect()
    want = _brute_pagerank(nodes, edges)
    assert abs(sum(r["score"] for r in got) - 1) < 1e-9
    for r in got:
        assert abs(r["score"] - want[r["pax_id"]]) < 1e-8


def test_influence_edges(spark):
    posts = spark.createDataFrame([("s1", "L", True), ("s1", "a", False), ("s1", "b", False),
                                   ("s2", "L", True), ("s2", "a", False), ("s2", "a", False)],
                                  "session_id string, pax_id string, q_flag boolean")
    got = {(r["src"], r["dst"]): r["w"] for r in graph.influence_edges(posts).collect()}
    assert got == {("a", "L"): 2, ("b", "L"): 1}


def test_rounds_join_one_row_for_each_follower(spark):
    edges = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "c", 2)], "src string, dst string, w long")
    ids = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "pax_id string, node long")
    got = {r["node"]: dict(r["leaders"]) for r in graph.followed(edges, ids, 0.8).collect()}
    assert got == {1: {2: pytest.approx(0.6), 3: pytest.approx(0.2)}, 2: {3: pytest.approx(0.8)}}


def test_report_stream_replay_equals_batch(spark, scratch_dir):
    base = dt.datetime(2022, 1, 1)
    versions = []
    for rid in range(1, 21):
        for v in range(3):
            versions.append((rid, "r", D(2022, 1, 1 + rid % 28), "ao-a", f"v{v}\n",
                             base + dt.timedelta(hours=rid * 5 + v)))
    versions.append((99, "r", D(2099, 1, 1), "ao-a", "bad\n", base))
    df = reports(spark, versions)
    root = os.path.join(scratch_dir, "stream")
    landing = f"{root}/landing"
    # Deliver newest versions first, repeat one chunk, and restart half-way.
    chunks = [df.where(F.col("ingested_at") >= F.lit(base + dt.timedelta(hours=60))),
              df.where(F.col("ingested_at") < F.lit(base + dt.timedelta(hours=60)))]
    chunks[0].coalesce(1).write.mode("append").parquet(landing)
    feeds.run_report_upsert(spark, landing, f"{root}/state", f"{root}/ckpt")
    chunks[1].coalesce(1).write.mode("append").parquet(landing)
    chunks[0].coalesce(1).write.mode("append").parquet(landing)
    feeds.run_report_upsert(spark, landing, f"{root}/state", f"{root}/ckpt")
    streamed = sorted(tuple(r) for r in feeds.current_reports_view(spark, f"{root}/state").collect())
    batch = sorted(tuple(r) for r in rp.current_reports(df).collect())
    assert streamed == batch and len(batch) == 20
    bad = [r["report_id"] for r in feeds.quarantined_reports(spark, f"{root}/state").collect()]
    assert bad == [99]
