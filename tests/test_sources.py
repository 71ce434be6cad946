"""Readers for regional datasets, JSON directory payloads and wide ledgers; the checked join."""

import json
import os
from urllib.parse import quote

import pytest
from pyspark.sql import types as T

from muster.operators.core import validated_join
from muster.pipelines import load_chat_directory
from muster.sources.readers import ledger_from_wide, read_directory, read_regions
from muster.sources.tables import Tables


def test_read_regions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "regional")
    names = ["North Hub", "a/b%20+c", "Öst=1", "north hub"]
    for n, name in enumerate(names):
        rows = spark.createDataFrame([(n, f"site {i}", "wrong") for i in range(n + 1)], "report_id long, ao string, region string")
        rows = rows.drop("ao") if n == 1 else rows.select("ao", "region", "report_id")
        rows.write.parquet(f"{root}/sessions_{quote(name, safe='')}")
    rows.write.parquet(f"{root}/other_sessions_x")
    df = read_regions(spark, root, "sessions_", rows.schema)
    got = [(r["region"], r["report_id"], r["ao"] is None) for r in df.collect()]
    assert sorted(got) == sorted((name, n, n == 1) for n, name in enumerate(names) for _ in range(n + 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Union" not in plan


def test_read_directory(spark, scratch_dir):
    path = os.path.join(scratch_dir, "members_json")
    os.makedirs(path, exist_ok=True)
    # Made-up directory payload in the shape the chat API returns.
    doc = {"members": [{"id": "U1", "real_name": "Ace Real", "profile": {"display_name": ""}},
                       {"id": "U2", "real_name": "Bo", "profile": {"display_name": "Bo\nB"}}]}
    with open(os.path.join(path, "page1.json"), "w") as f:
        json.dump(doc, f, indent=2)
    entry = T.StructType([T.StructField("id", T.StringType()), T.StructField("real_name", T.StringType()),
                          T.StructField("profile", T.StructType([T.StructField("display_name", T.StringType())]))])
    rows = {r["id"]: r for r in read_directory(spark, path, "members", entry).collect()}
    assert rows["U1"]["profile"]["display_name"] == "" and rows["U2"]["profile"]["display_name"] == "Bo\nB"


def test_chat_directory_load(spark, scratch_dir):
    def document(kind, page, text):
        os.makedirs(f"{scratch_dir}/responses/{kind}", exist_ok=True)
        with open(f"{scratch_dir}/responses/{kind}/{page}.json", "w", encoding="utf-8") as f:
            f.write(text)

    def member(number, fetched, display, **more):
        profile = {"display_name": display, "real_name": "x"}
        return {"id": f"U{number}", "region": "r", "real_name": "Real", "fetched_at": fetched, "profile": profile, **more}

    # Made-up responses, with lists spread over documents and fields left out.
    odd = ' \\ "q"\r\né😀 '
    document("members", 1, json.dumps({"members": [member(1, "2022-01-01T00:00:00.000001Z", "old", deleted=True),
                                                   member(2, "2022-01-01T00:00:00Z", "")]}, indent=1))
    document("members", 2, json.dumps({"members": [member(1, "2022-01-01T00:00:00.000002Z", odd)]}, ensure_ascii=False))
    document("members", 3, '{"members": []}')
    document("members", 4, json.dumps({"members": [member(3, "2022-01-01T00:00:00Z", None, deleted=True)]}))
    document("channels", 1, json.dumps({"channels": [{"id": "C1", "name": "ao-x", "region": "r", "is_archived": True}, {"id": "C2"}]}))
    out = f"{scratch_dir}/responses/tables"
    rows = load_chat_directory(spark, f"{scratch_dir}/responses/members", f"{scratch_dir}/responses/channels", out).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("member", "U1", odd, "r", True), ("member", "U2", "Real", "r", True), ("member", "U3", None, "r", False),
        ("channel", "C1", "ao-x", "r", False), ("channel", "C2", None, None, True)], key=str)
    assert Tables(spark, out).member_directory.count() == 4


def test_ledger_from_wide(spark):
    wide = spark.createDataFrame([("U1", True, None), ("U2", False, True)],
                                 "pax_id string, iron_awarded boolean, posts_25_awarded boolean")
    got = {(r["pax_id"], r["code"]) for r in ledger_from_wide(wide, 2022).collect()}
    assert got == {("U1", "iron"), ("U2", "posts_25")}


def test_validated_join(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (2, "y")], "k int, w string")
    assert validated_join(left, right, ["k"]).count() == 3
    with pytest.raises(Exception, match="right join keys .* repeat.*1"):
        validated_join(right, left, ["k"]).count()
    with pytest.raises(Exception, match="left join keys"):
        validated_join(left, right, ["k"], validate="1:1").count()
    with pytest.raises(ValueError):
        validated_join(left, right, ["k"], validate="m:m")
