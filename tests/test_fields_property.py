"""Labelled fields strip exactly the white space Python's str.strip() strips."""

import random
import re

from builders import D, reports
from muster.plans import reports as rp

SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c != "\n"]
WORDS = ["iron", "mud run", "Ünïcode", "a​b", "", "x"]


def test_generated_fields(spark):
    rng = random.Random(3)
    values = []
    for _ in range(300):
        v = "".join(rng.choice(SPACES) for _ in range(rng.randint(0, 3)))
        v += rng.choice(WORDS)
        v += "".join(rng.choice(SPACES) for _ in range(rng.randint(0, 3)))
        values.append(v)
    texts = [f"Title\nAchievement:{v}\nPoints: {v}\n" for v in values]
    df = reports(spark, [(i, "r", D(2022, 1, 3), "ao-a", t) for i, t in enumerate(texts)])
    got = {r["report_id"]: r for r in rp.labelled_fields(df).collect()}
    for i, t in enumerate(texts):
        raw = re.search(r"(?i)achievement:([^\n]*)\n", t).group(1)
        assert got[i]["achievement"] == (raw.strip() or None), repr(raw)


def test_generated_names(spark):
    from pyspark.sql import functions as F
    from muster.functions import text
    rng = random.Random(5)
    pieces = ["Ace", " ", "  ", "(", ")", "North", "\t", " ", "é", "Bo Real"]
    names = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: r["c"] for r in df.select("i", text.clean_name(F.col("n")).alias("c")).collect()}
    for i, n in enumerate(names):
        head = n.split("(")[0].rstrip(" ")
        assert got[i] == (head or None), repr(n)
