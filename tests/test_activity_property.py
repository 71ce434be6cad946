"""Spark's activity flags equal a plain-Python classification on generated titles."""

import random
import re

from builders import D, reports
from muster.plans import reports as rp

# Pieces of made-up titles around the activity words and their near misses.
PIECES = ["Pre-Ruck", "preruck", "PRE-RUCK", "Ruck", "ruck", "QSource", "qsource", "Q1.2", "Q0.1",
          "q9.9", "BlackOps", "blackops", "Forge", "forged", "éforge", "forge_", "_forge", "Forgé",
          "Forge2", " ", " ", "-", ".", "ä", "1", "\r", "x"]

TITLE_RULES = {
    "ruck_flag": r"\b(?:pre-ruck|preruck)\b",
    "qsource_flag": r"\b(?:qsource)\b|q[1-9]\.[1-9]",
    "blackops_flag": r"\b(?:blackops)\b",
    "forge_flag": r"\b(?:forge)\b",
}


def test_generated_titles(spark):
    rng = random.Random(7)
    titles = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 6))) for _ in range(400)]
    df = reports(spark, [(i, "r", D(2022, 1, 3), "ao-a", t + "\nbody\n") for i, t in enumerate(titles)])
    got = {r["report_id"]: r for r in rp.session_activity_flags(df).collect()}
    for i, t in enumerate(titles):
        for flag, pattern in TITLE_RULES.items():
            assert got[i][flag] == bool(re.search(pattern, t, re.IGNORECASE)), (flag, repr(t))
