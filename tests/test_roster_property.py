"""Spark's roster parse equals a plain-Python parse on generated report texts."""

import random
import re

from builders import D, reports
from muster.plans import reports as rp

# Pieces of made-up report text: header forms, mentions, line ends and filler.
PIECES = ["PAX:", "PAX: ", "pax ", "Pax:", "pax :", "_PAX:_ ", "PAX<@", "PAX:<@", "Q:", "Q: ", "q ",
          "CoQ: ", "Q<@", "Q:<@", "<@U1>", "<@U2>", "<@U3|bo>", "<@>", "<@U1", ">", "\n", "\r\n",
          " ", " ", " ", "Title ", "words ", "Iraq: ", ","]


def _first(pattern, text):
    m = re.search(pattern, text)
    return m.group(1) if m else None


def brute_force(text):
    """Attendees and leader flags, straight from Python's regular expressions."""
    if text is None:
        return {}
    member = _first(r"(?i)(?:pax(?::\s|\s<|<@|:<|\s:)|_pax:)([^\n]*)\n", text)
    leader = _first(r"(?i)(?:q(?::\s|\s<|<@|:<|\s:)|_q:)([^\n]*)\n", text)
    mention = r"<@([^>\n]*)>"
    everyone = re.findall(mention, (member or "") + (leader or ""))
    leaders = set(re.findall(mention, leader or ""))
    return {pid: pid in leaders for pid in everyone}


def test_generated_texts(spark):
    rng = random.Random(20240101)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    df = reports(spark, [(i, "r", D(2022, 1, 3), "ao-a", t) for i, t in enumerate(texts)])
    got = {}
    for r in rp.report_rosters(df).collect():
        got.setdefault(r["report_id"], {})[r["pax_id"]] = r["q_flag"]
    for i, t in enumerate(texts):
        assert got.get(i, {}) == brute_force(t), repr(t)
