"""Licence statements against a plain search, over small texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from muster.llm import jobs, licenses
from muster.llm.license_rules import license_rules

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
COLUMNS = "doc_id long, text string, row int, label string, keyword int, place int"
PIECES = ["MIT", "License", "mit license", "Apache", "license", "CC", "BY", "cc-by", "GNU General Public License", "general",
          "public", "v3", "4.0", "NC", "İ", "K", "mité", "...", "\n", "and", "Version 2.0", "SPDX-License-Identifier: MIT"]


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_findings(text):
    """Every rule tried on every text, and every finding compared with every other."""
    line = f" {' '.join(plain_words(text))} "
    spans = []
    for rule in license_rules():
        for found in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", line):
            start = line[:found.start()].count(" ") - 1
            spans.append((start, start + found.group().count(" ") + 1, rule.tier, rule.place, rule.label))

    def covers(a, b):
        longer = (a[1] - a[0], -a[2], -a[3]) > (b[1] - b[0], -b[2], -b[3])
        return a is not b and a[0] <= b[0] and a[1] >= b[1] and a[2] <= b[2] and longer

    return {(s, e, label, not any(covers(a, (s, e, tier, place, label)) for a in spans if a[3] != place or a[:2] != (s, e)))
            for s, e, tier, place, label in spans}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    made = ["".join(rng.choice([" ", " ", "-", ", "]) + p for p in rng.choice(PIECES, rng.integers(1, 40))) for _ in range(250)]
    return [None, "", " \n.", "MIT License" * 2, "mit license " * 3000, "x" * 200_000, " " * 300_000, *made, *made[:3],
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
            "This work is licensed under CC BY-NC 4.0.", "Copyright 2020 Some One. All rights reserved."]


def test_documents_equal_plain_search(spark, scratch_dir, texts):
    frame = spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in enumerate(texts)], COLUMNS)
    frame.write.mode("overwrite").parquet(f"{scratch_dir}/licenses/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.document_licenses(spark, f"{scratch_dir}/licenses").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, places, labels = plain_words(text), [], set()
        for phrase, label in PHRASES.items():
            parts = phrase.split()
            at = [k for k in range(len(words)) if words[k:k + len(parts)] == parts]
            places += at
            labels |= {label} if at else set()
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(places), min(places, default=None), max(places, default=None)), text
        assert r["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_findings_equal_every_rule_on_every_text(spark, texts):
    short = [t for t in texts if t and len(t) < 5000]
    frame = spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in enumerate(short)], COLUMNS)
    got = {}
    for r in licenses.license_spans(frame).where("label is not null").collect():
        got.setdefault(r["doc_id"], set()).add((r["start"], r["end"], r["label"], r["kept"]))
    for i, text in enumerate(short):
        kept = {f[:3] for f in plain_findings(text) if f[3]}
        assert {f[:3] for f in got.get(i, set()) if f[3]} == kept, text
        assert {f[:3] for f in got.get(i, set())} == {f[:3] for f in plain_findings(text)}


def test_versions_beat_names(spark):
    texts = ["under the GNU General Public License, version 3.", "the MIT License", "SPDX-License-Identifier: Apache-2.0", "mit", None]
    found = licenses.licensed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in found.collect()} == {
        0: ("gpl,gpl-3.0", 0.8), 1: ("mit", 0.5), 2: ("apache-2.0", 1.0), 3: ("", 0.0), 4: ("", 0.0)}


def test_every_rule_can_be_reached():
    rules = license_rules()
    assert len({(r.label, r.pattern) for r in rules}) == len(rules)
    for rule in rules:
        assert rule.keyword in re.findall(r"\w+", re.sub(r"\(\?[:!]", "(", rule.pattern))


def test_no_documents(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert licenses.licensed_documents(empty).count() == 0
    assert Counter(licenses.licensed_documents(empty).columns)["labels"] == 1
