"""Licence statements in texts, found by ordered signature rules.

A text is read as lower-case words.  The keywords it holds choose the rules
that are tried on it, so most texts meet none of them.  Where findings overlap,
a finding goes if all its words lie within one of an earlier tier, or within a
longer one of the same tier: the version named in a header beats the bare name.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.license_rules import NAMES, PLAIN_NAMES, license_rules

# Everything in ASCII but letters and digits; other characters belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How far a finding of each tier shows that the text is under the licence.
CERTAINTY = (1.0, 0.9, 0.8, 0.5)


def plain_words(text: Column) -> Column:
    """The words of ``text`` with single spaces between them; only A-Z is lower-cased."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.trim(F.regexp_replace(lower, BETWEEN_WORDS, " "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_spans(docs: DataFrame) -> DataFrame:
    """One row per licence statement in ``docs (doc_id, text)``, and one with null ``label`` per document.

    Columns: ``row, doc_id, n_words, label, tier, place, start, end, kept``;
    ``row`` tells documents apart, positions count words from 0 and ``end`` is
    exclusive.  ``kept`` is false for findings that another one covers.  Null
    texts count as empty; repeated rows are scanned each on its own; other
    columns are ignored.
    """
    table = license_rules()
    fields = "array<struct<place int, tier int, label string, keyword string, pattern string>>"
    rules = docs.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps([rule._asdict() for rule in table])), fields)))
    keywords = F.array(*[F.lit(k) for k in sorted({rule.keyword for rule in table})])
    plain = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        plain_words(F.coalesce("text", F.lit(""))).alias("plain"))
    words = F.split("plain", " ")
    read = plain.select("doc_id", "row", "plain", words.alias("words")).select(
        "doc_id", "row", F.when(F.col("plain") == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.concat(F.lit(" "), "plain", F.lit(" ")).alias("plain"), F.array_intersect("words", keywords).alias("held"))
    # The rules are a fixed table, so they go to every executor.
    tried = (read.select("doc_id", "row", "n_words", F.explode(F.concat(F.array(F.lit(None)), "held")).alias("keyword"),
                         F.when(F.col("keyword").isNotNull(), F.col("plain")).alias("plain"))
             .join(F.broadcast(rules), "keyword", "left"))
    whole = F.concat(F.lit("(?<= )(?:"), "pattern", F.lit(")(?= )"))
    parts = F.arrays_zip(F.regexp_extract_all("plain", whole, F.lit(0)).alias("found"),
                         F.split("plain", whole, -1).alias("between"))
    found = (tried.select("doc_id", "row", "n_words", "label", "tier", "place", F.posexplode_outer(parts).alias("at", "part"))
             .where("label is null or part.found is not null")
             .select("doc_id", "row", "n_words", "label", "tier", "place", "at",
                     spaces(F.col("part.between")).alias("before"), spaces(F.col("part.found")).alias("inside"))
             .repartition("row"))
    so_far = Window.partitionBy("row", "place").orderBy("at")
    end = F.sum(F.col("before") + F.col("inside")).over(so_far)
    spans = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("inside") - 1)
    earlier = (Window.partitionBy("row").orderBy("start", F.desc("end"), "tier", "place")
               .rowsBetween(Window.unboundedPreceding, -1))
    covers = [F.when(F.col("tier") >= tier, F.max(F.when(F.col("tier") == tier, F.col("end"))).over(earlier))
              for tier in range(len(CERTAINTY))]
    kept = F.col("label").isNotNull() & (F.coalesce(F.greatest(*covers), F.lit(-1)) < F.col("end"))
    return spans.withColumn("kept", kept).select("row", "doc_id", "n_words", "label", "tier", "place", "start", "end", "kept")


def licensed_documents(docs: DataFrame) -> DataFrame:
    """What ``license_spans`` says of each document, in one row.

    ``n_base, first_word, last_word, base_labels`` tell where the first
    ``PLAIN_NAMES`` names stand, covered or not.  ``labels`` has these and all
    findings that no other covers, sorted and joined by commas.  ``score`` is the
    certainty of the best finding, or 0.
    """
    spans = license_spans(docs)
    names = len(NAMES.strip().splitlines())
    first = len(license_rules()) - names
    base = F.coalesce(F.col("place").between(first, first + PLAIN_NAMES - 1), F.lit(False))
    certainty = F.get(F.array(*map(F.lit, CERTAINTY)), F.col("tier"))

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
                 F.max(F.when(base, F.col("start"))).alias("last_word"), joined(base).alias("base_labels"),
                 joined(base | F.col("kept")).alias("labels"),
                 F.coalesce(F.max(certainty), F.lit(0.0)).alias("score")).drop("row"))
