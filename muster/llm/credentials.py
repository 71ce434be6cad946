"""Secrets in texts: rules for known forms, and character models for the rest.

Known forms are values assigned to names such as ``token``, cloud access keys
and long hexadecimal strings.  Other long strings are judged by two character
Markov models, one of random strings and one of ordinary identifiers: a
string is a secret if the first makes it far more likely than the second.
Both learn from labelled samples of the texts themselves.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.steps import cut_spans, saved

ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, least length of the last group.  A match that is too short is
# dropped only after it was found, so it still takes up its characters.
KINDS = (("assign", f"(?i){ASSIGNED}", 8), ("access", "(AKIA[A-Z0-9]+)", 16), ("hex", "([0-9a-f]{32,})", 32))
STRINGS = ("random", r"([A-Za-z0-9+/_=-]{20,})", 20)
# Documents (expected number) whose words teach the model of identifiers.
SAMPLE_DOCS = 2000
CODES = 128
# Log-likelihood ratio above which a string counts as random.
MARGIN = 12.0


def found_strings(docs: DataFrame) -> DataFrame:
    """One row per match of each pattern, and one with null ``kind`` for each document.

    Columns: ``row, doc_id, text_hash, kind, start, end, value``; positions
    count code points and ``end`` is exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"))
    matches = []
    for kind, pattern, _ in (*KINDS, STRINGS):
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        matches.append(F.when(F.size(found) > 0, F.struct(
            F.lit(kind).alias("kind"), found.alias("found"), F.split("text", pattern, -1).alias("between"))))
    per_kind = base.select("doc_id", "row", F.xxhash64("text").alias("text_hash"),
                           F.explode(F.concat(F.array(F.lit(None)), F.array_compact(F.array(*matches)))).alias("m"))
    each = per_kind.select("doc_id", "row", "text_hash", "m.kind",
                           F.posexplode_outer(F.arrays_zip("m.found", "m.between")).alias("at", "part"))
    each = each.where("kind is null or part.found is not null")
    earlier = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.length("part.found") + F.length("part.between")).over(earlier)
    value = F.col("part.found")
    for kind, pattern, _ in KINDS[:1]:
        value = F.when(F.col("kind") == kind, F.regexp_extract("part.found", pattern, 2)).otherwise(value)
    least = F.lit(0)
    for kind, _, length in (*KINDS, STRINGS):
        least = F.when(F.col("kind") == kind, length).otherwise(least)
    return (each.withColumn("end", end).withColumn("value", value)
            .where((F.col("kind").isNull()) | (F.length("value") >= least))
            .select("row", "doc_id", "text_hash", "kind", (F.col("end") - F.length("part.found")).alias("start"),
                    "end", "value"))


def character_pairs(value: Column) -> Column:
    """The index ``first * CODES + second`` of each pair of neighbouring ASCII characters."""
    def code(i: Column) -> Column:
        return F.least(F.ascii(F.substr(value, i, F.lit(1))), F.lit(CODES - 1))

    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * CODES + code(i + 1))


def pair_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, learned from ``samples (value, random)``.

    Both models give the next character by the one before, smoothed by one
    seen pair.  Only ``CODES`` squared counts reach the driver.
    """
    pairs = (samples.where(F.length("value") > 1).select("random", F.explode(character_pairs(F.col("value"))).alias("pair"))
             .groupBy("random", "pair").count().collect())
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs}
    before: dict[tuple[bool, int], int] = {}
    for (random, pair), n in counts.items():
        before[random, pair // CODES] = before.get((random, pair // CODES), 0) + n

    def chance(random: bool, pair: int) -> float:
        return (counts.get((random, pair), 0) + 1) / (before.get((random, pair // CODES), 0) + CODES)

    return [round(log(chance(True, p) / chance(False, p)), 4) for p in range(CODES * CODES)]


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per secret in ``docs (doc_id, text)``, and one with null ``kind`` per document.

    Columns as in ``found_strings``.  Strings judged by the models have kind
    ``random`` and never overlap a span of another kind.  Null texts count as
    empty; repeated rows are scanned each on its own; other columns are ignored.
    """
    strings = saved(found_strings(docs), "secret_strings")
    share = min(1.0, SAMPLE_DOCS / max(1, strings.where("kind is null").count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    words = (docs.where(chosen & F.col("text").isNotNull())
             .select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{4,}"), F.lit(0))).alias("value")))
    known = strings.where(F.col("kind").isin(*[k for k, _, _ in KINDS]))
    weights = pair_weights(known.select("value", F.lit(True).alias("random"))
                           .union(words.select("value", F.lit(False).alias("random"))))
    # One literal string is folded into one constant array when the query is planned.
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")
    ratio = F.aggregate(character_pairs(F.col("value")), F.lit(0.0), lambda total, p: total + F.get(table, p))
    rule = (F.col("kind") != STRINGS[0])
    order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max(F.when(rule, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(rule, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return (strings.where(F.col("kind").isNull() | rule | (ratio > MARGIN))
            .withColumn("free", free).where(F.col("kind").isNull() | rule | F.col("free")).drop("free"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    return cut_spans(docs, secret_spans(docs).where("kind is not null"), mark)
