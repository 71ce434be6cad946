"""Near-duplicate documents by SimHash fingerprints and covering masks.

Each document gets a 64-bit fingerprint of its word shingles.  Two documents
are near duplicates when their fingerprints differ in at most ``distance``
bits.  Candidate pairs come from a family of bit masks built so that, for any
set of ``distance`` bits, at least one mask avoids all of them: every pair
within the distance agrees under some mask, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.steps import components, saved

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints of one bucket that are compared in one task; larger buckets are
# cut into blocks of this size and every pair of blocks is compared.
BLOCK = 1024


def covering_masks(distance: int) -> list[int]:
    """Masks such that any ``distance`` bits miss at least one of them entirely.

    Bit ``i`` carries a non-zero vector over GF(2) with ``distance + 1``
    entries, and each non-zero vector ``v`` selects the bits whose vector has
    an odd product with it.  ``distance`` vectors never span the whole space,
    so some ``v`` is orthogonal to all of them.
    """
    vectors = (1 << (distance + 1)) - 1
    return [sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def linked(ids: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the smallest id it reaches by links among these fingerprints."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    label = ids
    while True:
        low = np.where(near, label, np.iinfo(np.int64).max).min(1)
        if (low == label).all():
            return label
        label = low


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                       block: int = BLOCK) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable through links.  A-Z
    is lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle has one shingle, the whole sequence; null,
    empty and blank texts have fingerprint zero and link like any other.  A null
    ``doc_id`` never names a component.
    Equal fingerprints are compared once, whatever their number of documents.
    Other columns of ``docs`` are ignored; repeated rows give repeated rows.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [(i, low) for ids, prints in zip(frame["ids"], frame["prints"])
                   for i, low in zip(ids, linked(np.asarray(ids), np.asarray(prints), distance)) if i != low]
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    prints = saved(docs.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(distance)])
    probes = (distinct.where("first is not null").select("first", "print", F.posexplode(masks).alias("table", "mask"))
              .select("first", "print", F.xxhash64("table", F.col("mask").bitwiseAND(F.col("print"))).alias("bucket")))
    shared = probes.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pairs = (probes.join(shared, "bucket").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .groupBy("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("first").alias("ids"), F.collect_list("print").alias("prints"))
             .where(F.size("ids") > 1))
    groups = components(pairs.select("ids", "prints").mapInPandas(compare, "a long, b long"), "simhash_links")
    named = (distinct.join(groups, distinct["first"] == groups["node"], "left")
             .select("print", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(named, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, with all its columns.

    Rows are told apart by a number of their own, so null and repeated ids do
    not matter, and of repeated rows one stays.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")
    groups = simhash_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("doc.text").alias("text")))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return rows.join(first, "number", "left_semi").select("doc.*")
