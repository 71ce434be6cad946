"""Best-fit packing of token sequences into fixed-length training sequences.

Documents are tokenised, cut only where they exceed the sequence length, and
packed best-fit in bulk-synchronous rounds.  A round sorts the pieces left and
the gaps of the open sequences together by size, in ranges over all tasks.  One
sweep from large to small then gives every piece its successor: the smallest gap
that holds it and that no larger piece has taken.  Ranks settle which of several
equal pieces gets which gap.  The gaps shrink, and the next round follows with
the pieces that are left.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from muster.llm.steps import saved

# How byte-level BPE splits text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder with the ids of a byte-level BPE file of the ``tokenizers`` library.

    It gives the same ids several times faster than that library.  It needs a
    vocabulary whose ids follow the order of the merges, and raises
    ``ValueError`` for another one.
    """
    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i
             for token, i in model["model"]["vocab"].items() if token not in special}
    merged = [m if isinstance(m, str) else " ".join(m) for m in model["model"]["merges"]]
    ids = [model["model"]["vocab"][m.replace(" ", "")] for m in merged]
    if model["pre_tokenizer"]["type"] != "ByteLevel" or ids != sorted(ids):
        raise ValueError("needs a byte-level vocabulary in merge order")
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids.

    The fast encoder gives up on very long runs of white space; such a text goes to
    the ``tokenizers`` library, whose ids are the same.
    """
    fast, patient = load_encoder(vocabulary), []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if not patient:
                patient.append(Tokenizer.from_str(vocabulary))
            return patient[0].encode(text, add_special_tokens=False).ids

    return encode


def sweep(pieces: DataFrame, gaps: DataFrame, longest: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` of the gap that each gets, or null.

    A gap that holds several of the ``longest`` pieces takes part as that many
    equal ones, so short pieces need few sweeps.

    Going from large to small, every gap raises a level by one and every piece
    lowers it.  A piece belongs to the last gap before it that crossed the same
    level, as brackets do.  Sizes are at most the sequence length, and each size
    crosses a level once, so no level has more than twice that many rows.
    """
    parts = F.greatest(F.lit(1), F.floor(F.col("gap") / longest)).cast("int")
    offered = gaps.select("sequence_id", "gap", parts.alias("parts"), F.explode(F.sequence(F.lit(1), parts)))
    rows = (offered.select(F.floor(F.col("gap") / F.col("parts")).cast("int").alias("size"), F.lit(1).alias("step"),
                           F.col("sequence_id").alias("row"))
            .union(pieces.select("length", F.lit(-1), "row")))
    order = [F.desc("size"), F.desc("step")]
    ranked = saved(rows.repartitionByRange(*order, "row").sortWithinPartitions(*order, "row")
                   .withColumn("at", F.monotonically_increasing_id())
                   .withColumn("range", F.shiftright("at", 33)), "packing_ranks")
    # One row for each size of pieces and of gaps, and one more where a range begins within a size.
    so_far = Window.orderBy(*order, "range").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ranked.groupBy("size", "step", "range").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
            .withColumn("level", F.coalesce(F.sum(F.col("n") * F.col("step")).over(so_far), F.lit(0))).drop("n"))
    crossed = F.col("level") + F.col("step") * (F.col("at") - F.col("first")) + F.when(F.col("step") > 0, 1).otherwise(0)
    gap = F.lag(F.when(F.col("step") > 0, F.col("row"))).over(Window.partitionBy("crossed").orderBy(*order))
    return (ranked.join(F.broadcast(runs), ["size", "step", "range"]).withColumn("crossed", crossed)
            .withColumn("sequence_id", gap).where(F.col("step") < 0)
            .select("row", F.col("size").alias("length"), "sequence_id"))


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """``(row, sequence_id, sweep)`` for ``pieces (row, length)`` under ``capacity`` long; sequences count from 0.

    ``row`` is unique.  There are as many sequences at first as all tokens fill.
    More are opened when the longest piece left fits into none.
    """
    spark, placed, opened = pieces.sparkSession, [], 0
    gaps = spark.range(0).select(F.col("id").alias("sequence_id"), F.lit(capacity).alias("gap"))
    while True:
        widest = gaps.agg(F.max("gap")).first()[0] or 0
        left = pieces.agg(F.max("length").alias("longest"), F.min("length").alias("shortest"),
                          F.sum(F.when(F.col("length") > widest, F.col("length"))).alias("homeless")).first()
        if left["longest"] is None:
            break
        more = -(-(left["homeless"] or 0) // capacity)
        fresh = spark.range(opened, opened + more).select(F.col("id").alias("sequence_id"), F.lit(capacity).alias("gap"))
        gaps, opened = gaps.where(F.col("gap") >= left["shortest"]).union(fresh), opened + more
        done = saved(sweep(pieces, gaps, left["longest"]), "packing_sweep")
        taken = done.where(F.col("sequence_id").isNotNull())
        placed.append(taken.select("row", "sequence_id", F.lit(len(placed)).alias("sweep")))
        pieces = done.where(F.col("sequence_id").isNull()).drop("sequence_id")
        used = taken.groupBy("sequence_id").agg(F.sum("length").alias("used"))
        gaps = saved(gaps.join(used, "sequence_id", "left").select(
            "sequence_id", (F.col("gap") - F.coalesce("used", F.lit(0))).cast("int").alias("gap")), "packing_gaps")
    return reduce(DataFrame.union, placed, spark.createDataFrame([], "row long, sequence_id long, sweep int"))


def tokenised_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; a longer document's first piece may be shorter."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_encoder(vocabulary)
        for frame in frames:
            out = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array(encode(text or "") + [end_id], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def packed_sequences(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Each piece of each row of ``docs (doc_id, text)`` with its sequence and its offset there.

    ``vocabulary`` is the text of a byte-level BPE file.  Every document ends
    with ``end_id``; a null text counts as empty and so has that token alone.
    Repeated rows are packed as separate documents.  Other columns are ignored.
    """
    pieces = saved(tokenised_pieces(docs, vocabulary, end_id, capacity)
                   .withColumn("row", F.monotonically_increasing_id()), "token_pieces")
    full = F.col("length") == capacity
    places = best_fit(pieces.where(~full).select("row", "length"), capacity)
    packed = (pieces.where(~full).join(places, "row")
              .unionByName(pieces.where(full).withColumns({"sequence_id": -1 - F.col("row"), "sweep": F.lit(0)})))
    before = Window.partitionBy("sequence_id").orderBy("sweep", "row").rowsBetween(Window.unboundedPreceding, -1)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
