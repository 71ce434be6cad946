"""Passages that repeat across a corpus, found by hashing lines and their sentences.

Lines are cut into units at sentence ends, so a passage is found wherever its
lines break.  Short units are hashed together with their neighbours, in every
shortest run that is long enough, so what stands around a passage does not
matter.  Runs are normalised and hashed, equal digests are grouped over the
whole corpus, the earliest occurrence stays and the others are reported with
their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.steps import cut_spans, saved

SENTENCE = re.compile(r"[^\n\r.!?]+[.!?]*")
# Shorter runs are common phrases and single lines that many documents share.
LEAST_WORDS = 20


def text_runs(text: str, least_words: int) -> Iterator[tuple[int, int, str]]:
    """``(start, end, normalised text)`` of the shortest runs of units with at least ``least_words`` words.

    From each unit one run goes forward and one back, so these runs cover every
    passage of whole units that is long enough.  A long unit is a run by itself.
    """
    units, totals = [], [0]
    for sentence in SENTENCE.finditer(text):
        words = sentence[0].lower().split()
        if words:
            units.append((*sentence.span(), " ".join(words)))
            totals.append(totals[-1] + len(words))
    runs, first, last = {}, 0, 0
    for i in range(len(units)):
        while last < len(units) and totals[last] - totals[i] < least_words:
            last += 1
        if totals[last] - totals[i] >= least_words:
            runs[i, last] = None
        while totals[i + 1] - totals[first + 1] >= least_words:
            first += 1
        if totals[i + 1] - totals[first] >= least_words:
            runs[first, i + 1] = None
    for first, last in runs:
        yield units[first][0], units[last - 1][1], " ".join([unit for _, _, unit in units[first:last]])


def hashed_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, text_hash, start, end, high, low)`` of each run; ``high, low`` are a 128-bit digest."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            places, digests = [], []
            for row, text in enumerate(frame["text"]):
                for start, end, run in text_runs(text, least_words):
                    places.append((row, start, end))
                    digests.append(xxhash.xxh3_128_digest(run.encode()))
            places = np.array(places, np.int64).reshape(-1, 3)
            digests = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            rows = frame.iloc[places[:, 0]]
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "text_hash": rows["text_hash"].to_numpy(),
                                "start": places[:, 1], "end": places[:, 2],
                                "high": digests[:, 0], "low": digests[:, 1]})

    return (docs.where("doc_id is not null and text is not null")
            .select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInPandas(cut, "doc_id long, text_hash long, start int, end int, high long, low long"))


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of units to remove from ``docs (doc_id, text)``, each with the occurrence that stays.

    Columns: ``doc_id, text_hash, start, end, kept_doc_id, kept_start``;
    positions count code points.  The occurrence with the smallest ``doc_id``
    and offset stays.  Runs may overlap, and one that overlaps an occurrence that
    stays is not removed, so no passage is lost everywhere.  Case, spacing and line
    breaks between units do not matter.
    Passages of fewer than ``least_words`` words, null texts and null ids are
    left alone.  Repeated rows with one id are the same occurrence.  Other
    columns are ignored.
    """
    runs = saved(hashed_runs(docs, least_words), "text_runs")
    place = F.struct("doc_id", "start", "end")
    # Written first, so that Spark can split the rows of a very common passage in the join.
    first = saved(runs.groupBy("high", "low").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                  .where("kept < last").select("high", "low", "kept"), "kept_runs")
    again = (runs.join(first, ["high", "low"]).where(place != F.col("kept"))
             .select("doc_id", "text_hash", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"),
                     F.col("kept.start").alias("kept_start")))
    stays = first.select("kept.*").distinct()
    stay = F.col("kept_doc_id").isNull()
    # Both frames grow row by row, so their work does too.
    reached = F.max(F.when(stay, F.col("end"))).over(Window.partitionBy("doc_id").orderBy("start"))
    following = F.min(F.when(stay, F.col("start"))).over(Window.partitionBy("doc_id").orderBy(F.desc("start")))
    return (again.unionByName(stays, allowMissingColumns=True).withColumns({"reached": reached, "following": following})
            .where(~stay & (F.coalesce("reached", F.lit(0)) <= F.col("start"))
                   & (F.coalesce("following", F.col("end")) >= F.col("end")))
            .drop("reached", "following"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and columns stay."""
    return cut_spans(docs, repeated_units(docs, least_words))
