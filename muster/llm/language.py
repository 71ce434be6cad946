"""Language identification by known words, backing off to character n-grams.

A known word adds its log frequency in each language.  A word that was not
seen in training is scored by its longest character n-grams that were, trying
shorter ones until some are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.steps import saved

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
# Labelled documents per language that the model learns from (expected number).
# It keeps every word and n-gram of theirs, so this bounds its size.
SAMPLE_DOCS = 1000
ORDERS = (4, 3, 2, 1)
WORDS_REMEMBERED = 200_000


# Items and, in a row for each, their log frequencies by language.
Frequencies = tuple[list[str], np.ndarray]


@dataclass
class LanguageModel:
    """Log frequencies by language of words, and of n-grams by their length."""

    languages: list[str]
    words: Frequencies
    grams: dict[int, Frequencies]


class WordScores(dict):
    """Row of a score table for each word; unseen words are scored once and remembered."""

    def __init__(self, model: LanguageModel):
        words, logs = model.words
        super().__init__(zip(words, range(len(words))))
        self.known = len(words)
        self.table = np.zeros((self.known + WORDS_REMEMBERED, len(model.languages)), np.float32)
        self.table[:self.known] = logs
        self.grams = {order: (dict(zip(grams, range(len(grams)))), logs) for order, (grams, logs) in model.grams.items()}

    def __missing__(self, word: str) -> int:
        self.table[len(self)] = self.unseen(word)
        self[word] = row = len(self)
        return row

    def unseen(self, word: str) -> np.ndarray:
        """Mean log frequencies of the longest n-grams of ``word`` that are known."""
        marked = f"^{word}$"
        for order in ORDERS:
            known, logs = self.grams[order]
            rows = [known[g] for i in range(len(marked) - order + 1) if (g := marked[i:i + order]) in known]
            if rows:
                return logs[rows].mean(0)
        return np.zeros(self.table.shape[1], np.float32)

    def total(self, words: list[str]) -> np.ndarray:
        """Summed scores of ``words``, for which there must be room."""
        if len(self) + len(words) > len(self.table):
            for word in list(self)[self.known:]:
                del self[word]
        return self.table[[self[w] for w in words]].sum(0, dtype=np.float64)


def _frequencies(counts: DataFrame, languages: list[str]) -> Frequencies:
    """Smoothed log frequencies by language of each ``item``."""
    if not languages:
        return [], np.zeros((0, 0), np.float32)
    columns = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    table = counts.groupBy("item").agg(*columns).toArrow()
    numbers = np.column_stack([table[f"n{i}"].to_numpy() for i in range(len(languages))]) + 0.5
    return table["item"].to_pylist(), np.log(numbers / numbers.sum(0)).astype(np.float32)


def train_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``labelled (text, lang)``; rows without a text or a language are left out.

    Languages with more than ``sample_docs`` documents are sampled by a hash of
    the text, so equal texts are taken or left together.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, int(min(1.0, sample_docs / n) * (1 << 20))).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share)
    words = saved(chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
                                .alias("item")).groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")), "lang_words")
    languages = sorted(sizes)

    def grams(order: int) -> DataFrame:
        marked = F.concat(F.lit("^"), "item", F.lit("$"))
        starts = F.sequence(F.lit(1), F.length(marked) - order + 1)
        each = F.transform(starts, lambda i: F.substr(marked, i, F.lit(order)))
        return words.where(F.length(marked) >= order).select("lang", "n", F.explode(each).alias("item"))

    return LanguageModel(languages, _frequencies(words, languages), {o: _frequencies(grams(o), languages) for o in ORDERS})


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` and 0.  Whole texts are
    read; only ``text`` is used.  Without any learned language all get ``und``.
    Columns of ``docs`` with the names of the two new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams))

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        scores = WordScores(model)
        for texts in batches:
            out = []
            for text in texts:
                if not text or not model.languages or not any(map(str.isalpha, text)):
                    out.append((UNDETERMINED, 0.0))
                    continue
                total, words = np.zeros(len(model.languages)), LETTERS.findall(text.lower())
                for i in range(0, len(words), WORDS_REMEMBERED // 2):
                    total += scores.total(words[i:i + WORDS_REMEMBERED // 2])
                best = int(total.argmax())
                out.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn("_identified", identify("text")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")], "_identified.lang_pred", "_identified.score")


def bucket(doc_id: Column, buckets: int) -> Column:
    """A stable fold of a document: CRC-32 of its id as text, modulo ``buckets``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(buckets))
