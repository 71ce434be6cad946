"""Log-likelihood of whole documents under a recurrent model and corpus-wide counts.

Frequent words are counted and scored where the text is read.  All other words
are counted over the whole corpus by a shuffle on their hash, which no single
word can dominate, since frequent ones never enter it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log, log10

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.llm import recurrent
from muster.llm.steps import saved

# The most frequent words of all training documents form the vocabulary.
VOCABULARY = 65_000
# Distinct words that a task counts before it hands them on.
WORDS_HELD = 500_000
OTHER = VOCABULARY + 1      # id of a word outside the vocabulary; 0 ends a document
# Training: tokens a task, and how often the tasks' weights are averaged.
TASK_TOKENS = 4_000_000
ROUNDS = 8


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def slots_of(ids: np.ndarray) -> np.ndarray:
    """Slots of the network for word ids: the most frequent words have their own."""
    return np.where(ids < recurrent.FREQUENT, ids, np.where(ids == OTHER, recurrent.FREQUENT + 1, recurrent.FREQUENT))


def frequent_words(docs: DataFrame, most: int = VOCABULARY) -> list[bytes]:
    """The ``most`` frequent words of all ``docs (text)``, the most frequent first."""
    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(words_of(text))
                if len(counts) > WORDS_HELD:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    counts = docs.select("text").mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def encoded(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``docs (row, doc_id, held_out, text)`` as 16-bit word ids, and hashes of the other words."""
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {word: i for i, word in enumerate(vocabulary, 1)}
        for frame in frames:
            ids, others = [], []
            for text in frame["text"]:
                words = words_of(text)
                row = np.array([*map(known.get, words, repeat(OTHER)), recurrent.END], np.uint16)
                others.append(np.array([xxhash.xxh64_intdigest(words[i]) for i in np.flatnonzero(row == OTHER)],
                                       np.uint64).view(np.int64))
                ids.append(row.tobytes())
            yield frame[["row", "doc_id", "held_out"]].assign(ids=ids, others=others)

    return docs.mapInPandas(encode, "row long, doc_id long, held_out boolean, ids binary, others array<long>")


def word_counts(rows: DataFrame) -> np.ndarray:
    """Occurrences of each vocabulary word in ``rows``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(OTHER + 1, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["ids"]), np.uint16), minlength=OTHER + 1)
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(OTHER + 1, np.int64)
    for id_, n in rows.select("ids").mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[id_] = n
    return counts


def trained_network(rows: DataFrame, tokens: int, task_tokens: int = TASK_TOKENS) -> dict[str, np.ndarray]:
    """Train on all documents of ``rows (row, ids)``, which hold ``tokens`` tokens.

    Tasks grow in number with the tokens; nothing else depends on their number.
    Each round, all tasks go on from the same weights, each with other documents,
    and their results are averaged.
    """
    tasks = max(1, -(-tokens // task_tokens))
    state = recurrent.new_state()
    for n in range(ROUNDS):
        shared = rows.sparkSession.sparkContext.broadcast(state)

        def fit(frames: Iterator[pd.DataFrame], n: int = n, shared=shared) -> Iterator[pd.DataFrame]:
            mine = pd.concat([pd.DataFrame({"row": [], "ids": []}), *frames]).sort_values("row")
            if len(mine):
                stream = slots_of(np.frombuffer(b"".join(mine["ids"]), np.uint16))
                after = recurrent.train(shared.value, stream, n / ROUNDS, (n + 1) / ROUNDS)
                yield pd.DataFrame({"state": [after.tobytes()]})

        part = rows.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == n).select("row", "ids").repartition(tasks)
        total, count = part.mapInPandas(fit, "state binary").rdd.map(
            lambda r: (np.frombuffer(r["state"], np.float32).astype(float), 1)).treeAggregate(
            (0.0, 0), _added, _added)
        if count:
            state = (total / count).astype(np.float32)
    return recurrent.weights_of(state)


def _added(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def document_scores(docs: DataFrame) -> DataFrame:
    """Log10-probabilities of each row of ``docs (doc_id, text, held_out)``.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are the words and one end.  ``base_score`` is a unigram
    model with one added to each count, ``score`` the recurrent model; both give
    all words that training did not see one shared probability.  Rows with
    ``held_out`` teach neither.  Null texts count as empty; repeated rows are
    scored and counted each on its own; other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    rows = saved(encoded(docs, frequent_words(docs.where("not held_out"))), "word_ids")
    learned = rows.where("not held_out")
    counts = word_counts(learned)
    weights = trained_network(learned, int(counts.sum()))

    # Other words: one shuffle by word gives every occurrence its count.
    word = Window.partitionBy("word")
    seen = (rows.select("row", "held_out", F.explode("others").alias("word"))
            .select("row", F.count(F.when(~F.col("held_out"), 1)).over(word).alias("n"),
                    (F.row_number().over(word.orderBy("row")) == 1).alias("first")))
    others = saved(seen.groupBy("row").agg(
        F.count(F.when(F.col("n") > 0, 1)).alias("known"), F.count(F.when(F.col("n") == 0, 1)).alias("unseen"),
        F.sum(F.log10(F.col("n") + 1)).alias("base"), F.sum(F.when(F.col("n") > 0, F.log10("n"))).alias("logs"),
        F.count(F.when(F.col("first") & (F.col("n") > 0), 1)).alias("types"),
        F.count(F.when(F.col("first") & (F.col("n") == 1), 1)).alias("once")), "other_words")
    types, once = others.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("once"), F.lit(0))).first()
    tokens = int(counts.sum())
    types += int((counts[:OTHER] > 0).sum())
    base_size = log10(tokens + types + 1)
    other_size = int(counts[OTHER]) + once + 1      # words seen once stand for unseen ones
    scored = _scored(rows.select("row", "doc_id", "held_out", "ids"), weights, counts)

    def of(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    return (scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_head") + of("known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head_base") + of("base") - F.col("n_tokens") * base_size).alias("base_score"),
        (F.col("network") + of("logs") - of("known") * log10(other_size)
         + of("unseen") * log10((once + 1) / other_size)).alias("score")))


def _scored(rows: DataFrame, weights: dict[str, np.ndarray], counts: np.ndarray) -> DataFrame:
    """Scores of the vocabulary words and classes of each document."""
    rare = counts[recurrent.FREQUENT:OTHER] + 1
    within = np.zeros(OTHER + 1)
    within[recurrent.FREQUENT:OTHER] = np.log10(rare / rare.sum())
    base = np.log10(counts + 1.0)
    base[OTHER] = 0
    shared = rows.sparkSession.sparkContext.broadcast((weights, within, base, counts > 0))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, within, base, known = shared.value
        known = known.copy()
        known[OTHER] = False
        for frame in frames:
            ids = [np.frombuffer(b, np.uint16) for b in frame["ids"]]
            if ids:
                network = recurrent.log_likelihoods(weights, [slots_of(i) for i in ids]) / log(10)
                yield frame[["row", "doc_id", "held_out"]].assign(
                    n_tokens=[len(i) for i in ids], n_head=[int(known[i].sum()) for i in ids],
                    head_base=[base[i].sum() for i in ids], network=network + [within[i].sum() for i in ids])

    return rows.mapInPandas(score, "row long, doc_id long, held_out boolean, n_tokens long, n_head long, "
                                   "head_base double, network double")
