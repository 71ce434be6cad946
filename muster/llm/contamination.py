"""Benchmark items that occur inside documents.

An item occurs in a document if the document has at least ``containment`` of
the item's distinct word shingles.  Items are far shorter than documents, so
the search is one-sided: items are partitioned by size, and each size class
keeps as many of its items' smallest shingle hashes as an item of that size
could miss, plus one.  A document that contains the item therefore has at
least one of them.  Candidate documents are then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.steps import lookup, saved, text_words


def shingles(words: Column, size: int, each) -> Column:
    """``each`` applied to every run of ``size`` words; a shorter text is one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (size - 1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: each(F.slice(words, i, F.lit(size)))))


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5,
                 containment: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, item_shingles, shared_shingles, containment)`` for each item found.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored.  Case, punctuation and spacing do not matter.  An item
    with fewer words than a shingle is one shingle of its own length, so it is found
    wherever its words stand together.  Texts without words and rows with a null id
    are never found.  Rows with one id count as one document or item.
    """
    def plain(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, text_words(F.col("text")).alias("words"))

    # Documents are cut into shingles of each length that items have: one, unless some items are short.
    length = F.least(F.size("words"), F.lit(shingle_words)).alias("length")
    lengths = [r["length"] for r in plain(items, "item_id").select(length).distinct().collect() if r["length"]]

    def every(each) -> Column:
        return F.concat(*[shingles(F.col("words"), n, each) for n in lengths or [shingle_words]])

    hashes = F.array_sort(F.array_distinct(shingles(F.col("words"), shingle_words, F.xxhash64)))
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("hashes"))) + 1) - 1     # of the item's size class
    kept = (largest - F.ceil(largest * containment) + 1).cast("int")
    sketch = (plain(items, "item_id").withColumn("hashes", hashes).where(F.size("hashes") > 0)
              .select(F.explode(F.slice("hashes", F.lit(1), kept)).alias("hash")).distinct())
    suspects = saved(plain(docs, "doc_id")
                     .select("doc_id", F.explode(every(F.xxhash64)).alias("hash"))
                     .join(lookup(sketch, "item_sketches"), "hash", "left_semi").select("doc_id").distinct(),
                     "suspects")

    def joined(words: Column) -> Column:
        return F.array_join(words, " ")

    parts = (plain(items, "item_id")
             .select("item_id", F.explode(shingles(F.col("words"), shingle_words, joined)).alias("shingle")).distinct())
    sizes = parts.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    found = (plain(docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi"), "doc_id")
             .select("doc_id", F.explode(F.array_distinct(every(joined))).alias("shingle"))
             .join(lookup(parts.join(sizes, "item_id"), "item_shingles"), "shingle"))
    share = F.col("shared_shingles") / F.col("item_shingles")
    return (found.groupBy("doc_id", "item_id", "item_shingles")
            .agg(F.count_distinct("shingle").alias("shared_shingles"))
            .withColumn("containment", share).where(F.col("containment") >= containment))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item occurs, with all their columns.

    Each row is judged by its own text, so null and repeated ids do not matter.
    """
    text_hash = F.xxhash64("text")
    found = contaminated(docs.select(text_hash.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_found"))
    return docs.join(found.distinct(), text_hash == F.col("_found"), "left_anti").select(docs.columns)
