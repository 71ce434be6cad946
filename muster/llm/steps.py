"""Steps shared by the corpus operators: written tables, distributed running totals, components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: when an executor is lost, later steps read the
    files again instead of repeating the work before them.
    """
    path = new_run_dir(df.sparkSession, f"corpus_{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str,
                  weight: str | None = None) -> DataFrame:
    """Add ``name``: the total ``weight`` of earlier rows with the same ``keys``.

    Without ``weight`` every row counts one, so ``name`` is a gapless place
    from 0.  Rows are range-partitioned by ``keys`` and ``order``; each task
    sums its own range, and one row per key and range carries the totals
    over, so a key may hold any share of the rows.  ``keys`` must not be
    null and ``order`` must be unique within a key.
    """
    by = [F.col(c) if isinstance(c, str) else c for c in (*keys, *order)]
    table = saved(df.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("_at", F.monotonically_increasing_id())
                  .withColumn("_range", F.shiftright("_at", 33)), name)
    group = [*keys, "_range"]
    value = F.col(weight) if weight else F.lit(1)
    ranges = table.groupBy(*group).agg(F.sum(value).alias("_sum"), F.min("_at").alias("_first"))
    earlier = (Window.partitionBy(*keys).orderBy("_range") if keys else Window.orderBy("_range"))
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "_first",
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    if weight:
        own = Window.partitionBy(*group).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        table = table.withColumn("_own", F.coalesce(F.sum(weight).over(own), F.lit(0)))
        within = F.col("_own")
    else:
        within = F.col("_at") - F.col("_first")
    return (table.join(ranges, group).withColumn(name, F.col("_before") + within)
            .select(*df.columns, name))


def components(links: DataFrame, name: str) -> DataFrame:
    """``(node, component)`` for each node of ``links (a, b)``: the smallest node it reaches.

    Alternates large-star and small-star steps until the links stop
    changing: each node's larger neighbours, then its smaller ones, are tied
    to its smallest neighbour.  No step gathers a node's neighbours in one row.
    """
    now = saved(links.where(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), name)
    seen = _digest(now)
    while True:
        both = now.union(now.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (both.join(least, "node").where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("hi"), F.least("low", "node").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = (large.join(least, "hi").where(F.col("lo") != F.col("low")).select("lo", "low")
                 .union(least)).toDF("hi", "lo").distinct()
        now = saved(small, name)
        before, seen = seen, _digest(now)
        if seen == before:
            return (now.toDF("node", "component")
                    .union(now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of a set of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def text_words(text: Column) -> Column:
    """Lower-case words of letters and digits, as an array; empty for null."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


# Rows up to which a lookup table is copied to every executor.
BROADCAST_ROWS = 100_000


def lookup(table: DataFrame, name: str) -> DataFrame:
    """Write a lookup table and mark it for broadcast if its counted rows allow; else it is shuffled."""
    table = saved(table, name)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def cut_spans(docs: DataFrame, spans: DataFrame, mark: str = "") -> DataFrame:
    """``docs`` with each span of ``text`` replaced by ``mark``; all rows and columns stay.

    ``spans`` has ``doc_id, text_hash, start, end``, where ``text_hash`` is
    ``xxhash64(text)`` and positions count code points.  Overlapping spans are
    cut as one.  ``n_chars``, if there, becomes the length of the new text.
    """
    key = ["doc_id", "text_hash"]
    order = Window.partitionBy(*key).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cuts = (spans.select(*key, "start", "end").distinct()
            .withColumn("fresh", F.coalesce(reach <= F.col("start"), F.lit(True)))
            .withColumn("island", F.count(F.when(F.col("fresh"), 1)).over(order))
            .groupBy(*key, "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
            .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "_cuts"))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("_cuts.end").cast("array<long>"))
    ends = F.concat(F.col("_cuts.start").cast("array<long>"), F.array(F.length("text").cast("long")))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")),
                       lambda s: F.substr("text", (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")))
    cut = F.col("_cuts").isNotNull()
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["_doc"]) & (F.xxhash64(docs["text"]) == cuts["_hash"]), "left")
    joined = joined.withColumn("text", F.when(cut, F.array_join(kept, mark)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType))
                                   .otherwise(F.col("n_chars")))
    return joined.select(docs.columns)


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each; whole numbers become 64-bit."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.int64) if values.dtype.kind == "i" else values
    return values.reshape(len(column), len(values) // max(1, len(column)) if width is None else width)


def vector_column(rows: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))
