"""Versions of keyed rows, appended by a stream and resolved when they are read.

Each micro-batch adds the newest version it brings of every key, in a
partition of its own; nothing written before is touched.  A replayed batch
replaces only its own partition, so a crash at any point loses nothing, and
the newest version of a key wins whatever order the batches came in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.core import latest_per_key

BATCH = "batch_id"


def append_versions(updates: DataFrame, target: str, batch_id: int, keys: Sequence[str],
                    order_col: str) -> None:
    """Write the newest version of each key in ``updates`` as batch ``batch_id``."""
    (latest_per_key(updates, keys, order_col).withColumn(BATCH, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(target))


def latest_versions(spark: SparkSession, target: str, schema, keys: Sequence[str], order_col: str) -> DataFrame:
    """The newest version of each key over all batches."""
    return latest_per_key(spark.read.schema(schema).parquet(target), keys, order_col)
