"""Readers for the other places attendance data comes from.

* ``read_regions``: the same table from all regional datasets of a folder, with
  a ``region`` column.
* ``read_directory``: member or channel lists saved as the chat API's JSON
  payloads (``{"members": [...]}``), flattened to one row per entry.
* ``read_jdbc``: a table or query from a relational database, read in
  parallel partitions of a numeric or date column.
* ``ledger_from_wide``: an award ledger kept as one boolean column per
  code, turned into long ``(year, pax_id, code)`` rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_regions(spark: SparkSession, root: str, prefix: str, schema: T.StructType) -> DataFrame:
    """All datasets below ``root`` whose name is ``prefix`` and a region, as one table.

    The region is taken from the name, where special characters may be
    percent-encoded, and replaces a ``region`` column in the data.  One scan reads
    them all, however many there are; a column that a dataset lacks is null there.
    """
    columns = T.StructType([field for field in schema.fields if field.name != "region"])
    dataset = F.regexp_extract(F.col("_metadata.file_path"), f"^.*/{re.escape(prefix)}([^/]*)/", 1)

    def decoded(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    # Spark encodes the path, and the name in it may be encoded as well.
    return (spark.read.schema(columns).parquet(f"{root.rstrip('/')}/{prefix}*")
            .withColumn("region", decoded(decoded(dataset))))


def read_directory(spark: SparkSession, path: str, key: str, entry_schema: T.StructType) -> DataFrame:
    """Entries of the ``key`` array of each JSON payload file under ``path``."""
    payload = T.StructType([T.StructField(key, T.ArrayType(entry_schema))])
    docs = spark.read.schema(payload).option("multiLine", "true").json(path)
    return docs.select(F.inline(F.col(key)))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int = 8, **options) -> DataFrame:
    """A database table read in ``num_partitions`` parallel ranges of ``partition_column``.

    Filters and column selections on the result are pushed into the SQL
    the database runs.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def ledger_from_wide(wide: DataFrame, year: int, suffix: str = "_awarded") -> DataFrame:
    """``(year, pax_id, code)`` for every true ``<code><suffix>`` column of a wide ledger."""
    cols = [c for c in wide.columns if c.endswith(suffix)]
    if not cols:
        return wide.select(F.lit(year).cast("int").alias("year"), "pax_id",
                           F.lit(None).cast("string").alias("code")).where(F.lit(False))
    long = wide.select("pax_id", *[F.col(c).cast("boolean").alias(c[: -len(suffix)]) for c in cols]) \
        .unpivot("pax_id", [c[: -len(suffix)] for c in cols], "code", "held")
    return long.where(F.col("held")).select(F.lit(year).cast("int").alias("year"), "pax_id", "code")
