"""Structured Streaming jobs over the report feed and the attendance log.

Both read a landing folder of Parquet files as a stream with the declared
schema and process it in micro-batches with ``foreachBatch``.  Every write
a batch makes is keyed by the batch id or merged idempotently, and the
stream's progress lives in its checkpoint folder, so a query can be stopped
and restarted any number of times without losing or duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions import calendar
from muster.operators.upsert import append_versions, latest_versions
from muster.plans import reports as rp
from muster.session import path_exists
from muster.sources.tables import SCHEMAS


def read_feed(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None):
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------- report upsert

def report_upsert_handler(state: str, quarantine: str):
    """foreachBatch body: add the newest version of each report."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; keep it rather than re-read the files.
        rows = batch.where(F.col("report_id").isNotNull()).persist()
        try:
            append_versions(rows, f"{state}/versions", batch_id, ["report_id"], "ingested_at")
            bad = rows.where(~F.coalesce(rp.valid_date(F.col("date")), F.lit(False)))
            (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
        finally:
            rows.unpersist()
    return handle


def run_report_upsert(spark: SparkSession, landing: str, state: str, checkpoint: str,
                      files_per_batch: int | None = 1) -> None:
    """Consume everything available in ``landing`` into the table of report versions."""
    stream = read_feed(spark, landing, "backblasts", files_per_batch)
    _run(stream, report_upsert_handler(state, f"{state}/quarantine"), checkpoint)


def latest_reports(spark: SparkSession, state: str) -> DataFrame:
    """Newest version of every report seen so far (any date)."""
    return latest_versions(spark, f"{state}/versions", SCHEMAS["backblasts"], ["report_id"], "ingested_at")


def current_reports_view(spark: SparkSession, state: str) -> DataFrame:
    """Current reports with a plausible date, as the batch intake defines them."""
    return latest_reports(spark, state).where(rp.valid_date(F.col("date"))).select(*rp.REPORT_COLUMNS)


def quarantined_reports(spark: SparkSession, state: str) -> DataFrame:
    """Current versions rejected by validation."""
    return rp.report_quarantine(latest_reports(spark, state))


# ------------------------------------------------------- attendance per week

def attendance_handler(partials: str):
    """foreachBatch body: per-batch counts at (site, week, member) grain.

    Each batch overwrites only its own ``batch_id`` partition, so a replayed
    batch replaces itself.  Late rows count toward the week of their date.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.where(F.col("user_id").isNotNull())
                  .groupBy("ao_id", calendar.week_monday(F.col("date")).alias("week_monday"),
                           "user_id")
                  .agg(F.count(F.lit(1)).alias("rows")))
        (counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(partials))
    return handle


def run_attendance_site_week(spark: SparkSession, landing: str, state: str, checkpoint: str,
                             files_per_batch: int | None = 1) -> None:
    stream = read_feed(spark, landing, "attendance_log", files_per_batch)
    _run(stream, attendance_handler(f"{state}/partials"), checkpoint)


def attendance_site_week(spark: SparkSession, state: str) -> DataFrame:
    """Rows and distinct members per site and ISO week over everything consumed."""
    path = f"{state}/partials"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "ao_id string, week_monday date, log_rows long, members long")
    partials = spark.read.parquet(path)
    per_member = partials.groupBy("ao_id", "week_monday", "user_id").agg(F.sum("rows").alias("rows"))
    return per_member.groupBy("ao_id", "week_monday").agg(
        F.sum("rows").cast("long").alias("log_rows"), F.count(F.lit(1)).alias("members"))
