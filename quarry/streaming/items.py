"""Streaming jobs over item events.

Every job reads the item stream with a file source and keeps a checkpoint, so a
restart resumes from the last committed micro-batch.  What a batch writes counts
once even if the batch runs again: nothing is lost and nothing is written twice.  ``trigger(availableNow=True)`` processes what has arrived and
stops, which is how a scheduled run consumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.values import fit_int32, parse_date
from quarry.operators.conform import over_width
from quarry.plans.loads import QUESTIONS
from quarry.sinks.warehouse import Warehouse
from quarry.workspace import append_once


def read_item_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Item events arriving as Parquet files in ``folder`` (names matching
    ``pattern``) as a stream, oldest files first."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(writer, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Process what has arrived, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if wait:
        q.awaitTermination()
    return q


def stream_ingest_job(stream: DataFrame, warehouse: Warehouse, landing: str, checkpoint: str) -> None:
    """Append items to the catalog table ``questions`` and land them as JSON Lines, both by day.

    Items without a valid run date, or with text or link over 1,000 characters, go to
    the table's quarantine with their event_id.  An id beyond int is NULL.  The stream
    is read once; each micro-batch reaches both places once, also when it runs again
    after a crash.
    """
    warehouse.ensure_table(QUESTIONS)

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.select("text", "link", fit_int32("id").alias("id"), parse_date("ds").alias("ds"), F.struct("event_id", F.col("ds").alias("label")).alias("source"))
        problem = F.when(F.col("ds").isNull(), F.lit("invalid_ds"))
        accepted = rows.where(F.col("ds").isNotNull() & ~over_width(QUESTIONS)).drop("source")
        append_once(accepted, landing, f"{checkpoint}/batches/{number}/landing", "json", ["ds"])
        warehouse.append_batch(rows, "questions", f"{checkpoint}/batches/{number}/questions", problem, F.col("source"))

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def daily_counts_job(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running row counts per valid run date; state lives in the checkpoint and
    each micro-batch rewrites the complete counts."""
    counts = stream.select(parse_date("ds").alias("ds")).where(F.col("ds").isNotNull()).groupBy("ds").agg(
        F.count(F.lit(1)).alias("num_rows")
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def dedupe_job(stream: DataFrame, out: str, checkpoint: str, watermark: str | None = None) -> None:
    """Each event_id once.  Without ``watermark`` the seen ids are kept in the
    state store for good (exact); with one (e.g. ``"3 days"``) state older than
    the watermark is dropped, bounding it."""
    if watermark:
        deduped = stream.withWatermark("emitted_at", watermark).dropDuplicatesWithinWatermark(["event_id"])
    else:
        deduped = stream.dropDuplicates(["event_id"])
    run_available(deduped.writeStream.format("parquet").option("path", out), checkpoint)


def hourly_host_job(stream: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours") -> None:
    """Items per host in hourly event-time windows, each event once; rows later
    than ``lateness`` behind the watermark are dropped and a window is written
    once it closes."""
    ev = stream.withWatermark("emitted_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    counts = ev.groupBy(F.window("emitted_at", "1 hour"), "host").agg(F.count(F.lit(1)).alias("num_items"))
    flat = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "host", "num_items"
    )
    run_available(flat.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
