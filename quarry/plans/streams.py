"""Streaming queries over the stored item events, run to completion with availableNow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sinks.warehouse import Warehouse
from quarry.sources.specs import spec_catalog
from quarry.sources.tables import read_table
from quarry.streaming.items import daily_counts_job, dedupe_job, hourly_host_job, read_item_stream, stream_ingest_job
from quarry.streaming.landing import landing_stream_report, load_landing_stream
from quarry.workspace import new_workspace


def _stream(spark: SparkSession, root: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of part files.
    return read_item_stream(spark, f"{root.rstrip('/')}/item_events.parque[t]")


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The questions table after consuming the item stream exactly once."""
    base = new_workspace(spark, "stream-ingest")
    warehouse = Warehouse(spark, f"{base}/warehouse")
    stream_ingest_job(_stream(spark, root), warehouse, f"{base}/landing", f"{base}/checkpoint")
    return warehouse.scan("questions")


def landing_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing files of all tables as a stream; report each table and day."""
    base = new_workspace(spark, "landing-stream")
    warehouse = Warehouse(spark, f"{base}/warehouse")
    lines = read_item_stream(spark, f"{root.rstrip('/')}/landing_lines.parque[t]")
    load_landing_stream(lines, spec_catalog(read_table(spark, root, "table_specs")), warehouse, f"{base}/checkpoint")
    return landing_stream_report(warehouse)


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running item counts per run date kept while reading the stream."""
    base = new_workspace(spark, "stream-counts")
    daily_counts_job(_stream(spark, root), f"{base}/counts", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/counts")


def stream_dedupe_items(spark: SparkSession, root: str) -> DataFrame:
    """Item events with redeliveries removed, each event_id once."""
    base = new_workspace(spark, "stream-dedupe")
    dedupe_job(_stream(spark, root), f"{base}/events", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/events")


def stream_hourly_host_items(spark: SparkSession, root: str) -> DataFrame:
    """Items per host per event-time hour, with a two-hour allowed lateness."""
    base = new_workspace(spark, "stream-hourly")
    hourly_host_job(_stream(spark, root), f"{base}/hourly", f"{base}/_checkpoint")
    return spark.read.schema("window_start timestamp, window_end timestamp, host string, num_items bigint").parquet(
        f"{base}/hourly"
    )
