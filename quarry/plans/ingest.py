"""Page ingest: stored listing pages of one run date into question records and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.anchors import QUESTION_ID_PATTERN, extract_anchors, extract_id, question_items
from quarry.plans.loads import QUESTIONS
from quarry.sinks.landing import write_json_lines
from quarry.sinks.warehouse import Warehouse, check_day
from quarry.sources.specs import TableSpec
from quarry.sources.tables import read_table
from quarry.workspace import new_workspace


def ingest_pages(
    pages: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    day: str,
    spec: TableSpec = QUESTIONS,
    match: dict[str, str] | None = None,
    id_pattern: str = QUESTION_ID_PATTERN,
) -> DataFrame:
    """Pages of run date ``day`` to records, landed and appended to the table of ``spec``.

    A record is an anchor whose attributes equal ``match`` (by default those of class
    ``s-link``); ``spec`` can have the columns ``text``, ``link`` and ``id``, the number that
    ``id_pattern`` captures in the link.  An invalid ``day`` is refused before any write.

    Successful fetches (status 200 with html) of that day are read once; the page count
    is observed on the way.  Records with text wider than its column stay apart in the
    staged files, as ``outcome=over_width``; the rest are landed as JSON Lines under
    ``<table>_<day>.json`` (replacing that day's landing) and appended to partition
    ``day``.  Returns one row: ds, num_pages, num_items, num_rejected.
    """
    d = check_day(day)
    obs = Observation("pages")
    todays = pages.where((F.col("ds") == F.lit(d.isoformat())) & (F.col("http_status") == 200) & F.col("html").isNotNull())
    observed = todays.observe(obs, F.count(F.lit(1)).alias("num_pages"))
    anchors = extract_anchors(observed, keep=("page_id",), equal=match or {"class": "s-link"})
    items = question_items(anchors).withColumn("id", extract_id("link", id_pattern)).withColumn("ds", F.lit(d))
    warehouse.ensure_table(spec, "keep")
    staged = warehouse.stage_days(items, spec.table, source=F.struct("page_id", "pos"))
    accepted, rejected = staged.rows(d), staged.rows(d, "over_width")
    loaded = staged.loaded() if accepted else warehouse.scan(spec.table).limit(0)
    write_json_lines(loaded.select(spec.names), landing_root, spec.table, d)
    warehouse.append_partition(loaded, spec.table, d)
    # Spark may skip the observation where it knows that there are no rows.
    num_pages = obs.get["num_pages"] if accepted + rejected else todays.count()
    report = [(d, num_pages, accepted + rejected, rejected)]
    return warehouse.spark.createDataFrame(report, "ds date, num_pages bigint, num_items bigint, num_rejected bigint")


def crawl_ingest(spark: SparkSession, root: str, day: str = "2024-01-01") -> DataFrame:
    """Turn one run date's stored listing pages into landed and loaded question records."""
    base = new_workspace(spark, "crawl-ingest")
    wh = Warehouse(spark, f"{base}/warehouse")
    return ingest_pages(read_table(spark, root, "listing_pages"), wh, f"{base}/landing", day)
