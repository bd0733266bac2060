"""The daily cycle: crawl from the seeds, extract questions, load those not known yet."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.values import parse_date
from quarry.plans.crawl import CrawlGraph
from quarry.sinks.landing import write_json_lines
from quarry.sinks.warehouse import Warehouse, check_day
from quarry.sources.specs import TableSpec
from quarry.sources.tables import read_table
from quarry.workspace import new_workspace

CRAWLED_QUESTIONS = TableSpec(
    "questions", (("id", "int", None), ("text", "varchar(1000)", 1000), ("link", "varchar(1000)", 1000), ("crawl_id", "bigint", None))
)


def crawl_new_questions(
    pages: DataFrame, runs: DataFrame, warehouse: Warehouse, landing: str, days: list[str] | None = None
) -> None:
    """Crawl the runs of some run dates (by default all) and load the questions that are new.

    The table ``questions`` is the index of what is known: a question belongs to the first
    run date that has it, with its record of the smallest crawl, hop and position.
    Dates given together are loaded as if one after the other, in order, and loading a
    date again changes nothing.  Partitions of other dates are never touched, so load
    dates in ascending order.

    All records of a date that fit the table are landed as ``questions_<date>.json`` under
    ``landing``, known questions included.  Records with text or link over 1,000
    characters stay apart in the staged files, as ``outcome=over_width``.
    """
    warehouse.ensure_table(CRAWLED_QUESTIONS)
    dated = runs.withColumn("ds", parse_date("ds")).where("ds IS NOT NULL")
    if days is not None:
        dated = dated.where(F.col("ds").isin([check_day(d) for d in days]))
    own = sorted(r[0] for r in dated.select("ds").distinct().collect())
    if not own:
        return
    records = CrawlGraph(pages, dated, items=True).records().join(dated.select("crawl_id", "ds"), "crawl_id")
    found = warehouse.stage_days(records, "questions", keep=["hop", "pos"])
    fitting = found.loaded()
    with ThreadPoolExecutor(8) as pool:  # one small write for each date
        land = inheritable_thread_target(warehouse.spark)(
            lambda d: write_json_lines(fitting.where(F.col("ds") == F.lit(d)).select("text", "link", "id"), landing, "questions", d)
        )
        list(pool.map(land, own))
    known = warehouse.scan("questions").where(~F.col("ds").isin(own)).select("id")
    fresh = fitting.where("id IS NOT NULL").join(known, "id", "left_anti")
    first = F.min_by(F.struct("text", "link", "ds", "crawl_id"), F.struct("ds", "crawl_id", "hop", "pos"))
    new = fresh.groupBy("id").agg(first.alias("first")).select("id", "first.*")
    warehouse.overwrite_days(new, "questions", own)


def daily_question_crawl(spark: SparkSession, root: str) -> DataFrame:
    """The table of questions after the cycles of all run dates: each question once, on the
    first date that found it."""
    base = new_workspace(spark, "daily-crawl")
    warehouse = Warehouse(spark, f"{base}/warehouse")
    crawl_new_questions(read_table(spark, root, "listing_pages"), read_table(spark, root, "crawl_runs"), warehouse, f"{base}/landing")
    return warehouse.scan("questions").select("id", "text", "link", "ds", "crawl_id")
