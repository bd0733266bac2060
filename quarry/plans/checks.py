"""Cross-checks between the crawler's outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.anchors import extract_id
from quarry.plans.items import valid_day_items
from quarry.plans.landing import question_records_from_landing
from quarry.sources.tables import read_table


def item_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per host and run date: items, items whose link carries an id, and items
    whose stored id disagrees with it (each event once).

    The crawler stores the id it took from the link; a disagreement means the
    stored id was overwritten or the link changed after extraction.  Ids
    beyond int are compared as written (the link's digits as a bigint).
    """
    ev = valid_day_items(spark, root).dropDuplicates(["event_id"])
    digits = F.regexp_extract(F.col("link"), r"^/questions/(\d+)/", 1)
    link_id = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    flagged = ev.select("host", F.col("day").alias("ds"), "id", link_id.alias("link_id"))
    differs = F.col("link_id").isNotNull() & ~F.col("id").cast("decimal(38,0)").eqNullSafe(F.col("link_id"))
    return flagged.groupBy("host", "ds").agg(
        F.count(F.lit(1)).alias("num_items"),
        F.count("link_id").alias("num_with_link_id"),
        F.count(F.when(differs, 1)).alias("num_mismatched"),
    )


def emitted_vs_landed(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: items the crawler emitted (every delivery, valid dates)
    and question records landed in JSON for that date, with the difference.

    The crawler writes each item to the landing file and to the table
    separately, so the two can drift apart; a non-zero difference points at
    a day to reload.
    """
    emitted = valid_day_items(spark, root).select(F.col("day").alias("ds"), F.lit(1).alias("e"), F.lit(0).alias("l"))
    landed = question_records_from_landing(read_table(spark, root, "landing_lines")).where(F.col("file_date").isNotNull())
    landed = landed.select(F.col("file_date").alias("ds"), F.lit(0).alias("e"), F.lit(1).alias("l"))
    agg = emitted.unionByName(landed).groupBy("ds").agg(
        F.sum("e").cast("bigint").alias("num_emitted"), F.sum("l").cast("bigint").alias("num_landed")
    )
    return agg.withColumn("difference", F.col("num_emitted") - F.col("num_landed"))


# -- Reference SQL (DuckDB, tables as views) ----------------------------------

ITEM_ID_MISMATCHES_SQL = """
WITH ev AS (SELECT DISTINCT event_id, host, ds, id, link FROM item_events),
v AS (
  SELECT host, CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ds AS DATE) END AS d, id,
         CASE WHEN regexp_extract(link, '^/questions/([0-9]+)/', 1) <> ''
              THEN TRY_CAST(regexp_extract(link, '^/questions/([0-9]+)/', 1) AS DECIMAL(38,0)) END AS link_id
  FROM ev)
SELECT host, d AS ds, COUNT(*) AS num_items, COUNT(link_id) AS num_with_link_id,
       COUNT(*) FILTER (WHERE link_id IS NOT NULL AND (id IS NULL OR CAST(id AS DECIMAL(38,0)) <> link_id)) AS num_mismatched
FROM v WHERE d IS NOT NULL GROUP BY host, d
"""
