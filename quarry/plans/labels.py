"""Run-label validation before writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.values import parse_date
from quarry.sources.tables import read_table
from quarry.workspace import new_workspace

LABELLED_TABLES = ("crawl_runs", "listing_pages", "item_events")


def invalid_label_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``ds`` is not exactly yyyy-MM-dd naming a real date (NULL included)."""
    return df.where(parse_date("ds").isNull())


def ds_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Per table and distinct invalid run label (NULL is one group): rows carrying it.

    The offending rows are written to a quarantine folder per table instead
    of becoming a ``None`` partition; the report is the grouped count of what
    was quarantined.
    """
    base = new_workspace(spark, "ds-quarantine")
    reports = []
    for t in LABELLED_TABLES:
        bad = invalid_label_rows(read_table(spark, root, t))
        path = f"{base}/{t}"
        bad.write.parquet(path)
        q = spark.read.parquet(path)
        reports.append(
            q.groupBy(F.col("ds").alias("ds_label")).agg(F.count(F.lit(1)).alias("num_rows")).select(
                F.lit(t).alias("table_name"), "ds_label", "num_rows"
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# -- Reference SQL (DuckDB, tables as views) ----------------------------------

_INVALID = "NOT coalesce(regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(ds AS DATE) IS NOT NULL, false)"

DS_LABEL_CHECK_SQL = f"""
SELECT 'crawl_runs' AS table_name, ds AS ds_label, COUNT(*) AS num_rows FROM crawl_runs WHERE {_INVALID} GROUP BY ds
UNION ALL
SELECT 'listing_pages', ds, COUNT(*) FROM listing_pages WHERE {_INVALID} GROUP BY ds
UNION ALL
SELECT 'item_events', ds, COUNT(*) FROM item_events WHERE {_INVALID} GROUP BY ds
"""
