"""Queries over the legacy Hive-text questions warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.landing import question_records_from_landing
from quarry.sources.hive_text import fields, join_split_records, partition_label, read_hive_text
from quarry.sources.tables import read_table
from quarry.workspace import durable, new_workspace
from quarry.functions.values import parse_date

QUESTION_FIELDS = ["text", "link", "id"]


def warehouse_rows(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "warehouse_lines")
    return read_hive_text(lines, QUESTION_FIELDS, {"id": "int"})


def hive_text_read(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the legacy warehouse, partition taken from the directory name."""
    return warehouse_rows(spark, root).select("path", "line_no", "text", "link", "id", "ds_label", "ds")


def warehouse_damaged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not one clean record: field count, carriage return, bad partition."""
    lines = read_table(spark, root, "warehouse_lines")
    n = F.size(fields(F.col("line")))
    problems = F.filter(
        F.array(
            F.when(n != 3, F.lit("field_count")),
            F.when(F.col("line").contains("\r"), F.lit("carriage_return")),
            F.when(parse_date(partition_label(F.col("path"))).isNull(), F.lit("bad_partition")),
        ),
        lambda x: x.isNotNull(),
    )
    out = lines.select("path", "line_no", n.cast("int").alias("num_fields"), problems.alias("problems"))
    return out.where(F.size("problems") > 0)


def legacy_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines per partition value of the legacy warehouse (``None`` included)."""
    lines = read_table(spark, root, "warehouse_lines")
    return lines.groupBy(partition_label(F.col("path")).alias("ds")).agg(F.count(F.lit(1)).alias("num_rows"))


def legacy_warehouse_migration(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the legacy warehouse as a typed Parquet table partitioned by ds; read it back.

    The rebalance hint groups each day's rows into few files and lets
    adaptive execution split a day that holds a large share of the rows.
    """
    rows = warehouse_rows(spark, root).select("text", "link", "id", "ds")
    out = new_workspace(spark, "questions-migrated")
    rows.hint("rebalance", "ds").write.partitionBy("ds").parquet(out)
    return spark.read.schema("text string, link string, id int, ds date").parquet(out)


def legacy_record_repair(spark: SparkSession, root: str) -> DataFrame:
    """The legacy warehouse as a typed table by day, with split records put together again.

    Lines at the end of a file that make no whole record go to a quarantine beside the table.
    """
    base = new_workspace(spark, "questions-repaired")
    records = durable(join_split_records(read_table(spark, root, "warehouse_lines")))
    records.where("NOT complete").write.parquet(f"{base}/unfinished")
    rows = read_hive_text(records.where("complete"), QUESTION_FIELDS, {"id": "int"})
    rows = rows.select("path", "line_no", "num_lines", *QUESTION_FIELDS, "ds")
    rows.hint("rebalance", "ds").write.partitionBy("ds").parquet(f"{base}/questions")
    return spark.read.schema(rows.schema).parquet(f"{base}/questions")


def landing_warehouse_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per date: questions records in the landing area vs rows of the legacy warehouse.

    Both sides are tagged and grouped once by ``(ds, text, link, id)`` (NULLs
    group together), then reduced per date.
    """
    land = question_records_from_landing(read_table(spark, root, "landing_lines")).where(F.col("file_date").isNotNull())
    land = land.select(F.col("file_date").alias("ds"), "text", "link", "id", F.lit(1).alias("l"), F.lit(0).alias("w"))
    wh = warehouse_rows(spark, root).where(F.col("ds").isNotNull())
    wh = wh.select("ds", "text", "link", "id", F.lit(0).alias("l"), F.lit(1).alias("w"))
    per_rec = land.unionByName(wh).groupBy("ds", "text", "link", "id").agg(F.sum("l").alias("l"), F.sum("w").alias("w"))
    return per_rec.groupBy("ds").agg(
        F.sum("l").cast("bigint").alias("landing_rows"),
        F.sum("w").cast("bigint").alias("warehouse_rows"),
        F.count(F.when((F.col("l") > 0) & (F.col("w") == 0), 1)).alias("only_in_landing"),
        F.count(F.when((F.col("w") > 0) & (F.col("l") == 0), 1)).alias("only_in_warehouse"),
    )


# -- Reference SQL (DuckDB, tables as views) ----------------------------------

_FIELDS = """
SELECT path, line_no, line, string_split(line, chr(1)) AS f,
       regexp_extract(path, '(^|/)ds=([^/]*)(/|$)', 2) AS ds_label
FROM warehouse_lines"""

HIVE_TEXT_READ_SQL = f"""
WITH w AS ({_FIELDS})
SELECT path, line_no,
       NULLIF(f[1], '\\N') AS text, NULLIF(f[2], '\\N') AS link,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS id,
       ds_label,
       CASE WHEN regexp_full_match(ds_label, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(ds_label AS DATE) END AS ds
FROM w
"""

WAREHOUSE_DAMAGED_LINES_SQL = f"""
WITH w AS ({_FIELDS}),
p AS (
  SELECT path, line_no, CAST(len(f) AS INTEGER) AS num_fields,
         list_filter([CASE WHEN len(f) <> 3 THEN 'field_count' END,
                      CASE WHEN contains(line, chr(13)) THEN 'carriage_return' END,
                      CASE WHEN NOT coalesce(regexp_full_match(ds_label, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                AND TRY_CAST(ds_label AS DATE) IS NOT NULL, false) THEN 'bad_partition' END],
                     lambda x: x IS NOT NULL) AS problems
  FROM w)
SELECT * FROM p WHERE len(problems) > 0
"""

LEGACY_PARTITION_COUNTS_SQL = """
SELECT regexp_extract(path, '(^|/)ds=([^/]*)(/|$)', 2) AS ds, COUNT(*) AS num_rows FROM warehouse_lines GROUP BY 1
"""

LEGACY_WAREHOUSE_MIGRATION_SQL = f"""
SELECT text, link, id, ds FROM ({HIVE_TEXT_READ_SQL})
"""
