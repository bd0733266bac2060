"""Queries over the fixed-width tag count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sinks.warehouse import Warehouse, check_day
from quarry.sources.fixed_width import date_from_path, infer_types, numeric_fields, read_fixed_width
from quarry.sources.specs import load_layout, load_specs
from quarry.sources.tables import read_table
from quarry.workspace import new_workspace

TABLE = "tag_counts"


def _parsed(spark: SparkSession, root: str):
    specs = read_table(spark, root, "table_specs")
    layout = load_layout(specs, TABLE)
    lines = read_table(spark, root, "fixed_width_lines")
    parsed = read_fixed_width(lines, layout).withColumn("ds", date_from_path(F.col("path"), TABLE))
    return parsed, layout, specs


def fixed_width_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every tag count line cut by the spec and typed, with file, line number and date."""
    parsed, layout, _ = _parsed(spark, root)
    return parsed.select("path", "line_no", *[f.name for f in layout], "ds")


def fixed_width_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose integer or flag fields do not parse, naming the bad fields in spec order."""
    parsed, layout, _ = _parsed(spark, root)
    names = numeric_fields(layout)
    bad = F.filter(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return parsed.select("path", "line_no", "line", bad.alias("bad_fields")).where(F.size("bad_fields") > 0)


def fixed_width_type_inference(spark: SparkSession, root: str) -> DataFrame:
    """Each spec column's type inferred from the data (spec widths, names as written)."""
    specs = read_table(spark, root, "table_specs")
    layout = load_layout(specs, TABLE)
    return infer_types(read_table(spark, root, "fixed_width_lines"), layout)


def tag_count_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and tag: lines, total questions and watchers, active lines."""
    parsed, _, _ = _parsed(spark, root)
    rows = parsed.where(F.col("ds").isNotNull() & (F.col("tag") != ""))
    return rows.groupBy("ds", "tag").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.sum(F.col("questions").cast("bigint")).alias("questions_total"),
        F.sum(F.col("watchers").cast("bigint")).alias("watchers_total"),
        F.count(F.when(F.col("active"), 1)).alias("active_lines"),
    )


def fixed_width_load(spark: SparkSession, root: str, day: str = "2024-01-01") -> DataFrame:
    """Load one run date's tag count files into partition ``day`` of the tag_counts table."""
    d = check_day(day)
    parsed, layout, specs = _parsed(spark, root)
    seg = F.concat(F.lit(f"{TABLE}_"), F.lit(d.isoformat()), F.lit(".txt"))
    todays = parsed.where(F.array_contains(F.split(F.col("path"), "/"), seg))
    spec = load_specs(specs)[TABLE]
    wh = Warehouse(spark, new_workspace(spark, "fixed-width"))
    wh.ensure_table(spec, "keep")
    wh.overwrite_partition(todays.select(*spec.names), TABLE, d)
    return wh.scan(TABLE, d)


# -- Reference SQL (DuckDB, tables as views) ----------------------------------

_WS = "[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]"
_CUT = f"""
WITH l AS (
  SELECT path, line_no, line, regexp_replace(line, '{_WS}+$', '') AS b FROM fixed_width_lines),
s AS (
  SELECT path, line_no, line,
         regexp_replace(substring(b, 1, 24), '^{_WS}+|{_WS}+$', '', 'g') AS s_tag,
         regexp_replace(substring(b, 25, 1), '^{_WS}+|{_WS}+$', '', 'g') AS s_active,
         regexp_replace(substring(b, 26, 8), '^{_WS}+|{_WS}+$', '', 'g') AS s_questions,
         regexp_replace(substring(b, 34, 7), '^{_WS}+|{_WS}+$', '', 'g') AS s_watchers
  FROM l),
t AS (
  SELECT path, line_no, line, replace(s_tag, ',', '') AS tag,
         CASE WHEN regexp_full_match(s_active, '[+-]?[0-9]+') THEN TRY_CAST(s_active AS INTEGER) > 0 END AS active,
         CASE WHEN regexp_full_match(s_questions, '[+-]?[0-9]+') THEN TRY_CAST(s_questions AS INTEGER) END AS questions,
         CASE WHEN regexp_full_match(s_watchers, '[+-]?[0-9]+') THEN TRY_CAST(s_watchers AS INTEGER) END AS watchers,
         TRY_CAST(regexp_extract(path, '(^|/)tag_counts_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.txt(/|$)', 2) AS DATE) AS ds
  FROM s)"""

FIXED_WIDTH_PARSE_SQL = _CUT + """
SELECT path, line_no, tag, active, questions, watchers, ds FROM t
"""

FIXED_WIDTH_REJECTS_SQL = _CUT + """
SELECT path, line_no, line,
       list_filter([CASE WHEN active IS NULL THEN 'active' END, CASE WHEN questions IS NULL THEN 'questions' END,
                    CASE WHEN watchers IS NULL THEN 'watchers' END], lambda x: x IS NOT NULL) AS bad_fields
FROM t WHERE active IS NULL OR questions IS NULL OR watchers IS NULL
"""

TAG_COUNT_TOTALS_SQL = _CUT + """
SELECT ds, tag, COUNT(*) AS num_lines, SUM(CAST(questions AS BIGINT)) AS questions_total,
       SUM(CAST(watchers AS BIGINT)) AS watchers_total, COUNT(*) FILTER (WHERE active) AS active_lines
FROM t WHERE ds IS NOT NULL AND tag <> '' GROUP BY ds, tag
"""

_RAW = f"""
WITH l AS (
  SELECT regexp_replace(line, '{_WS}+$', '') AS b FROM fixed_width_lines
  WHERE NOT regexp_full_match(line, '{_WS}*')),
s AS (
  SELECT regexp_replace(substring(b, 1, 24), '^{_WS}+|{_WS}+$', '', 'g') AS c1,
         regexp_replace(substring(b, 25, 1), '^{_WS}+|{_WS}+$', '', 'g') AS c2,
         regexp_replace(substring(b, 26, 8), '^{_WS}+|{_WS}+$', '', 'g') AS c3,
         regexp_replace(substring(b, 34, 7), '^{_WS}+|{_WS}+$', '', 'g') AS c4
  FROM l)"""


def _infer_sql(col: str, name: str, position: int) -> str:
    missing = f"({col} = '' OR {col} = 'NA')"
    return f"""
SELECT '{name}' AS column_name, {position} AS position,
       CASE WHEN bool_and({missing} OR (regexp_full_match({col}, '[+-]?[0-9]+') AND TRY_CAST({col} AS BIGINT) IS NOT NULL)) IS NOT FALSE THEN 'bigint'
            WHEN bool_and({missing} OR regexp_full_match({col}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       COUNT(*) FILTER (WHERE {missing}) AS num_missing
FROM s"""


FIXED_WIDTH_TYPE_INFERENCE_SQL = _RAW + "\n" + "\nUNION ALL".join(
    _infer_sql(c, n, i + 1) for i, (c, n) in enumerate([("c1", "tag"), ("c2", "active"), ("c3", "questions"), ("c4", "watchers")])
) + "\n"
