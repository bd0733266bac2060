"""Reports over the crawler's item stream (``item_events``).

Redelivered events are identical copies sharing an ``event_id``; reports that
count items count each ``event_id`` once, reports that mirror the table's load
check count every delivery.  Aggregations are single ``groupBy`` stages with
map-side partial aggregation, so a hot host or day is pre-reduced before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text_keys import title_key
from quarry.functions.values import fit_int32, is_blank, parse_date, seconds_since_utc_midnight, utc_date
from quarry.sources.tables import read_table


def valid_day_items(spark: SparkSession, root: str) -> DataFrame:
    """``item_events`` with ``day`` = ds as a strict date, rows with an invalid ds removed."""
    ev = read_table(spark, root, "item_events")
    return ev.withColumn("day", parse_date("ds")).where(F.col("day").isNotNull())


def question_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with a valid ds and an id within int: ``qid`` int, ``day`` date."""
    ev = valid_day_items(spark, root)
    return ev.withColumn("qid", fit_int32("id")).where(F.col("qid").isNotNull())


def _once(df: DataFrame) -> DataFrame:
    """One row per event_id (redeliveries are identical copies)."""
    return df.dropDuplicates(["event_id"])


def _check_date(d: str) -> dt.date:
    return dt.date.fromisoformat(d)


def host_daily_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items (each event once) and distinct question ids per host and run date."""
    ev = _once(valid_day_items(spark, root).select("event_id", "host", "day", "id"))
    return ev.groupBy("host", F.col("day").alias("ds")).agg(
        F.count(F.lit(1)).alias("num_items"), F.count_distinct("id").alias("num_distinct_ids")
    )


def top_hosts_by_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most items (each event once), ranked."""
    ev = _once(read_table(spark, root, "item_events").select("event_id", "host"))
    counts = ev.groupBy("host").agg(F.count(F.lit(1)).alias("num_items"))
    top = counts.orderBy(F.desc("num_items"), F.asc("host")).limit(k)
    w = Window.orderBy(F.desc("num_items"), F.asc("host"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "host", "num_items")


def untitled_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items per host and run date, and those whose title is NULL, empty or blank."""
    ev = _once(valid_day_items(spark, root).select("event_id", "host", "day", "text"))
    return ev.groupBy("host", F.col("day").alias("ds")).agg(
        F.count(F.lit(1)).alias("num_items"),
        F.count(F.when(is_blank("text"), 1)).alias("num_untitled"),
    )


def daily_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per valid run date, every delivery counted (the load check)."""
    ev = valid_day_items(spark, root)
    return ev.groupBy(F.col("day").alias("ds")).agg(F.count(F.lit(1)).alias("num_rows"))


def day_row_count(spark: SparkSession, root: str, day: str = "2024-01-01") -> DataFrame:
    """Rows whose ds equals ``day``; exactly one row, 0 for an empty day."""
    d = _check_date(day)
    ev = read_table(spark, root, "item_events").where(F.col("ds") == F.lit(d.isoformat()))
    return ev.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(d).alias("ds"), "num_rows")


def duplicate_rate_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: deliveries, rows with an id, distinct ids and the repeat share."""
    ev = valid_day_items(spark, root)
    agg = ev.groupBy(F.col("day").alias("ds")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count("id").alias("num_with_id"),
        F.count_distinct("id").alias("num_distinct_ids"),
    )
    share = F.when(F.col("num_with_id") > 0, 1 - F.col("num_distinct_ids") / F.col("num_with_id"))
    return agg.withColumn("repeat_share", share.cast("double"))


def late_item_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: items, items emitted a day or more later, and the greatest lag in days."""
    ev = _once(valid_day_items(spark, root).select("event_id", "day", "emitted_at"))
    lag = F.datediff(utc_date("emitted_at"), F.col("day"))
    return (
        ev.withColumn("lag", lag)
        .groupBy(F.col("day").alias("ds"))
        .agg(
            F.count(F.lit(1)).alias("num_items"),
            F.count(F.when(F.col("lag") >= 1, 1)).alias("num_late"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def ingest_lag_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of emission lag (seconds after the run date's midnight UTC).

    ``percentile_approx`` keeps a bounded-size sketch per day; its rank error
    is at most ``1 / accuracy`` of the day's rows.
    """
    ev = _once(valid_day_items(spark, root).select("event_id", "day", "emitted_at"))
    lag = seconds_since_utc_midnight("emitted_at", "day")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = ev.groupBy(F.col("day").alias("ds")).agg(q.alias("q"))
    return out.select("ds", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50_s", "p95_s", "p99_s"])])


def daily_id_sketches(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of question ids per run date (``ds``, ``sketch``)."""
    ev = valid_day_items(spark, root).where(F.col("id").isNotNull())
    return ev.groupBy(F.col("day").alias("ds")).agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))


def approx_distinct_questions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct question ids per run date from HLL sketches (about 0.8% error)."""
    sk = daily_id_sketches(spark, root)
    return sk.select("ds", F.hll_sketch_estimate("sketch").cast("double").alias("approx_ids"))


def approx_distinct_over_range(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated distinct ids over ``start..end`` by merging the daily sketches."""
    s, e = _check_date(start), _check_date(end)
    part = sketches.where(F.col("ds").between(F.lit(s), F.lit(e)))
    return part.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_ids"))


def approx_distinct_questions_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct question ids over every valid run date, from the
    daily sketches merged (no second pass over the items).

    One row: ``first_ds``, ``last_ds``, ``num_days`` and ``approx_ids``.
    """
    sk = daily_id_sketches(spark, root)
    return sk.agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("num_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_ids"),
    )


def latest_records(records: DataFrame) -> DataFrame:
    """One record per ``qid``: greatest day, then emitted_at, then event_id."""
    order = F.struct("day", "emitted_at", "event_id")
    best = F.max_by(F.struct("text", "link", "day"), order)
    return records.groupBy("qid").agg(best.alias("b"))


def latest_per_question(spark: SparkSession, root: str) -> DataFrame:
    """One record per question id: the latest by run date, then emission time."""
    best = latest_records(question_records(spark, root))
    return best.select(F.col("qid").alias("id"), "b.text", "b.link", F.col("b.day").alias("ds"))


def new_question_records(records: DataFrame, day: dt.date) -> DataFrame:
    """Ids with a record on ``day`` and none before it, with their latest record of ``day``."""
    earlier = records.where(F.col("day") < F.lit(day)).select("qid").distinct()
    today = records.where(F.col("day") == F.lit(day))
    fresh = today.join(earlier, "qid", "left_anti")
    best = F.max_by(F.struct("text", "link"), F.struct("emitted_at", "event_id"))
    return fresh.groupBy("qid").agg(best.alias("b")).select(
        F.col("qid").alias("id"), "b.text", "b.link"
    )


def daily_new_questions(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: ids seen, ids seen for the first time, ids seen before."""
    pairs = question_records(spark, root).select("qid", "day").distinct()
    first = pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("qid")))
    agg = first.groupBy(F.col("day").alias("ds")).agg(
        F.count(F.lit(1)).alias("num_ids"),
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("num_new"),
    )
    return agg.withColumn("num_seen_before", F.col("num_ids") - F.col("num_new"))


def question_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per question id: first and last run date, days seen and records (events)."""
    rec = question_records(spark, root)
    return rec.groupBy(F.col("qid").alias("id")).agg(
        F.min("day").alias("first_ds"),
        F.max("day").alias("last_ds"),
        F.count_distinct("day").alias("num_days"),
        F.count_distinct("event_id").alias("num_records"),
    )


def question_versions(spark: SparkSession, root: str) -> DataFrame:
    """Questions recorded with two or more distinct titles (exact comparison)."""
    rec = _once(question_records(spark, root).where(F.col("text").isNotNull()).select("event_id", "qid", "day", "text"))
    agg = rec.groupBy(F.col("qid").alias("id")).agg(
        F.count_distinct("text").alias("num_titles"),
        F.count(F.lit(1)).alias("num_records"),
        F.min("day").alias("first_ds"),
        F.max("day").alias("last_ds"),
    )
    return agg.where(F.col("num_titles") >= 2)


def same_title_questions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct question ids whose normalised titles are equal.

    (key, id) pairs are deduplicated before grouping, so each group holds at
    most one entry per distinct id.
    """
    rec = question_records(spark, root).where(F.col("text").isNotNull())
    texts = rec.select("qid", "text").distinct()
    keyed = texts.select("qid", title_key(F.col("text")).alias("title_key")).where(F.col("title_key") != "")
    pairs = keyed.distinct()
    agg = pairs.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("num_ids"), F.array_sort(F.collect_list("qid")).alias("ids")
    )
    return agg.where(F.col("num_ids") >= 2)


def question_id_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every item with the integer id its link carries (NULL when none)."""
    from quarry.operators.anchors import extract_id

    ev = read_table(spark, root, "item_events")
    return ev.select("event_id", "link", extract_id("link").alias("link_id"))


# -- Reference SQL (DuckDB, tables as views; session time zone UTC) -----------

_VALID_DAY = "CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ds AS DATE) END"

HOST_DAILY_ITEM_COUNTS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, host, ds, id FROM item_events),
v AS (SELECT *, {_VALID_DAY} AS d FROM ev)
SELECT host, d AS ds, COUNT(*) AS num_items, COUNT(DISTINCT id) AS num_distinct_ids
FROM v WHERE d IS NOT NULL GROUP BY host, d
"""

TOP_HOSTS_BY_ITEMS_SQL = """
WITH c AS (SELECT host, COUNT(DISTINCT event_id) AS num_items FROM item_events GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY num_items DESC, host ASC) AS INTEGER) AS rank, host, num_items
FROM c ORDER BY rank LIMIT 10
"""

UNTITLED_ITEM_COUNTS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, host, ds, text FROM item_events),
v AS (SELECT *, {_VALID_DAY} AS d FROM ev)
SELECT host, d AS ds, COUNT(*) AS num_items,
       COUNT(*) FILTER (WHERE text IS NULL OR regexp_full_match(text, '[\\t\\n\\x{{0b}}\\f\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]*')) AS num_untitled
FROM v WHERE d IS NOT NULL GROUP BY host, d
"""

DAILY_ROW_COUNTS_SQL = f"""
SELECT d AS ds, COUNT(*) AS num_rows FROM (SELECT {_VALID_DAY} AS d FROM item_events) WHERE d IS NOT NULL GROUP BY d
"""

DAY_ROW_COUNT_SQL = """
SELECT DATE '2024-01-01' AS ds, COUNT(*) AS num_rows FROM item_events WHERE ds = '2024-01-01'
"""

DUPLICATE_RATE_PER_DAY_SQL = f"""
WITH v AS (SELECT id, {_VALID_DAY} AS d FROM item_events)
SELECT d AS ds, COUNT(*) AS num_rows, COUNT(id) AS num_with_id, COUNT(DISTINCT id) AS num_distinct_ids,
       CASE WHEN COUNT(id) > 0 THEN 1 - COUNT(DISTINCT id) / COUNT(id) END AS repeat_share
FROM v WHERE d IS NOT NULL GROUP BY d
"""

LATE_ITEM_REPORT_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, ds, emitted_at FROM item_events),
v AS (SELECT {_VALID_DAY} AS d, CAST(emitted_at AS DATE) AS e FROM ev)
SELECT d AS ds, COUNT(*) AS num_items, COUNT(*) FILTER (WHERE e - d >= 1) AS num_late,
       CAST(MAX(e - d) AS INTEGER) AS max_lag_days
FROM v WHERE d IS NOT NULL GROUP BY d
"""

_RECORDS = f"""
rec AS (
  SELECT event_id, CAST(id AS INTEGER) AS qid, text, link, emitted_at, d AS day
  FROM (SELECT *, {_VALID_DAY} AS d FROM item_events)
  WHERE d IS NOT NULL AND id BETWEEN -2147483648 AND 2147483647
)"""

LATEST_PER_QUESTION_SQL = f"""
WITH {_RECORDS},
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY day DESC, emitted_at DESC, event_id DESC) AS rn FROM rec)
SELECT qid AS id, text, link, day AS ds FROM r WHERE rn = 1
"""

DAILY_NEW_QUESTIONS_SQL = f"""
WITH {_RECORDS},
p AS (SELECT DISTINCT qid, day FROM rec),
f AS (SELECT qid, MIN(day) AS first_day FROM p GROUP BY qid)
SELECT p.day AS ds, COUNT(*) AS num_ids, COUNT(*) FILTER (WHERE p.day = f.first_day) AS num_new,
       COUNT(*) FILTER (WHERE p.day > f.first_day) AS num_seen_before
FROM p JOIN f USING (qid) GROUP BY p.day
"""

QUESTION_FIRST_LAST_SEEN_SQL = f"""
WITH {_RECORDS}
SELECT qid AS id, MIN(day) AS first_ds, MAX(day) AS last_ds, COUNT(DISTINCT day) AS num_days,
       COUNT(DISTINCT event_id) AS num_records
FROM rec GROUP BY qid
"""

QUESTION_VERSIONS_SQL = f"""
WITH {_RECORDS},
r AS (SELECT DISTINCT event_id, qid, text, day FROM rec WHERE text IS NOT NULL)
SELECT qid AS id, COUNT(DISTINCT text) AS num_titles, COUNT(*) AS num_records, MIN(day) AS first_ds, MAX(day) AS last_ds
FROM r GROUP BY qid HAVING COUNT(DISTINCT text) >= 2
"""

QUESTION_ID_EXTRACT_SQL = """
SELECT event_id, link,
       CASE WHEN regexp_extract(link, '^/questions/([0-9]+)/', 1) <> ''
            THEN TRY_CAST(regexp_extract(link, '^/questions/([0-9]+)/', 1) AS INTEGER) END AS link_id
FROM item_events
"""
