"""Question tables built from the item stream: current state, title history, new questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.values import fit_int32
from quarry.operators.history import merge_day_versions, merge_latest, title_versions
from quarry.plans.items import new_question_records, question_records
from quarry.sinks.buckets import BucketedTable
from quarry.sinks.warehouse import Warehouse, check_day
from quarry.sources.specs import TableSpec
from quarry.sources.tables import read_table
from quarry.workspace import new_workspace

# New questions are kept whole, so text and link have no width limit here.
NEW_QUESTIONS = TableSpec("new_questions", (("id", "int", None), ("text", "string", None), ("link", "string", None)))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return question_records(spark, root).select("event_id", "qid", "text", "link", "day", "emitted_at")


class StateTable:
    """The latest record of every question, in buckets of ids.

    A merge reads and rewrites only the buckets that its records fall in, so a later
    job goes on where an earlier one stopped.  One job at a time may merge.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = BucketedTable(spark, location, "id")

    def merge(self, records: DataFrame) -> DataFrame | None:
        touched = self.table.touched(records, "qid")
        self.table.replace(merge_latest(self.table.read(touched), records), touched)
        return self.table.read()


def question_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every day's records into a current-state table keyed by question id."""
    table = StateTable(spark, new_workspace(spark, "question-state"))
    state = table.merge(_records(spark, root))
    if state is None:
        return spark.createDataFrame([], "id int, text string, link string, first_ds date, last_ds date")
    return state.select("id", "text", "link", "first_ds", "last_ds")


class TitleHistory:
    """A persistent title-history table and the records behind it, in buckets of ids.

    Each merge reads and rewrites only the buckets that its records fall in: first the
    records (one per event), then the versions that follow from them.  Merging the
    same records again changes nothing, and merging days in any order gives the same
    table.  If a merge fails, run it again before the next one.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.records = BucketedTable(spark, f"{location.rstrip('/')}/records", "qid")
        self.versions = BucketedTable(spark, f"{location.rstrip('/')}/versions", "id")

    def merge(self, new: DataFrame) -> DataFrame | None:
        """Merge records (event_id, qid, day, emitted_at, text) and return the new history."""
        new = new.select("event_id", "qid", "day", "emitted_at", "text")
        touched = self.records.touched(new)
        old = self.records.read(touched)
        self.records.replace((new if old is None else old.unionByName(new)).dropDuplicates(["event_id"]), touched)
        if touched:
            self.versions.replace(title_versions(self.records.read(touched)), touched)
        return self.versions.read()


def merge_question_day(table: BucketedTable, records: DataFrame, day: dt.date) -> None:
    """Merge one day's records into a stored title history (see :func:`merge_day_versions`).

    Only buckets with ids of that day are read and written.
    """
    touched = table.touched(records, "qid")
    history = table.read(touched)
    if history is None:
        versions = title_versions(records.withColumn("day", F.lit(day)).dropDuplicates(["event_id"]))
    else:
        versions = merge_day_versions(history, records, day)
    table.replace(versions, touched)


def question_history_merge(spark: SparkSession, root: str, day: str = "2024-01-01") -> DataFrame:
    """The stored title history after merging one day's items into it."""
    d = check_day(day)
    table = BucketedTable(spark, new_workspace(spark, "title-history"), "id")
    table.replace(read_table(spark, root, "title_history"))
    items = read_table(spark, root, "item_events").where((F.col("ds") == F.lit(d.isoformat())) & F.col("text").isNotNull())
    records = items.select(fit_int32("id").alias("qid"), "emitted_at", "event_id", "text").where("qid IS NOT NULL")
    merge_question_day(table, records, d)
    columns = ["id", "version", "text", "valid_from", "valid_to", "is_current"]
    merged = table.read()
    return merged.select(columns) if merged else read_table(spark, root, "title_history").select(columns)


def question_history(spark: SparkSession, root: str) -> DataFrame:
    """Title versions of each question with the dates each was valid.

    The records are merged into a persistent history table (see
    :class:`TitleHistory`); the result is the table after the merge.
    """
    rec = question_records(spark, root).where(F.col("text").isNotNull())
    table = TitleHistory(spark, new_workspace(spark, "question-history"))
    history = table.merge(rec)
    if history is None:
        return spark.createDataFrame([], "id int, version int, text string, valid_from date, valid_to date, is_current boolean")
    return history


def new_questions(spark: SparkSession, root: str, day: str = "2024-01-01") -> DataFrame:
    """Questions first seen on ``day``: appended to that day's partition and returned."""
    d = check_day(day)
    fresh = new_question_records(_records(spark, root), d)
    wh = Warehouse(spark, new_workspace(spark, "new-questions"))
    wh.ensure_table(NEW_QUESTIONS)
    wh.append_partition(fresh, "new_questions", d)
    return wh.scan("new_questions", d).select("id", "text", "link")


# -- Reference SQL (DuckDB, tables as views) ----------------------------------

_QUESTION_RECORDS = """
rec AS (
  SELECT event_id, CAST(id AS INTEGER) AS qid, text, link, emitted_at, d AS day
  FROM (SELECT *, CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ds AS DATE) END AS d
        FROM item_events)
  WHERE d IS NOT NULL AND id BETWEEN -2147483648 AND 2147483647
)"""

QUESTION_UPSERT_SQL = f"""
WITH {_QUESTION_RECORDS},
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY day DESC, emitted_at DESC, event_id DESC) AS rn,
             min(day) OVER (PARTITION BY qid) AS first_ds FROM rec)
SELECT qid AS id, text, link, first_ds, day AS last_ds FROM r WHERE rn = 1
"""

NEW_QUESTIONS_SQL = f"""
WITH {_QUESTION_RECORDS},
today AS (SELECT * FROM rec WHERE day = DATE '2024-01-01'
          AND qid NOT IN (SELECT qid FROM rec WHERE day < DATE '2024-01-01')),
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY emitted_at DESC, event_id DESC) AS rn FROM today)
SELECT qid AS id, text, link FROM r WHERE rn = 1
"""

QUESTION_HISTORY_SQL = f"""
WITH {_QUESTION_RECORDS},
r AS (SELECT DISTINCT event_id, qid, text, emitted_at, day FROM rec WHERE text IS NOT NULL),
o AS (SELECT *, lag(text) OVER (PARTITION BY qid ORDER BY day, emitted_at, event_id) AS prev FROM r),
s AS (SELECT * FROM o WHERE prev IS NULL OR prev <> text),
v AS (SELECT qid, text, day,
             CAST(row_number() OVER (PARTITION BY qid ORDER BY day, emitted_at, event_id) AS INTEGER) AS version,
             lead(day) OVER (PARTITION BY qid ORDER BY day, emitted_at, event_id) AS valid_to
      FROM s)
SELECT qid AS id, version, text, day AS valid_from, valid_to, valid_to IS NULL AS is_current FROM v
"""
