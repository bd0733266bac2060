"""Landed answers beside the title their question had on the day they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.landing import answer_records
from quarry.sinks.warehouse import Warehouse
from quarry.sources.specs import TableSpec
from quarry.sources.tables import read_table
from quarry.workspace import durable, new_workspace

TITLED_ANSWERS = TableSpec(
    "titled_answers",
    (
        ("path", "string", None),
        ("line_no", "int", None),
        ("question_id", "int", None),
        ("link", "string", None),
        ("score", "int", None),
        ("accepted", "boolean", None),
        ("title", "string", None),
        ("version", "int", None),
    ),
)


def add_titles(answers: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``title`` and ``version`` to ``answers`` (``path``, ``line_no``, ``question_id``, ``ds``).

    They come from the row of ``history`` (``id``, ``version``, ``text``, ``valid_from``) that
    started last, but not after ``ds``; of several that started on one day the highest version
    counts.  Both are NULL where there is none.  Every answer stays one row.

    Versions meet each question and day once, not each answer, so a question with many of
    both makes no more rows.
    """
    asked = answers.where("question_id IS NOT NULL").select("question_id", "ds").distinct()
    versions = history.select(F.col("id").alias("question_id"), F.struct("valid_from", "version", "text").alias("title_version"))
    known = asked.join(versions, "question_id").where("title_version.valid_from <= ds")
    known = known.groupBy(F.col("question_id").cast("long").alias("title_key"), "ds").agg(F.max("title_version").alias("title_version"))
    # Answers without a question get keys beyond all ids, so that they don't meet in one task.
    spread = F.lit(1 << 40) + F.pmod(F.xxhash64("path", "line_no"), F.lit(1 << 20))
    keyed = answers.withColumn("title_key", F.coalesce(F.col("question_id").cast("long"), spread))
    titled = keyed.join(known, ["title_key", "ds"], "left")
    return titled.select(*answers.columns, F.col("title_version.text").alias("title"), F.col("title_version.version").alias("version"))


def answers_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed answers with their questions' titles of that day into a table by day."""
    answers = durable(answer_records(spark, root).select("path", "line_no", "ds", "question_id", "link", "score", "accepted"))
    warehouse = Warehouse(spark, new_workspace(spark, "titled-answers"))
    warehouse.ensure_table(TITLED_ANSWERS)
    staged = warehouse.stage_days(add_titles(answers, read_table(spark, root, "title_history")), TITLED_ANSWERS.table)
    warehouse.replace_days(TITLED_ANSWERS.table, staged, sorted(day for _, day in staged.counts))
    return warehouse.scan(TITLED_ANSWERS.table).select(*answers.columns, "title", "version")
