"""Tags of listed questions, and how their share changes from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.values import parse_date
from quarry.operators.anchors import extract_id, first_value, page_blocks
from quarry.sinks.warehouse import Warehouse
from quarry.sources.specs import TableSpec
from quarry.sources.tables import read_table
from quarry.workspace import new_workspace

QUESTION_TAGS = TableSpec("question_tags", (("id", "int", None), ("tag", "string", None)))


def listed_tags(pages: DataFrame) -> DataFrame:
    """Distinct ``ds``, ``id`` and ``tag`` of the question summaries on listing pages.

    A summary is a ``div`` of class ``s-post-summary``, up to its own closing tag.  Its
    question is that of its first ``s-link`` anchor; a summary without an id is left
    out.  A question without tags has one row with a NULL tag.
    """
    read = pages.withColumn("ds", parse_date("ds")).where("http_status = 200 AND html IS NOT NULL AND ds IS NOT NULL")
    blocks = read.select("ds", F.explode(page_blocks(F.col("html"), "div", "s-post-summary")).alias("anchors"))
    of_class = lambda name: F.filter("anchors", lambda a: a["class"] == name)
    tags = F.filter(F.transform(of_class("post-tag"), lambda a: first_value(a["texts"])), lambda t: t.isNotNull())
    found = blocks.select("ds", extract_id(F.get(of_class("s-link"), 0)["href"]).alias("id"), tags.alias("tags"))
    rows = found.where("id IS NOT NULL").select("ds", "id", F.explode_outer("tags").alias("tag"))
    # One question may be listed with tags on one page and without on another.
    return rows.distinct()


def week_before(seen: DataFrame, keys: list[str]) -> DataFrame:
    """For each day, the distinct ids of ``seen`` (``ds``, ``id``, ``keys``) over the seven
    calendar days before it: ``ds``, ``keys`` and ``before``.

    An id counts for the seven days after each day it was seen on, or until it is seen
    again, so it never counts twice and no distinct count is needed.
    """
    again = F.lead("ds").over(Window.partitionBy("id", *keys).orderBy("ds"))
    until = F.least(F.date_add("ds", 7), again)
    spans = seen.select("ds", "id", *keys).distinct().withColumn("until", until)
    days = spans.select(F.explode(F.sequence(F.date_add("ds", 1), "until")).alias("ds"), *keys)
    return days.groupBy("ds", *keys).agg(F.count(F.lit(1)).alias("before"))


def tag_shares(seen: DataFrame) -> DataFrame:
    """Per day and tag: questions with the tag, their share of the day's questions, and the
    share over the seven calendar days before.

    The earlier share is 0 for a tag that is new, and NULL after a week without questions.
    """
    tagged = seen.where("tag IS NOT NULL")
    counts = tagged.groupBy("ds", "tag").agg(F.count_distinct("id").alias("num_questions"))
    questions = seen.groupBy("ds").agg(F.count_distinct("id").alias("all_questions"))
    all_before = week_before(seen, []).withColumnRenamed("before", "all_before")
    shares = counts.join(questions, "ds").join(all_before, "ds", "left").join(week_before(tagged, ["tag"]), ["ds", "tag"], "left")
    return shares.select(
        "ds",
        "tag",
        "num_questions",
        (F.col("num_questions") / F.col("all_questions")).alias("share"),
        (F.when(F.col("all_before").isNotNull(), F.coalesce("before", F.lit(0))) / F.col("all_before")).alias("prev_share"),
    )


def tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Load the tags of listed questions into a table by day; compare each tag with the week before."""
    warehouse = Warehouse(spark, new_workspace(spark, "question-tags"))
    warehouse.ensure_table(QUESTION_TAGS)
    staged = warehouse.stage_days(listed_tags(read_table(spark, root, "listing_pages")), "question_tags")
    warehouse.replace_days("question_tags", staged, sorted(day for _, day in staged.counts))
    return tag_shares(warehouse.scan("question_tags"))
