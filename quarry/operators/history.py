"""Current-state and history tables of question records.

``merge_latest`` folds new records into a current-state table keyed by
question id with one aggregation (``max_by`` on the ordering key), so a merge
is idempotent and the order in which days are merged does not matter: the
record with the greatest (day, emitted_at, event_id) always wins.

``title_versions`` turns the records of each id, in order, into title
versions: a version starts at the first record and at every record whose
title differs from the previous record's.  It works on global positions
instead of a per-id window, so a hot id does not land in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import durable

STATE_COLUMNS = ["id", "text", "link", "first_ds", "last_ds", "last_emitted_at", "last_event_id"]


def merge_latest(state: DataFrame | None, records: DataFrame) -> DataFrame:
    """New state after merging ``records`` (qid, text, link, day, emitted_at, event_id).

    The state keeps the winner's ordering key (``last_ds``,
    ``last_emitted_at``, ``last_event_id``) so later merges compare exactly.
    """
    incoming = records.select(
        F.col("qid").alias("id"),
        "text",
        "link",
        F.col("day").alias("first_ds"),
        F.col("day").alias("last_ds"),
        F.col("emitted_at").alias("last_emitted_at"),
        F.col("event_id").alias("last_event_id"),
    )
    rows = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    order = F.struct("last_ds", "last_emitted_at", "last_event_id")
    win = F.max_by(F.struct("text", "link", "last_ds", "last_emitted_at", "last_event_id"), order)
    agg = rows.groupBy("id").agg(win.alias("w"), F.min("first_ds").alias("first_ds"))
    return agg.select("id", "w.text", "w.link", "first_ds", "w.last_ds", "w.last_emitted_at", "w.last_event_id")


def with_sequence(df: DataFrame, order_by: list[str], name: str = "idx") -> DataFrame:
    """Adds ``name``: a consecutive 0-based position in the global order of ``order_by``.

    A global sort range-partitions the rows, so no key needs to fit in one
    task; ``monotonically_increasing_id`` then numbers rows within each
    sorted partition, and a table of per-partition row counts (one row per
    partition, broadcast) turns that into consecutive positions.  The sorted
    rows are written under the checkpoint directory once, so the ids are
    fixed.
    """
    ranked = durable(df.orderBy(*order_by).withColumn("_m", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_m"), 33)
    keyed = ranked.withColumn("_p", part).withColumn("_l", F.col("_m") - F.shiftleft(F.col("_p"), 33))
    counts = keyed.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = keyed.join(F.broadcast(offsets), "_p").withColumn(name, F.col("_off") + F.col("_l"))
    return out.drop("_m", "_p", "_l", "_off")


def title_versions(records: DataFrame, order_by: Sequence[str] = ("day", "emitted_at", "event_id")) -> DataFrame:
    """Title versions per id from records (qid, day, text and the columns of ``order_by``).

    Output: ``id``, ``version``, ``text``, ``valid_from``, ``valid_to`` (the
    next version's start, NULL for the last), ``is_current``.

    Records get consecutive positions in the order of qid and ``order_by``; a record starts a version when the record just before it belongs
    to another id or has another title.  Both lookups are equi-joins on
    positions, so one id with a large share of the records is spread like
    any other; the only join on ``qid`` pairs each version with its id's
    first one (one row per id), which adaptive execution splits when skewed.
    """
    order = ["qid", *order_by]
    seq = with_sequence(records.select(*dict.fromkeys([*order, "day", "text"])), order)
    prev = seq.select((F.col("idx") + 1).alias("idx"), F.col("qid").alias("_pq"), F.col("text").alias("_pt"))
    marked = seq.join(prev, "idx", "left")
    is_start = F.col("_pq").isNull() | (F.col("_pq") != F.col("qid")) | ~F.col("_pt").eqNullSafe(F.col("text"))
    starts = marked.where(is_start).select("qid", "text", "day", "idx")
    sseq = with_sequence(starts, ["idx"], name="sidx")
    first = sseq.groupBy("qid").agg(F.min("sidx").alias("_first"))
    nxt = sseq.select((F.col("sidx") - 1).alias("sidx"), F.col("qid").alias("_nq"), F.col("day").alias("_nday"))
    out = sseq.join(first, "qid").join(nxt, "sidx", "left")
    valid_to = F.when(F.col("_nq") == F.col("qid"), F.col("_nday"))
    return out.select(
        F.col("qid").alias("id"),
        (F.col("sidx") - F.col("_first") + 1).cast("int").alias("version"),
        "text",
        F.col("day").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def merge_day_versions(history: DataFrame, records: DataFrame, day: dt.date) -> DataFrame:
    """A title history after merging the records of one day.

    ``history`` is in the form that :func:`title_versions` gives; ``records`` has qid,
    emitted_at, event_id and text.  For each id with new records, its versions from
    before ``day``, the new records, and its versions from after ``day`` are lined up
    and numbered anew, without titles equal to the one before.  Versions dated
    ``day`` come from an earlier merge of that day and are replaced, so a merge can run
    again.  Other ids keep their rows.  Repeated deliveries of an event count once.
    """
    touched = records.select(F.col("qid").alias("id")).distinct()
    start = F.col("valid_from")
    old = history.join(touched, "id", "left_semi").where(start != F.lit(day))
    old = old.select(
        F.col("id").alias("qid"),
        start.alias("day"),
        F.when(start < F.lit(day), 0).otherwise(2).alias("part"),
        F.col("version").alias("place"),
        F.lit(None).cast("timestamp").alias("emitted_at"),
        F.lit(None).cast("bigint").alias("event_id"),
        "text",
    )
    new = records.dropDuplicates(["event_id"]).select(
        F.col("qid").cast("bigint").alias("qid"), F.lit(day).alias("day"), F.lit(1).alias("part"), F.lit(0).alias("place"), "emitted_at", "event_id", "text"
    )
    versions = title_versions(old.unionByName(new), ("part", "place", "emitted_at", "event_id"))
    return history.join(touched, "id", "left_anti").select(*versions.columns).unionByName(versions)
