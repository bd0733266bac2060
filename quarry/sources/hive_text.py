"""Legacy Hive text warehouse: ``\\x01``-separated fields, ``\\N`` for NULL.

Lines arrive as ``(path, line)`` rows (one per physical line, as
``spark.read.text`` gives them).  There is no quoting; backslashes and
carriage returns are literal; a record broken by an embedded newline stays two
rows.  The partition value is the ``ds=`` directory segment of the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.values import parse_date, parse_int32

FIELD_SEP = "\x01"
NULL_MARK = "\\N"


def partition_label(path: Column) -> Column:
    """The text after ``ds=`` in the path's partition directory, as written."""
    return F.regexp_extract(path, r"(?:^|/)ds=([^/]*)(?:/|$)", 1)


def fields(line: Column) -> Column:
    return F.split(line, FIELD_SEP, -1)


def read_hive_text(lines: DataFrame, names: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Split each line into ``names`` (missing fields NULL, extra ignored),
    ``\\N`` as NULL, ints parsed strictly; adds ``ds_label`` and ``ds``."""
    types = types or {}
    parts = fields(F.col("line"))
    cols = []
    for i, n in enumerate(names):
        v = F.get(parts, i)
        v = F.when(v != F.lit(NULL_MARK), v)
        if types.get(n) == "int":
            v = parse_int32(v)
        cols.append(v.alias(n))
    label = partition_label(F.col("path"))
    return lines.select("*", *cols, label.alias("ds_label"), parse_date(label).alias("ds"))


def read_hive_text_files(spark: SparkSession, root: str, names: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Read a Hive text warehouse folder (``<root>/ds=<value>/part-*``) without
    a metastore: one row per physical line, split and typed as
    :func:`read_hive_text` does, with the partition from the directory name.
    Lines are split on ``\n`` only, so an embedded ``\r`` stays in its field.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )
    return read_hive_text(lines, names, types)


def join_split_records(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Records of three fields that newlines split over several lines, put together again.

    Each file's lines (``path``, ``line_no``, ``line``) are joined from the first one on until
    they hold two separators; the next line begins the next record.  Returns ``path``,
    ``line_no`` of the first line, ``num_lines``, the joined ``line``, and ``complete``,
    false for lines left at the end of a file without two separators.

    A line with two separators ends any record.  Between such lines, every second
    line with one separator does.  So a chunk of ``chunk_lines`` lines only has to know
    whether a separator is pending when it begins, which follows from one small row for
    each chunk before it: one huge file is spread over many tasks.
    """
    marks = F.least(F.size(fields(F.col("line"))) - 1, F.lit(2))
    chunk = F.floor(F.col("line_no") / chunk_lines).alias("chunk")
    so_far = Window.partitionBy("path", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.select("path", "line_no", "line", chunk, marks.alias("marks"))
    counted = counted.withColumn("ones", F.count(F.when(F.col("marks") == 1, 1)).over(so_far))
    counted = counted.withColumn("settled", F.max(F.when(F.col("marks") == 2, F.col("ones"))).over(so_far))
    counted = counted.withColumn("open", F.col("ones") - F.coalesce("settled", F.lit(0)))

    def ends(pending: Column) -> Column:
        """1 for a line that ends a record, if ``pending`` separators were open before the chunk."""
        since = F.col("open") + F.when(F.col("settled").isNull(), pending).otherwise(0)
        return ((F.col("marks") == 2) | (F.col("marks") == 1) & (since % 2 == 0)).cast("bigint")

    before = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = counted.groupBy("path", "chunk").agg(
        F.max_by("open", "line_no").alias("left_open"),
        F.max("settled").isNotNull().alias("settles"),
        F.sum(ends(F.lit(0))).alias("ends_0"),
        F.sum(ends(F.lit(1))).alias("ends_1"),
    )
    chunks = chunks.withColumn("opened", F.coalesce(F.sum("left_open").over(before), F.lit(0)))
    chunks = chunks.withColumn("closed", F.coalesce(F.max(F.when(F.col("settles"), F.col("opened"))).over(before), F.lit(0)))
    chunks = chunks.withColumn("pending", (F.col("opened") - F.col("closed")) % 2)
    ended = F.sum(F.when(F.col("pending") == 0, F.col("ends_0")).otherwise(F.col("ends_1"))).over(before)
    known = chunks.select("path", "chunk", "pending", F.coalesce(ended, F.lit(0)).alias("ended"))

    placed = counted.join(known, ["path", "chunk"]).withColumn("ends", ends(F.col("pending")))
    placed = placed.withColumn("record", F.col("ended") + F.sum("ends").over(so_far) - F.col("ends"))
    return placed.groupBy("path", "record").agg(
        F.min("line_no").alias("line_no"),
        F.count(F.lit(1)).cast("int").alias("num_lines"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n").alias("line"),
        (F.sum("ends") > 0).alias("complete"),
    ).drop("record")
