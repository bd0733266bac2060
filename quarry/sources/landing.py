"""JSON Lines landing area: file discovery and record parsing.

A landing file is named ``<table>_<yyyy-mm-dd>.json`` (a directory of part
files with that name, or a single file); table and run date exist only in the
name.  Lines arrive as rows ``(path, line_no, line)``: from a stored table, or
from files with :func:`read_lines`.

Lines are read by Python's ``json`` module in an Arrow UDF, because Spark's JSON
reader accepts trailing garbage, single quotes and unquoted ``NaN``, and writes
numbers and nested values anew instead of keeping their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import workers
from quarry.functions.values import parse_date

# <table>_<dddd-dd-dd>.json: the table is word characters (underscores allowed).
LANDING_NAME = r"^(\w+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical lines of text files as ``(path, line)`` rows (file path from metadata)."""
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def discover_paths(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Landing files under ``root`` (part files of ``<table>_<date>.json``
    folders, or single files of that name) with table and date.

    Only file paths are listed (the ``binaryFile`` source with its content
    column pruned); nothing is read.  Zero-byte files are not listed, so a
    day whose only file is empty is not seen (and its partition is left as
    it is); clearing a day takes an explicit overwrite.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    )
    return discover_files(listing, day)


def read_json_lines(
    spark: SparkSession, paths: str | list[str], spec=None, view: str | None = None
) -> DataFrame:
    """Records of JSON Lines files: lines that are exactly one JSON object.

    Without ``spec`` the result has ``path`` and a string map ``fields``;
    with one, the spec's columns are taken by name and cast (NULL when not
    castable).  ``view`` registers the result as a temporary view.
    """
    from quarry.operators.conform import conform_fields

    recs = parse_records(read_lines(spark, paths))
    out = recs.select("path", "fields") if spec is None else conform_fields(recs, spec).select("path", *spec.names)
    if view:
        out.createOrReplaceTempView(view)
    return out


def file_name(path: Column) -> Column:
    """First path segment that ends in ``.json``."""
    return F.get(F.filter(F.split(path, "/"), lambda s: s.endswith(".json")), 0)


def with_landing_name(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Adds ``table_name``, ``file_label`` (date text) and ``file_date`` (date or NULL).

    Rows whose name has no ``<table>_<dddd-dd-dd>.json`` form get NULL
    ``table_name``.
    """
    name = file_name(F.col(path_col))
    t = F.regexp_extract(name, LANDING_NAME, 1)
    x = F.regexp_extract(name, LANDING_NAME, 2)
    return df.select(
        "*",
        F.when(t != "", t).alias("table_name"),
        F.when(t != "", x).alias("file_label"),
        F.when(t != "", parse_date(x)).alias("file_date"),
    )


def discover_files(lines: DataFrame, day: str | None = None) -> DataFrame:
    """Landing files (distinct paths) with the table and date their names carry.

    Names without a ``<table>_<date>`` form are ignored.  With ``day``, only
    files whose date text equals it.
    """
    files = with_landing_name(lines.select("path").distinct()).where(F.col("table_name").isNotNull())
    if day is not None:
        files = files.where(F.col("file_label") == F.lit(day))
    return files.select("path", "table_name", "file_date", "file_label")


def match_specs(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Pairs each file with ``specs/<table>.csv`` when that spec exists, else NULL.

    The spec side is one row per spec file; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    spec_paths = specs.select(F.col("spec_path")).distinct()
    want = F.concat(F.lit("specs/"), F.col("table_name"), F.lit(".csv"))
    f = files.withColumn("_want", want)
    joined = f.join(spec_paths, f["_want"] == spec_paths["spec_path"], "left")
    return joined.drop("_want")


_CONTENT = T.StructType().add("problem", T.StringType()).add("fields", T.MapType(T.StringType(), T.StringType()))
_content_udf = F.arrow_udf(workers.json_lines_content, _CONTENT)


def read_lines_as_json(lines: DataFrame, name: str = "json") -> DataFrame:
    """Adds a struct ``name`` with the ``problem`` and the ``fields`` of each line.

    The problem is NULL for a line that holds exactly one JSON object, else
    ``blank``, ``not_object`` or ``invalid``.  In ``fields`` (key -> value text) a JSON
    string gives its decoded value, null gives NULL, and any other value its text
    exactly as written (``1.10`` stays ``1.10``).
    """
    return lines.withColumn(name, _content_udf("line"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Lines that hold exactly one JSON object, with their ``fields``."""
    read = read_lines_as_json(lines, "_json").where("_json.problem IS NULL")
    return read.withColumn("fields", F.col("_json.fields")).drop("_json")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, with ``reason``."""
    return read_lines_as_json(lines, "_json").withColumn("reason", F.col("_json.problem")).drop("_json").where("reason IS NOT NULL")
