"""Fixed-width text: lines cut at cumulative spec widths, typed by the spec.

The layout (a handful of fields) becomes one ``select`` of ``substring``
expressions on the driver, so a line is cut and typed inside one
whole-stage-codegen stage.  Offsets count characters (code points).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.values import parse_date, parse_int32, parse_int64, rstrip_ws, strip_ws
from quarry.sources.specs import FieldLayout

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def slices(line: Column, layout: list[FieldLayout]) -> list[Column]:
    """Raw slices of ``line`` (trailing white space removed first); a slice past
    the end of a short line is empty."""
    body = rstrip_ws(line)
    out, start = [], 1
    for f in layout:
        out.append(F.substring(body, start, f.width))
        start += f.width
    return out


def typed_value(raw: Column, type_key: str) -> Column:
    """A stripped slice typed by the spec: TEXT loses its commas, INTEGER is an
    int or NULL, BOOLEAN is ``int > 0`` or NULL; other types stay text."""
    v = strip_ws(raw)
    if type_key == "integer":
        return parse_int32(v)
    if type_key == "boolean":
        return parse_int32(v) > 0
    return F.replace(v, F.lit(","), F.lit(""))


def date_from_path(path: Column, table: str, ext: str = "txt") -> Column:
    """Run date from a ``<table>_<yyyy-mm-dd>.<ext>`` path segment; NULL if invalid."""
    x = F.regexp_extract(path, rf"(?:^|/){table}_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.{ext}(?:/|$)", 1)
    return parse_date(x)


def read_fixed_width(lines: DataFrame, layout: list[FieldLayout], line_col: str = "line") -> DataFrame:
    """Every line cut and typed: the input columns plus one column per field."""
    raw = slices(F.col(line_col), layout)
    return lines.select("*", *[typed_value(r, f.type_key).alias(f.name) for r, f in zip(raw, layout)])


def numeric_fields(layout: list[FieldLayout]) -> list[str]:
    return [f.name for f in layout if f.type_key in ("integer", "boolean")]


def infer_types(lines: DataFrame, layout: list[FieldLayout], line_col: str = "line") -> DataFrame:
    """Infer each field's type from the data instead of the spec.

    Blank lines are skipped; slices are stripped but keep their commas; an
    empty slice or ``NA`` is missing.  ``bigint`` when every present value is
    an integer within bigint, else ``double`` when every one is a decimal
    number, else ``string``.  One aggregation pass over all lines.
    """
    body = lines.where(F.length(strip_ws(F.col(line_col))) > 0)
    raw = slices(F.col(line_col), layout)
    aggs = []
    for i, (r, f) in enumerate(zip(raw, layout)):
        v = strip_ws(r)
        missing = (v == "") | (v == "NA")
        aggs += [
            F.bool_and(missing | parse_int64(v).isNotNull()).alias(f"i{i}"),
            F.bool_and(missing | v.rlike(DECIMAL_NUMBER)).alias(f"d{i}"),
            F.count(F.when(missing, 1)).alias(f"m{i}"),
        ]
    agg = body.agg(*aggs)
    rows = []
    for i, f in enumerate(layout):
        t = (
            F.when(F.coalesce(F.col(f"i{i}"), F.lit(True)), F.lit("bigint"))
            .when(F.col(f"d{i}"), F.lit("double"))
            .otherwise(F.lit("string"))
        )
        rows.append(F.struct(F.lit(f.raw_name).alias("column_name"), F.lit(i + 1).alias("position"), t.alias("inferred_type"), F.col(f"m{i}").alias("num_missing")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def read_fixed_width_files(spark: SparkSession, paths: str | list[str], layout: list[FieldLayout]) -> DataFrame:
    """Fixed-width text files cut and typed by ``layout``, one row per line,
    with the file ``path``."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    return read_fixed_width(lines, layout)
