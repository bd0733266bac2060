"""Shaping records to a spec: columns in spec order, typed, widths checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.names import quoted
from quarry.functions.values import parse_int32
from quarry.sources.specs import TableSpec


def cast_text(value: Column, data_type: str) -> Column:
    """A text value cast to a spec type; NULL when not castable.

    int: an optional sign and digits within int; boolean: ``true`` or
    ``false``; decimal: a number that fits; varchar/char: the text itself.
    """
    if data_type == "int":
        return parse_int32(value)
    if data_type == "boolean":
        return F.when(value.isin("true", "false"), value == F.lit("true"))
    if data_type.startswith("decimal"):
        return value.try_cast(data_type)
    return value


def over_width(spec: TableSpec, cols: dict[str, Column] | None = None) -> Column:
    """True when any text column is longer (in characters) than its width; NULL never overflows."""
    cond = F.lit(False)
    for name, width in spec.text_widths().items():
        c = cols[name] if cols else F.col(quoted(name))
        cond = cond | F.coalesce(F.length(c) > F.lit(width), F.lit(False))
    return cond


def conform_fields(records: DataFrame, spec: TableSpec, fields_col: str = "fields") -> DataFrame:
    """Spec columns taken by name from a string map and cast; extra keys dropped,
    missing keys NULL.  Keeps the other columns of ``records``."""
    typed = {c: cast_text(F.col(fields_col)[c], t).alias(c) for c, t, _ in spec.columns}
    return records.select("*", *typed.values())


def conform(df: DataFrame, spec: TableSpec, on_overflow: str = "keep") -> DataFrame:
    """Typed columns already present: select them in spec order, narrowing
    integral columns to int (NULL beyond int) and casting the rest safely.

    ``on_overflow`` handles text longer than its column: ``"keep"`` leaves the
    rows, ``"flag"`` adds a boolean ``over_width`` column, ``"drop"`` removes
    them, ``"error"`` fails with the number of such rows.
    """
    if on_overflow not in ("keep", "flag", "drop", "error"):
        raise ValueError(f"on_overflow must be keep, flag, drop or error, not {on_overflow!r}")
    out = []
    for c, t, _ in spec.columns:
        col = F.col(quoted(c))
        if t == "int":
            dtype = dict(df.dtypes).get(c, "string")
            if dtype in ("bigint", "int", "smallint", "tinyint"):
                col = F.when(col.between(-(2**31), 2**31 - 1), col.cast("int"))
            else:
                col = parse_int32(col.cast("string"))
        elif t.startswith(("varchar", "char")):
            col = col.cast("string")
        else:
            col = col.try_cast(t)
        out.append(col.alias(c))
    shaped = df.select(*out)
    if on_overflow == "flag":
        return shaped.withColumn("over_width", over_width(spec))
    if on_overflow == "drop":
        return shaped.where(~over_width(spec))
    if on_overflow == "error":
        n = shaped.where(over_width(spec)).count()
        if n:
            raise ValueError(f"{n} rows exceed a column width of {spec.table}")
    return shaped
