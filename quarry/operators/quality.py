"""Load checks and deduplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_counts(df: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Rows per ``ds``, repeats and NULL fields included.

    With ``day``: exactly one row for that day, 0 when it has no rows.
    """
    if day is None:
        return df.groupBy("ds").agg(F.count(F.lit(1)).alias("num_rows"))
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    one = df.where(F.col("ds") == F.lit(d)).agg(F.count(F.lit(1)).alias("num_rows"))
    return one.select(F.lit(d).alias("ds"), "num_rows")


def dedupe(df: DataFrame, keys: list[str], order_by: list[Column | str], existing: DataFrame | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    With ``existing``, keys already present there are removed first (new keys
    only).  Implemented as one aggregation with ``max_by`` so a hot key is
    reduced map-side instead of being sorted in one task.
    """
    if existing is not None:
        df = df.join(existing.select(*keys).distinct(), keys, "left_anti")
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
