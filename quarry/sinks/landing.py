"""Landing records as JSON Lines under a dated name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from quarry.sinks.warehouse import check_day


def landing_path(root: str, table: str, day: str | dt.date) -> str:
    """``<root>/<table>_<yyyy-mm-dd>.json`` (a folder of part files)."""
    return f"{root.rstrip('/')}/{table}_{check_day(day).isoformat()}.json"


def write_json_lines(df: DataFrame, root: str, table: str, day: str | dt.date) -> str:
    """Land ``df`` (without ``ds``) under the dated name; a rerun replaces that day only.

    NULL fields are left out of the objects.  Returns the landing path.
    """
    path = landing_path(root, table, day)
    df.drop("ds").write.mode("overwrite").json(path)
    return path
