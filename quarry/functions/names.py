"""Column names that come from specs and can hold any character."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """``name`` as Spark SQL and ``F.col`` read it literally, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores after it while a column of that name exists."""
    known = {t.lower() for t in taken}
    while name.lower() in known:
        name += "_"
    return name
