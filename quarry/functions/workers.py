"""Python code that runs on executors, over Arrow batches.

Each function over a batch is wrapped as an Arrow or pandas UDF elsewhere.  The
module depends only on the standard library, pandas and pyarrow, and is pickled by value (see
``quarry.functions.__init__``), so executors do not need the package
installed.
"""

from __future__ import annotations

import json
import re
import unicodedata

import pandas as pd
import pyarrow as pa


def _no_constant(name: str) -> None:
    """``NaN`` and ``Infinity`` aren't JSON, though Python reads them."""
    raise ValueError(name)


def json_decoder() -> json.JSONDecoder:
    """Reads one JSON value; numbers stay text."""
    return json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)


def _after_space(line: str, at: int) -> int:
    while at < len(line) and line[at] in " \t\n\r":
        at += 1
    return at


def json_object_fields(line: str, at: int, decoder: json.JSONDecoder) -> tuple[dict[str, str | None], int]:
    """The fields of the JSON object that begins at ``at``, and where it ends.

    A string gives its decoded value, null gives None, and any other value its text
    exactly as written.  The last of repeated keys counts.
    """
    fields = {}
    at = _after_space(line, at + 1)
    if line[at] == "}":
        return fields, at + 1
    while True:
        if line[at] != '"':
            raise ValueError("a key must be a string")
        key, at = decoder.raw_decode(line, at)
        at = _after_space(line, at)
        if line[at] != ":":
            raise ValueError("a key without a value")
        start = _after_space(line, at + 1)
        value, at = decoder.raw_decode(line, start)
        fields[key] = value if value is None or line[start] == '"' else line[start:at]
        at = _after_space(line, at)
        if line[at] == "}":
            return fields, at + 1
        if line[at] != ",":
            raise ValueError("values must be parted by commas")
        at = _after_space(line, at + 1)


def read_json_line(line: str | None, decoder: json.JSONDecoder) -> tuple[str | None, dict[str, str | None] | None]:
    """(problem, fields) of a line.  The problem is None if the line is exactly one JSON
    object (white space around it allowed), else ``blank``, ``not_object`` or ``invalid``."""
    if line is None or not line.strip():
        return "blank", None
    start = _after_space(line, 0)
    fields = None
    try:
        if line[start] == "{":
            fields, end = json_object_fields(line, start, decoder)
        else:
            _, end = decoder.raw_decode(line, start)
    except (ValueError, IndexError, RecursionError):
        return "invalid", None
    if _after_space(line, end) != len(line):
        return "invalid", None
    return ("not_object", None) if fields is None else (None, fields)


def json_line_problem(line: str | None) -> str | None:
    """What keeps a line from being exactly one JSON object, None if nothing does."""
    return read_json_line(line, json_decoder())[0]


def _storable(value: str | None) -> str | None:
    """Half of a surrogate pair can't be stored and becomes ``?``."""
    return value if value is None else value.encode("utf-8", "replace").decode()


def json_lines_content(lines: pa.Array) -> pa.Array:
    """``problem`` and ``fields`` of each line."""
    decoder = json_decoder()
    problems, fields = [], []
    for line in lines.to_pylist():
        problem, found = read_json_line(line, decoder)
        problems.append(problem)
        if found is not None and "\\u" in line:
            found = {_storable(key): _storable(value) for key, value in found.items()}
        fields.append(None if found is None else list(found.items()))
    text = pa.string()
    return pa.StructArray.from_arrays([pa.array(problems, text), pa.array(fields, pa.map_(text, text))], ["problem", "fields"])


def title_key(text: str | None) -> str | None:
    """NFKC-normalised, case-folded, white space collapsed to one space, trimmed."""
    if text is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).casefold()).strip()


def title_keys(texts: pd.Series) -> pd.Series:
    return texts.map(title_key, na_action="ignore")
