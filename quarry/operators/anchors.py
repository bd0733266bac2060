"""Anchor extraction (one row per matching ``<a>``) and item field loading.

``extract_anchors`` is the only place where page HTML is touched.  It runs
``mapInArrow`` over the page column and the pass-through key columns only, so
Spark prunes every other column before the Python stage, and the attribute
match is applied inside the walker so non-matching anchors never leave the
worker.  Everything after it (field reduction, id parsing, casting) is
built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.html_anchors import block_anchors, listing_contents, matches, matching_anchors, page_values
from quarry.functions.urls import resolve_url
from quarry.functions.values import fit_int32

# The question id pattern: digits right after "/questions/", closed by a slash.
QUESTION_ID_PATTERN = r"^/questions/(\d+)/"

ANCHOR_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("href", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("base_href", T.StringType()),
]


_ITEM = T.StructType().add("href", T.StringType()).add("texts", T.ArrayType(T.StringType()))
_LISTING = T.StructType().add("next_href", T.StringType()).add("base_href", T.StringType()).add("items", T.ArrayType(_ITEM))
_ANCHOR = T.StructType().add("class", T.StringType()).add("href", T.StringType()).add("texts", T.ArrayType(T.StringType()))


def extract_anchors(
    pages: DataFrame,
    *,
    keep: Sequence[str] = ("page_id",),
    html_col: str = "html",
    equal: dict[str, str] | None = None,
    present: Sequence[str] = (),
    first_only: bool = False,
) -> DataFrame:
    """One row per anchor whose attributes match, across a table of pages.

    ``equal`` maps attribute names to exact values (``{"class": "s-link"}``
    does not match ``class="s-link big"``); ``present`` lists attributes that
    must exist.  ``pos`` is the 1-based position among the page's matching
    anchors in document order; ``first_only`` keeps only ``pos = 1``.

    Output: the ``keep`` columns, then ``pos``, ``texts`` (direct child text
    nodes), ``href``, ``attrs`` and ``base_href``.  Pages with NULL html give
    no rows.
    """
    keep = list(keep)
    equal = dict(equal or {})
    present = tuple(present)
    src = pages.where(F.col(html_col).isNotNull()).select(*keep, html_col)
    schema = T.StructType([src.schema[k] for k in keep] + ANCHOR_FIELDS)

    return src.mapInArrow(matching_anchors(html_col, keep, equal, present, first_only), schema)


def first_anchor(
    pages: DataFrame,
    *,
    keep: Sequence[str] = ("page_id",),
    html_col: str = "html",
    equal: dict[str, str] | None = None,
    present: Sequence[str] = (),
) -> DataFrame:
    """One row per page with the ``href`` of its first matching anchor and
    its ``base_href`` (both NULL when absent); pages with NULL html give
    NULLs too."""
    keep = list(keep)
    equal = dict(equal or {})
    present = tuple(present)
    src = pages.select(*keep, html_col)
    schema = T.StructType(
        [src.schema[k] for k in keep] + [T.StructField("href", T.StringType()), T.StructField("base_href", T.StringType())]
    )

    def read(anchors: list, base: str | None) -> tuple:
        return next((a.get("href") for a, _ in anchors if matches(a, equal, present)), None), base

    return src.mapInArrow(page_values(html_col, keep, read, {"href": pa.string(), "base_href": pa.string()}), schema)


def count_anchors(
    pages: DataFrame,
    *,
    keep: Sequence[str] = ("page_id",),
    html_col: str = "html",
    equal: dict[str, str] | None = None,
    present: Sequence[str] = (),
) -> DataFrame:
    """One row per page (NULL html included) with ``num_anchors``, the number
    of anchors matching ``equal``/``present`` (0 when none).

    Pages are walked where they are read; only the count leaves the worker.
    """
    keep = list(keep)
    equal = dict(equal or {})
    present = tuple(present)
    src = pages.select(*keep, html_col)
    schema = T.StructType([src.schema[k] for k in keep] + [T.StructField("num_anchors", T.LongType())])

    def read(anchors: list, _) -> tuple:
        return (sum(matches(attrs, equal, present) for attrs, _ in anchors),)

    return src.mapInArrow(page_values(html_col, keep, read, {"num_anchors": pa.int64()}), schema)


def first_value(candidates: Column) -> Column:
    """First candidate that is neither NULL nor the empty string, else NULL.

    White space and ``"0"`` count as values; nothing is trimmed.
    """
    return F.get(F.filter(candidates, lambda x: x.isNotNull() & (x != F.lit(""))), 0)


def load_fields(df: DataFrame, fields: dict[str, tuple[Column, Callable[[Column], Column] | None]]) -> DataFrame:
    """Reduce each field's candidate array to one value.

    ``fields`` maps an output name to ``(candidates, processor)``.  The
    processor maps each candidate before the reduction (``None`` keeps the
    candidate as is), so a caller can pass e.g. a trimming expression.
    """
    out = df
    for name, (cands, proc) in fields.items():
        arr = F.transform(cands, proc) if proc is not None else cands
        out = out.withColumn(name, first_value(arr))
    return out


def extract_id(c, pattern: str = QUESTION_ID_PATTERN) -> Column:
    """Integer captured by ``pattern`` in a link, NULL when absent or beyond int."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(col, pattern, 1)
    return F.when(digits != "", fit_int32(digits.try_cast("decimal(38,0)")))


def add_id(
    df: DataFrame, col: str, out: str = "id", pattern: str = QUESTION_ID_PATTERN, on_error: str = "null"
) -> DataFrame:
    """Adds ``out``, the integer key that ``pattern`` captures in column ``col``.

    ``on_error`` says what happens to a non-NULL link without a key (or with
    one beyond int): ``"null"`` keeps the row with a NULL key, ``"drop"``
    removes it, ``"error"`` fails the job with the number of such rows.
    """
    if on_error not in ("null", "drop", "error"):
        raise ValueError(f"on_error must be null, drop or error, not {on_error!r}")
    with_id = df.withColumn(out, extract_id(col, pattern))
    bad = F.col(col).isNotNull() & F.col(out).isNull()
    if on_error == "drop":
        return with_id.where(~bad)
    if on_error == "error":
        n = with_id.where(bad).count()
        if n:
            raise ValueError(f"{n} rows of {col} carry no key matching {pattern}")
    return with_id


def question_items(anchors: DataFrame) -> DataFrame:
    """Question records from ``s-link`` anchor rows: ``text``, ``link``, ``id``.

    ``text`` is the first non-empty direct text, ``link`` the href (empty is
    NULL), ``id`` the integer captured from the link.
    """
    loaded = load_fields(
        anchors,
        {
            "text": (F.col("texts"), None),
            "link": (F.array(F.col("href")), None),
        },
    )
    return loaded.withColumn("id", extract_id("link"))


def question_anchors(pages: DataFrame, keep: Sequence[str] = ("page_id",), html_col: str = "html") -> DataFrame:
    """Anchors whose class is exactly ``s-link``."""
    return extract_anchors(pages, keep=keep, html_col=html_col, equal={"class": "s-link"})


def page_blocks(html: Column, tag: str, name: str) -> Column:
    """The elements ``tag`` of class ``name`` on a page, each as an array of the anchors
    (``class``, ``href``, ``texts``) that begin before its own closing tag."""
    return F.arrow_udf(block_anchors(tag, name), T.ArrayType(T.ArrayType(_ANCHOR)))(html)


def listing_content(html: Column, items: bool = True) -> Column:
    """What a listing page tells, read in one pass: ``next_href``, ``base_href`` and
    ``items`` (``href`` and ``texts`` of its question anchors, in order; NULL if not asked for)."""
    return F.arrow_udf(listing_contents(items), _LISTING)(html)


def absolute_href(href: Column, base_href: Column, url: Column) -> Column:
    """A link made absolute by the page's base href, if it has one, and its url."""
    base = F.when(base_href.isNotNull(), resolve_url(url, base_href)).otherwise(url)
    return F.when(href.isNotNull(), resolve_url(base, href))


def next_links(pages: DataFrame, keep=("page_id", "url"), all_pages: bool = False) -> DataFrame:
    """Each page's first ``<a rel="next" href>``, resolved to an absolute URL.

    The href is resolved against the page's base href (itself resolved
    against the page url) when present, else against the page url.  Pages
    without such an anchor have no row, or a NULL ``next_url`` with
    ``all_pages``.
    """
    a = first_anchor(pages, keep=keep, equal={"rel": "next"}, present=("href",))
    out = a.select(*keep, absolute_href(F.col("href"), F.col("base_href"), F.col("url")).alias("next_url"))
    return out if all_pages else out.where(F.col("next_url").isNotNull())
