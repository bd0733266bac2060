"""Per-page anchor walker used inside ``mapInArrow``.

Spark has no HTML parser (``xpath`` needs well-formed XML), so each page is
walked once with the standard library's ``html.parser``.  The walker keeps only
what the extraction rules need: the anchors, their attributes, their direct
child text nodes, and the page's first ``<base href>``.

Rules:
- tag and attribute names ignore case; values may be quoted or bare and are
  entity-decoded; the first occurrence of a repeated attribute wins;
- comments, ``<script>`` and ``<style>`` contents hold no elements;
- an anchor ends at its closing tag, at the next ``<a>`` start or at the end of
  the page;
- direct text: text nodes whose parent is the anchor itself, with adjacent text
  events merged, entities decoded, not trimmed, empty ones left out.

As Python objects, anchors take many times the room of their page, so they become
Arrow data every few pages: memory depends on the longest pages, not on how many
a batch has.

This module only depends on the standard library and pyarrow, so that executors can
run it without the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import batched

import pyarrow as pa

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
#: Pages whose anchors are held as Python objects at a time.
PAGES = 16


class _AnchorWalker(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.anchors: list[tuple[dict, list[str]]] = []
        self.base_href: str | None = None
        self._seen_base = False
        self._attrs: dict | None = None  # attributes of the open anchor
        self._texts: list[str] = []
        self._run: list[str] = []  # pending adjacent text events
        self._stack: list[str] = []  # elements open inside the anchor

    # -- helpers -----------------------------------------------------------
    def _flush_text(self) -> None:
        if self._run:
            text = "".join(self._run)
            self._run = []
            if text and self._attrs is not None and not self._stack:
                self._texts.append(text)

    def _close_anchor(self) -> None:
        self._flush_text()
        if self._attrs is not None:
            self.anchors.append((self._attrs, self._texts))
        self._attrs = None
        self._texts = []
        self._stack = []

    @staticmethod
    def _attr_dict(attrs) -> dict:
        out: dict = {}
        for name, value in attrs:
            if name not in out:
                out[name] = "" if value is None else value
        return out

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._flush_text()
        if tag == "a":
            self._close_anchor()
            self._attrs = self._attr_dict(attrs)
            return
        if tag == "base" and not self._seen_base:
            self._seen_base = True
            self.base_href = self._attr_dict(attrs).get("href")
        if self._attrs is not None and tag not in VOID_ELEMENTS:
            self._stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)
            self._close_anchor()
        else:
            self._flush_text()
            if tag == "base" and not self._seen_base:
                self._seen_base = True
                self.base_href = self._attr_dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag == "a":
            self._flush_text()
            self._close_anchor()
        elif self._attrs is not None and tag in self._stack:  # else it closes nothing and parts no text
            while self._stack:
                if self._stack.pop() == tag:
                    break

    def handle_data(self, data):
        if self._attrs is not None and not self._stack:
            self._run.append(data)

    def handle_comment(self, data):
        self._flush_text()

    def close(self):
        super().close()
        self._close_anchor()


class _BlockWalker(_AnchorWalker):
    """Also notes which of the open blocks each anchor begins in.  A block is an
    element ``tag`` of class ``name``, up to its own closing tag."""

    def __init__(self, tag: str, name: str) -> None:
        super().__init__()
        self.blocks: list[list[tuple[dict, list[str]]]] = []
        self._tag, self._name = tag, name
        self._open: list[int | None] = []  # the block, if it is one, of each open element `tag`
        self._within: list[int] = []

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if tag == "a":
            self._within = [block for block in self._open if block is not None]
        elif tag == self._tag:
            is_block = self._attr_dict(attrs).get("class") == self._name
            self._open.append(len(self.blocks) if is_block else None)
            if is_block:
                self.blocks.append([])

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        if tag == self._tag and self._open:
            self._open.pop()

    def _close_anchor(self):
        known = len(self.anchors)
        super()._close_anchor()
        for anchor in self.anchors[known:]:
            for block in self._within:
                self.blocks[block].append(anchor)


def walk_anchors(html: str) -> tuple[list[tuple[dict, list[str]]], str | None]:
    """All anchors of a page in document order, plus the first base href.

    Each anchor is ``(attrs, direct_texts)``.
    """
    walker = _AnchorWalker()
    walker.feed(html)
    walker.close()
    return walker.anchors, walker.base_href


def matches(attrs: dict, equal: dict | None, present: tuple) -> bool:
    """True when every ``equal`` attribute has exactly that value and every
    ``present`` attribute exists."""
    if equal:
        for k, v in equal.items():
            if attrs.get(k) != v:
                return False
    for k in present:
        if k not in attrs:
            return False
    return True


def page_walks(pages: pa.Array) -> Iterator[tuple[list[tuple[dict, list[str]]], str | None]]:
    """``walk_anchors`` of each page, one at a time; null has no anchors."""
    return (walk_anchors(html.as_py() or "") for html in pages)


def as_array(values: Iterable, kind: pa.DataType) -> pa.Array:
    """One value for each page as an Arrow array, made of a few pages at a time."""
    parts = [pa.array(some, kind) for some in batched(values, PAGES)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def matching_anchors(html_col: str, keep: list[str], equal: dict, present: tuple, first_only: bool):
    """Batch code that gives a row for each matching anchor, a few pages at a time."""
    text = pa.string()
    kinds = {"pos": pa.int32(), "texts": pa.list_(text), "href": text, "attrs": pa.map_(text, text), "base_href": text}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PAGES):
                pages = batch.slice(first, PAGES)
                rows, found = [], []
                for row, (anchors, base) in enumerate(page_walks(pages.column(html_col))):
                    own = [(attrs, texts) for attrs, texts in anchors if matches(attrs, equal, present)]
                    for pos, (attrs, texts) in enumerate(own[:1] if first_only else own, 1):
                        rows.append(row)
                        found.append((pos, texts, attrs.get("href"), list(attrs.items()), base))
                if rows:
                    keys = [pages.column(k).take(pa.array(rows)) for k in keep]
                    values = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds.values())]
                    yield pa.RecordBatch.from_arrays(keys + values, names=[*keep, *kinds])

    return run


def page_values(html_col: str, keep: list[str], read, kinds: dict[str, pa.DataType]):
    """Batch code that gives a row for each page: ``read(anchors, base_href)`` has the values of ``kinds``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read(anchors, base) for anchors, base in page_walks(batch.column(html_col))]
            values = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in keep] + values, names=[*keep, *kinds])

    return run


def block_anchors(tag: str, name: str):
    """Batch code that lists, for each page, its blocks with the anchors inside."""
    anchor = pa.struct([("class", pa.string()), ("href", pa.string()), ("texts", pa.list_(pa.string()))])

    def blocks(html: str) -> list:
        walker = _BlockWalker(tag, name)
        walker.feed(html)
        walker.close()
        return [[{"class": a.get("class"), "href": a.get("href"), "texts": t} for a, t in block] for block in walker.blocks]

    return lambda pages: as_array((blocks(html.as_py() or "") for html in pages), pa.list_(pa.list_(anchor)))


def listing_contents(with_items: bool):
    """Batch code that gives, for each page, the href of its first next link, the base href
    and, if asked for, its question anchors."""
    item = pa.struct([("href", pa.string()), ("texts", pa.list_(pa.string()))])
    kind = pa.struct([("next_href", pa.string()), ("base_href", pa.string()), ("items", pa.list_(item))])

    def content(anchors: list, base: str | None) -> dict:
        following = next((a["href"] for a, _ in anchors if matches(a, {"rel": "next"}, ("href",))), None)
        items = [{"href": a.get("href"), "texts": t} for a, t in anchors if a.get("class") == "s-link"] if with_items else None
        return {"next_href": following, "base_href": base, "items": items}

    return lambda pages: as_array((content(*walk) for walk in page_walks(pages)), kind)
