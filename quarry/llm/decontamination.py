"""Find benchmark questions and answers in documents with one Aho-Corasick automaton.

Benchmark texts and documents are brought to the same form (words in lower
case, one space between them).  Each run of ten benchmark words is a pattern;
one pass over a document finds every pattern, and matches are mapped back to
bytes of the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbytes import LOWER, NO_WORD, pieces, word_spans
from quarry.sources.tables import read_table

RESULT = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>"


def normal_form(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[str, np.ndarray]:
    """(text, place of each word's closing space): a space before and after each
    word, rows parted by a line break so that nothing matches across them.
    Bytes stand as characters of the same number."""
    lengths = ends - starts
    breaks = np.searchsorted(bounds[1:], np.arange(len(starts)), "right")
    closing = np.cumsum(lengths + 1) + 2 * breaks
    out = np.full(int(closing[-1]) + 2 if len(starts) else 1, 10, np.uint8)
    first = closing - lengths
    out[first - 1] = out[closing] = 32
    shift = np.repeat(first - starts, lengths)
    inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
    out[inside + shift] = LOWER[data[inside]]
    return out.tobytes().decode("latin-1"), closing


def windows(text: str | None, words: int) -> list[str]:
    """Every run of ``words`` words in normal form; a shorter text is one run."""
    data, offsets = next(pieces(pa.array([text], pa.string())))
    starts, ends, _ = word_spans(data, offsets, NO_WORD)
    own = [LOWER[data[s:e]].tobytes().decode("latin-1") for s, e in zip(starts, ends)]
    return [f" {' '.join(own[i : i + words])} " for i in range(max(1, len(own) - words + 1))] if own else []


def scanner(patterns: dict[str, list[str]], words: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Task code that finds ``patterns`` (window: ids of its items) in texts."""

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, items in patterns.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, items))
        automaton.make_automaton()
        for text in texts:
            n_words, found = [], []
            for data, offsets in pieces(text):
                starts, ends, bounds = word_spans(data, offsets, NO_WORD)
                n_words.append(np.diff(bounds))
                hit: dict[int, list] = {}
                if len(starts) and patterns:
                    line, closing = normal_form(data, starts, ends, bounds)
                    for end, (length, items) in automaton.iter(line):
                        last = int(np.searchsorted(closing, end))
                        row = int(np.searchsorted(bounds, last, "right")) - 1
                        hit.setdefault(row, []).append((last - length + 1, last + 1, items))
                for row in range(len(offsets) - 1):
                    found.append(summary(hit.get(row, ()), starts, ends, int(offsets[row])))
            counts = np.concatenate([np.zeros(0, np.int64), *n_words])
            rows = [{"n_words": int(n), **f} for n, f in zip(counts, found)]
            yield pa.array(rows, RESULT_TYPE)

    return scan


RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def summary(matches: list[tuple[int, int, list[str]]], starts: np.ndarray, ends: np.ndarray, base: int) -> dict:
    """Words hit, items and byte spans of one text; overlapping matches merge."""
    runs: list[list[int]] = []
    for first, last, _ in sorted(m[:2] + (None,) for m in matches):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    return {
        "n_hit": sum(b - a for a, b in runs),
        "items": sorted({i for m in matches for i in m[2]}),
        "spans": [{"start": int(starts[a]) - base, "end": int(ends[b - 1]) - base} for a, b in runs],
    }


def find_benchmark(documents: DataFrame, benchmark: DataFrame, words: int = 10, max_items_bytes: int = 1_000_000) -> DataFrame:
    """Add a column ``benchmark_hits`` to ``documents``: its words, words hit, item
    ids as strings, and the hit byte spans of the original UTF-8 text.

    A word is hit if it lies in any ``words`` consecutive words of an item.  An
    item with fewer words counts whole, one without words not at all.  A null
    document has no words.  Items without an id hit words but are not named.
    An existing column ``benchmark_hits`` is replaced.

    A benchmark beyond ``max_items_bytes`` is cut into parts of about that size,
    each with its own automaton and its own pass over the same rows.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // max_items_bytes + 1
    hits = []
    for part in range(parts):
        patterns: dict[str, list[str]] = {}
        for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect():
            for window in windows(r.text, words):
                owners = patterns.setdefault(window, [])
                if r.item is not None and r.item not in owners:
                    owners.append(r.item)
        hits.append(F.arrow_udf(scanner(patterns, words), RESULT)("text"))
    if parts == 1:
        return documents.withColumn("benchmark_hits", hits[0])
    found = documents.withColumn("benchmark_hits", F.array(*hits))
    return found.withColumn("benchmark_hits", F.arrow_udf(merge_parts, RESULT)("benchmark_hits", "text"))


def merge_parts(parts: pa.Array, texts: pa.Array) -> pa.Array:
    """One result from the results of several automata over the same text."""
    rows = []
    for own, text in zip(parts.to_pylist(), texts.to_pylist()):
        data, offsets = next(pieces(pa.array([text], pa.string())))
        starts, ends, _ = word_spans(data, offsets, NO_WORD)
        matches = [
            (int(np.searchsorted(starts, s["start"])), int(np.searchsorted(ends, s["end"])) + 1, p["items"]) for p in own for s in p["spans"]
        ]
        rows.append({"n_words": len(starts), **summary(matches, starts, ends, 0)})
    return pa.array(rows, RESULT_TYPE)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in ten-word runs of the benchmark, and of which items."""
    found = find_benchmark(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
    )
