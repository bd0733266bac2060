"""Remove long passages that occur more than once, down to the byte.

Every window of ``length`` bytes has an anchor: the smallest hash among the
shorter strings in it.  Equal windows have equal anchors, so a repeated window
can only lie in a fragment (a run of windows with one anchor) whose anchor
repeats.  Fragments with equal text are settled by counting.  The different
fragments of an anchor are put into one suffix array; there the previous and
next smaller positions give each window's longest previous factor, that is,
whether it has occurred before.  Where an anchor has too many windows for one
array, its fragments are searched again with longer anchors: windows that reach
far into other text then have an anchor of their own and drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbytes import PIECE_BYTES, WHITE_SPACE, SpanHasher, word_spans
from quarry.sources.tables import read_table
from quarry.workspace import durable, passing_tables

RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RANGES_SQL = "array<struct<start:long,end:long>>"
LONGEST_RUN = 512
#: Fragments that leave a task together.
BATCH_ROWS = 20_000
#: Where lengths are in words, a word is written as so many bytes of its hash.
WORD_BYTES = 4
#: Longer strings without white space stay as they are, as scripts without spaces need.
LONG_WORD = 32


class WordCode:
    """A text with ``WORD_BYTES`` bytes for each word, and the way back to its own bytes."""

    def __init__(self, hasher: SpanHasher, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8)
        self.starts, self.ends, _ = word_spans(data, np.array([0, len(data)]), WHITE_SPACE)
        self.short = self.ends - self.starts <= LONG_WORD
        sizes = np.where(self.short, WORD_BYTES, self.ends - self.starts)
        self.begins = np.cumsum(sizes) - sizes
        hashed = np.repeat(self.short, sizes)
        self.code = np.empty(len(hashed), np.uint8)
        hashes = hasher.spans(data, self.starts, self.ends)[self.short]
        self.code[hashed] = hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].ravel()
        self.code[~hashed] = data[(np.repeat(self.starts - self.begins, sizes) + np.arange(len(hashed)))[~hashed]]

    def source(self, start: int, end: int) -> dict:
        """Bytes of the text behind the code's bytes ``start`` to ``end``, without words that are only partly in."""
        first, last = np.searchsorted(self.begins, [start, end - 1], "right") - 1
        at, to = self.starts[first] + start - self.begins[first], self.starts[last] + end - self.begins[last]
        if self.short[first]:
            first += start > self.begins[first]
            at = self.starts[first]
        if self.short[last]:
            last -= end < self.begins[last] + WORD_BYTES
            to = self.ends[last]
        return {"start": int(at), "end": int(to)}


def encode_words(texts: pa.Array) -> pa.Array:
    hasher = SpanHasher()
    return pa.array([WordCode(hasher, (t.as_py() or "").encode()).code.tobytes() for t in texts], pa.binary())


def anchor_lengths(length: int) -> list[int]:
    """Half a window first; longer ones where too much text meets, at last whole windows."""
    return sorted({max(1, length // 2), length - length // 8, length - length // 64, length})


def fragments_of(hasher: SpanHasher, data: np.ndarray, length: int, part: int) -> tuple[np.ndarray, ...]:
    """(anchor of ``part`` bytes, hash of the text, first window, number of windows, 2 if the text has
    the anchor's string more than once else 1) of each fragment."""
    width = length - part + 1
    sums = hasher.sums(data)
    at = np.arange(len(data) - part + 1)
    hashes = hasher.between(sums, at, at + part)
    padded = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    anchor = np.minimum(after[:windows], before[width - 1 : width - 1 + windows])
    edges = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
    counts = -(-np.diff(edges) // LONGEST_RUN)
    start = np.repeat(edges[:-1], counts) + LONGEST_RUN * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    n = np.diff(np.append(start, windows))
    ordered = np.sort(hashes)
    weight = 1 + np.isin(anchor[start], ordered[1:][ordered[1:] == ordered[:-1]])
    return anchor[start].view(np.int64), hasher.between(sums, start, start + n + length - 1).view(np.int64), start, n, weight


FRAGMENTS = "key long, doc_id long, text_key long, anchor long, fragment long, at long, n long, weight long, start long"


def list_fragments(length: int, part: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            rows, found, size = [], [], 0

            def listed() -> pa.RecordBatch:
                row = np.repeat(rows, [len(f[0]) for f in found])
                anchor, fragment, at, n, weight = map(np.concatenate, zip(*found))
                own = [batch[c].take(pa.array(row)) for c in ("key", "doc_id", "text_key")]
                start = at + batch["start"].to_numpy()[row]
                return pa.RecordBatch.from_arrays([*own, *map(pa.array, (anchor, fragment, at, n, weight, start))], [c.split()[0] for c in FRAGMENTS.split(", ")])

            for row in range(len(batch)):
                data = np.frombuffer(batch["data"][row].as_py() or b"", np.uint8)
                # Long texts in pieces; a run of windows that is cut there makes two fragments.
                for first in range(0, len(data) - length + 1, PIECE_BYTES):
                    anchor, fragment, at, n, weight = fragments_of(hasher, data[first : first + PIECE_BYTES + length - 1], length, part)
                    rows.append(row)
                    found.append((anchor, fragment, at + first, n, weight))
                    size += len(at)
                    if size >= BATCH_ROWS:
                        yield listed()
                        rows, found, size = [], [], 0
            if found:
                yield listed()

    return emit


def longest_previous(order: list[int], common: list[int]) -> list[int]:
    """Longest previous factor of each position, from the suffix array ``order`` and
    ``common``, the common prefix of each suffix with the one before it in order.

    A stack walks the array; when a suffix leaves it, its neighbours there are the
    previous and next smaller positions, the best partners among earlier ones.
    """
    longest = [0] * len(order)
    stack: list[tuple[int, int]] = []
    for position, shared in [*zip(order, common), (-1, 0)]:
        while stack and position < stack[-1][0]:
            top, before = stack.pop()
            longest[top] = max(before, shared)
            shared = min(before, shared)
        stack.append((position, shared))
    return longest


def runs(chosen: list[int], length: int) -> list[dict]:
    """Byte ranges covered by windows that start at the sorted offsets ``chosen``."""
    found: list[dict] = []
    for s in chosen:
        if found and s <= found[-1]["end"]:
            found[-1]["end"] = s + length
        else:
            found.append({"start": s, "end": s + length})
    return found


def match_fragments(texts: list[bytes], length: int, keep_first: bool) -> list[list[dict]]:
    """Repeated byte ranges of each text; texts come in the order of first occurrence."""
    owner = [(i, s) for i, text in enumerate(texts) for s in range(len(text) - length + 1)]
    window = lambda p: texts[owner[p][0]][owner[p][1] : owner[p][1] + length]
    order = sorted(range(len(owner)), key=window)
    common = [0] * len(order)
    last = b""
    for i, p in enumerate(order):
        now = window(p)
        common[i], last = length * (now == last), now  # shorter matches don't count
    repeated = [n >= length for n in longest_previous(order, common)]
    if not keep_first:  # the same, read from the end: has it occurred after?
        last_position = len(order) - 1
        following = longest_previous([last_position - p for p in order], common)
        repeated = [again or n >= length for again, n in zip(repeated, reversed(following))]
    chosen: list[list[int]] = [[] for _ in texts]
    for (i, s), again in zip(owner, repeated):
        if again:
            chosen[i].append(s)
    return [runs(own, length) for own in chosen]


def match_groups(length: int, keep_first: bool):
    """Task code over rows sorted by anchor and first occurrence."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, ids, texts = None, [], []

        def group() -> pa.RecordBatch:
            found = match_fragments(texts, length, keep_first)
            return pa.RecordBatch.from_arrays([pa.array([anchor] * len(ids), pa.int64()), pa.array(ids, pa.int64()), pa.array(found, RANGES)], ["anchor", "fragment", "ranges"])

        for batch in batches:
            for now, fragment, text in zip(*(batch[c].to_pylist() for c in ("anchor", "fragment", "bytes"))):
                if ids and now != anchor:
                    yield group()
                    ids, texts = [], []
                anchor = now
                ids.append(fragment)
                texts.append(text)
        if ids:
            yield group()

    return emit


def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Texts without the given byte ranges, which may overlap."""
    rows = []
    for text, own in zip(texts, ranges):
        data, kept, at, removed, spans = (text.as_py() or "").encode(), [], 0, 0, 0
        end = -1
        for r in sorted((r["start"], r["end"]) for r in own.as_py() or []):
            spans += r[0] > end
            kept.append(data[at : max(at, r[0])])
            removed += max(0, r[1] - max(at, r[0]))
            at = end = max(at, r[1])
        kept.append(data[at:])
        rows.append({"n_bytes": len(data), "n_removed": removed, "n_spans": spans, "kept": b"".join(kept)})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def cut_words(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Like :func:`cut`, with ranges of the texts' word codes."""
    hasher, found = SpanHasher(), []
    for text, own in zip(texts, ranges):
        own = own.as_py()
        code = WordCode(hasher, text.as_py().encode()) if own else None
        found.append(own and [code.source(r["start"], r["end"]) for r in own])
    return cut(texts, pa.array(found, RANGES))


def repeated_ranges(texts: DataFrame, length: int, keep_first: bool, most_windows: int, parts: list[int]) -> DataFrame:
    """(``key``, ``ranges``) of the ``texts`` that hold repeated windows.

    ``texts`` has ``key``, ``data`` and the place of its first byte (``doc_id``, ``text_key``,
    ``start``).  Anchors are ``parts[0]`` bytes long; the further ones are for anchors
    with more than ``most_windows`` windows.
    """
    with passing_tables(texts.sparkSession) as passing:
        with passing_tables(texts.sparkSession) as brief:
            fragments = brief(texts.mapInArrow(list_fragments(length, parts[0]), FRAGMENTS))
            again = fragments.groupBy("anchor").agg(F.sum("weight").alias("times")).where("times > 1").select("anchor")
            repeated = passing(fragments.join(again, "anchor"), free=True)
        place = F.struct("doc_id", "text_key", "start")
        distinct = repeated.groupBy("anchor", "fragment").agg(
            F.count("*").alias("times"),
            F.min(F.struct("doc_id", "text_key", "start", "key", "at")).alias("first"),
            F.first("n").alias("n"),
            F.max("weight").alias("weight"),
        )
        distinct = passing(distinct, free=True)
        several = distinct.groupBy("anchor").agg(F.sum("weight").alias("kinds"), F.sum("n").alias("windows")).where("kinds > 1")
        # Windows with one anchor of full length are equal: their fragments differ in length only, and are few.
        crowded = (F.col("windows") > most_windows) & F.lit(len(parts) > 1)
        several = passing(several.select("anchor", crowded.alias("crowded")))

        # Whole texts are moved once, for all anchors, and only the pieces in question stay.
        wanted = distinct.join(several, "anchor").groupBy(F.col("first.key").alias("key"))
        wanted = passing(wanted.agg(F.collect_list(F.struct("anchor", "fragment", "first", "n", "crowded")).alias("own")))
        sources = texts.select("key", "data").join(wanted, "key").dropDuplicates(["key"])
        piece = F.expr(f"substring(data, cast(f.first.at + 1 as int), cast(f.n + {length - 1} as int))").alias("data")
        pieces = passing(sources.select("data", F.explode("own").alias("f")).select("f.anchor", "f.fragment", "f.first", "f.crowded", piece), free=True)

        matched = (
            pieces.where("not crowded")
            .repartition("anchor")
            .sortWithinPartitions("anchor", "first")
            .select("anchor", "fragment", F.col("data").alias("bytes"))
            .mapInArrow(match_groups(length, keep_first), f"anchor long, fragment long, ranges {RANGES_SQL}")
        )
        if not several.where("crowded").isEmpty():
            inner = pieces.where("crowded").withColumn("key", F.xxhash64("anchor", "fragment"))
            longer = inner.select("key", "first.doc_id", "first.text_key", "first.start", "data")
            found = repeated_ranges(longer, length, keep_first, most_windows, parts[1:])
            matched = matched.union(inner.join(found, "key").select("anchor", "fragment", "ranges"))

        whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("n") + length - 1).alias("end")))
        earliest = F.struct("first.doc_id", "first.text_key", "first.start").alias("earliest")
        verdict = distinct.join(matched, ["anchor", "fragment"], "left").select("anchor", "fragment", "times", earliest, "ranges")
        later = (F.col("times") > 1) & (place != F.col("earliest") if keep_first else F.lit(True))
        hits = repeated.join(passing(verdict, free=True), ["anchor", "fragment"]).withColumn("ranges", F.when(later, whole).otherwise(F.col("ranges")))
        moved = F.transform("ranges", lambda r: F.struct((r["start"] + F.col("at")).alias("start"), (r["end"] + F.col("at")).alias("end")))
        return durable(hits.where(F.size("ranges") > 0).groupBy("key").agg(F.flatten(F.collect_set(moved)).alias("ranges")), free=True)


def remove_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True, words: bool = False, most_windows: int = 20_000) -> DataFrame:
    """Add ``passages`` to ``documents`` (``doc_id``, ``text``): ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes that remain.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    elsewhere, in any document; with ``keep_first`` only if it starts at an earlier
    place (smaller id, then smaller offset).  Texts are judged as given, not as cut.
    Null texts are empty.  Rows that repeat id and text are treated alike: both
    copies are first, so ``keep_first`` keeps both.  Shorter texts stay whole.

    With ``words``, ``length`` counts words instead, whatever white space parts
    them; ``WORD_BYTES`` bytes of a string over ``LONG_WORD`` bytes count as one.

    A task holds about ``most_windows`` windows of one anchor in a suffix array;
    the result doesn't depend on it.
    """
    length *= WORD_BYTES if words else 1
    data = F.arrow_udf(encode_words, "binary")("text") if words else F.col("text").cast("binary")
    key = F.xxhash64(documents["doc_id"], documents["text"])
    texts = documents.select(key.alias("key"), "doc_id", key.alias("text_key"), F.lit(0).cast("long").alias("start"), data.alias("data"))
    cuts = repeated_ranges(texts, length, keep_first, most_windows, anchor_lengths(length))
    result = F.arrow_udf(cut_words if words else cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")(documents["text"], cuts["ranges"])
    own = [documents[c] for c in documents.columns if c != "passages"]
    return documents.join(cuts, key == cuts["key"], "left").select(*own, result.alias("passages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without any 400 bytes that occur twice."""
    found = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), keep_first=False)
    own = F.col("passages")
    counts = [own[c].alias(c) for c in ("n_bytes", "n_removed", "n_spans")]
    return found.select("doc_id", *counts, F.sha2(own["kept"], 256).alias("kept_sha256"), (own["n_removed"] > 0).alias("has_repeats"))


def decode_kept(kept: pa.Array) -> pa.Array:
    """Text from what remains; bytes of a character that a cut went through are left out."""
    return pa.array([k.as_py().decode(errors="ignore") if k.is_valid else None for k in kept], pa.string())
