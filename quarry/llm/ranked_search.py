"""Rank documents for queries by the words they share, in K2-treaps.

Each block of documents is a grid of terms and documents whose filled cells hold
the term's impact on the document's score.  The grid is cut into quarters again
and again; a node of the tree has one bit for each quarter that holds anything,
and the highest impact below it, stored as the difference to its parent.  A query
walks down the rows of all its terms together, always into the range of documents
that can still score highest, and stops when no range can beat what it has found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.textbytes import LOWER, NO_WORD, SpanHasher, pieces, word_spans
from quarry.sources.tables import read_table
from quarry.workspace import durable

BLOCK_BYTES = 4 << 20
#: So many ranges of documents are opened at a time, the most promising ones first.
WIDTH = 64
FILLED = np.array([bin(quarters).count("1") for quarters in range(16)], np.int64)
BLOCK = "doc_ids binary, terms binary, frequencies binary, rows binary, n_nodes long, top long, quarters binary, n_cells long, drops binary"


def spread(x: np.ndarray) -> np.ndarray:
    """The lower 32 bits of each number, moved to every other bit."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype: type, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


def grow_tree(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int) -> tuple[np.ndarray, int, np.ndarray]:
    """(filled quarters of each inner node, highest impact, difference of every other
    node to its parent), level by level from the root."""
    codes = spread(rows) << np.uint64(1) | spread(columns)
    order = np.argsort(codes)
    codes, highest = codes[order], impacts[order]
    quarters, drops = [], []
    for _ in range(height):
        parents = codes >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        above = np.maximum.reduceat(highest, first)
        quarters.append(np.bitwise_or.reduceat((1 << (codes & np.uint64(3)).astype(np.int64)).astype(np.uint8), first))
        drops.append(np.repeat(above, np.diff(np.append(first, len(codes)))) - highest)
        codes, highest = parents[first], above
    return np.concatenate(quarters[::-1]), int(highest[0]), np.concatenate(drops[::-1]).astype(np.uint32)


@dataclass
class Totals:
    """Documents with a term, and all their terms."""

    documents: int
    terms: int


def build_blocks(totals: Totals, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task code that turns documents into blocks of the index."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            at = 0
            for data, offsets in pieces(batch["text"], block_bytes):
                ids = batch["doc_id"].slice(at, len(offsets) - 1).fill_null(-1).to_numpy()
                at += len(ids)
                data = LOWER[data]
                starts, ends, bounds = word_spans(data, offsets, NO_WORD)
                if not len(starts):
                    continue
                by_id = np.argsort(ids, kind="stable")
                column = np.empty(len(ids), np.int64)
                column[by_id] = np.arange(len(ids))
                lengths = np.diff(bounds)
                terms, term = np.unique(hasher.spans(data, starts, ends), return_inverse=True)
                cells, times = np.unique(term << 32 | np.repeat(column, lengths), return_counts=True)
                term, documents = cells >> 32, cells & (1 << 32) - 1
                frequencies = np.bincount(term)
                row = np.empty(len(terms), np.int64)
                row[np.argsort(-frequencies, kind="stable")] = np.arange(len(terms))
                scale = 10 + 90 * lengths[by_id] * totals.documents // totals.terms
                impacts = 1_000_000_000 * times // (1000 * times + 8 * scale[documents])
                height = max(1, int(max(len(terms), len(ids)) - 1).bit_length())
                quarters, top, drops = grow_tree(row[term], documents, impacts, height)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "doc_ids": ids[by_id].tobytes(),
                            "terms": terms.tobytes(),
                            "frequencies": frequencies.astype(np.uint32).tobytes(),
                            "rows": row.astype(np.uint32).tobytes(),
                            "n_nodes": len(quarters),
                            "top": top,
                            "quarters": packed(quarters),
                            "n_cells": len(drops),
                            "drops": packed(drops),
                        }
                    ]
                )

    return build


class Treap:
    """One block of the index, ready to be searched."""

    def __init__(self, block: dict) -> None:
        self.doc_ids = np.frombuffer(block["doc_ids"], np.int64)
        self.terms = np.frombuffer(block["terms"], np.uint64)
        self.rows = np.frombuffer(block["rows"], np.uint32).astype(np.int64)
        self.height = max(1, int(max(len(self.terms), len(self.doc_ids)) - 1).bit_length())
        inner = unpacked(block["quarters"], np.uint8, block["n_nodes"])
        drops = unpacked(block["drops"], np.uint32, block["n_cells"])
        filled = FILLED[inner]
        self.children = 1 + np.concatenate([np.cumsum(filled) - filled, [0]])
        self.quarters = np.append(inner, np.uint8(0)).astype(np.int64)
        #: The last entry stands for an empty quarter.
        self.highest = np.zeros(len(drops) + 2, np.int64)
        self.highest[0] = block["top"]
        first, last = 0, 1
        for _ in range(self.height):
            size = int(filled[first:last].sum())
            self.highest[last : last + size] = np.repeat(self.highest[first:last], filled[first:last]) - drops[last - 1 : last - 1 + size]
            first, last = last, last + size

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: np.ndarray) -> np.ndarray:
        """``best`` (rows of score, document id; best first) with this block's documents."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        rows, weights = self.rows[at[known]], weights[known]
        nodes, columns, levels = np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bounds = np.array([self.highest[0] * weights.sum()])
        while len(bounds):
            if len(best) == k:
                first = self.doc_ids[np.minimum(columns << self.height - levels, len(self.doc_ids) - 1)]
                hopeful = (bounds > best[-1, 0]) | (bounds == best[-1, 0]) & (first < best[-1, 1])
            else:
                hopeful = bounds > 0
            nodes, columns, levels, bounds = nodes[hopeful], columns[hopeful], levels[hopeful], bounds[hopeful]
            if not len(bounds):
                break
            order = np.argsort(-bounds, kind="stable")
            now, later = order[:WIDTH], order[WIDTH:]
            below = self.height - 1 - levels[now]
            half = rows >> below[:, None] & 1
            own = nodes[now]
            quarters, children = self.quarters[own], self.children[own]
            opened = []
            for side in (0, 1):
                quarter = 2 * half + side
                child = children + FILLED[quarters & (1 << quarter) - 1]
                opened.append(np.where(quarters >> quarter & 1, child, -1))
            new = np.concatenate(opened)
            new_bounds = self.highest[new] @ weights
            new_columns = np.concatenate([2 * columns[now], 2 * columns[now] + 1])
            new_levels = np.tile(levels[now] + 1, 2)
            done = (new_levels == self.height) & (new_bounds > 0)
            if done.any():
                best = np.concatenate([best, np.stack([new_bounds[done], self.doc_ids[new_columns[done]]], axis=1)])
                best = best[np.lexsort([best[:, 1], -best[:, 0]])][:k]
            on = new_levels < self.height
            nodes = np.concatenate([nodes[later], np.where(new[on] < 0, len(self.quarters) - 1, new[on])])
            columns = np.concatenate([columns[later], new_columns[on]])
            levels, bounds = np.concatenate([levels[later], new_levels[on]]), np.concatenate([bounds[later], new_bounds[on]])
        return best


def query_terms(text: str | None) -> np.ndarray:
    """Hashes of the different terms of a text."""
    data, offsets = next(pieces(pa.array([text], pa.string())))
    data = LOWER[data]
    starts, ends, _ = word_spans(data, offsets, NO_WORD)
    return np.unique(SpanHasher().spans(data, starts, ends))


def index_documents(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, Totals]:
    """The index of ``documents`` (``doc_id``, ``text``), one row for each block of
    about ``block_bytes`` of text, and the totals that its impacts rest on."""

    def count(texts: pa.Array) -> pa.Array:
        own = [np.diff(word_spans(data, offsets, NO_WORD)[2]) for data, offsets in pieces(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *own]))

    counted = documents.select(F.arrow_udf(count, "long")("text").alias("n")).where("n > 0")
    found = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    totals = Totals(found.documents, found.terms)
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return durable(own.mapInArrow(build_blocks(totals, block_bytes), BLOCK)), totals


def document_frequencies(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many documents each of ``terms`` occurs."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, n in zip(batch["terms"], batch["frequencies"]):
                own, n = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(n.as_py(), np.uint32)
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += np.where(own[at] == terms, n[at], 0)
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(total), "n": total[total > 0]})

    found = index.select("terms", "frequencies").mapInArrow(look_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {int(terms[r.term]): r.n for r in found.collect()}


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES, max_items_bytes: int = 1_000_000) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z
    lower-cased.  Rare terms weigh more; further occurrences in a document add less
    and less, and long documents need more of them.  Only scores above 0 count, and
    equal ones go by the smaller id.  Null texts have no terms; repeated documents are
    ranked as often as they occur, repeated items once.  A null ``doc_id`` counts as -1.

    Items beyond ``max_items_bytes`` are searched in several passes over the index.
    """
    index, totals = index_documents(documents, block_bytes)
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // max_items_bytes + 1
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        queries = [query_terms(r.text) for r in own]
        frequencies = document_frequencies(index, np.unique(np.concatenate([np.zeros(0, np.uint64), *queries])))
        weight = lambda n: floor(1000 * log((2 * totals.documents + 2) / (2 * n + 1)))
        weights = [np.array([weight(frequencies.get(int(t), 0)) for t in terms], np.int64) for terms in queries]
        names = spark_names(index.sparkSession, own, items)
        hits = index.mapInArrow(search_blocks(queries, weights, k), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def spark_names(spark: SparkSession, rows: list, items: DataFrame) -> DataFrame:
    """The id of each item by its number in the list."""
    kind = items.schema["item_id"].dataType.simpleString()
    return spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {kind}")


def search_blocks(queries: list[np.ndarray], weights: list[np.ndarray], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task code that searches its blocks one after the other; what one block holds
    spares work in the next."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in queries]
        for batch in batches:
            for row in range(len(batch)):
                treap = Treap({name: batch[name][row].as_py() for name in batch.schema.names})
                best = [treap.search(terms, own, k, b) if len(terms) else b for terms, own, b in zip(queries, weights, best)]
        numbers = np.repeat(np.arange(len(best)), [len(b) for b in best]).astype(np.int32)
        table = np.concatenate([np.zeros((0, 2), np.int64), *best])
        yield pa.RecordBatch.from_pydict({"query": numbers, "doc_id": table[:, 1].copy(), "score": table[:, 0].copy()})

    return search


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
