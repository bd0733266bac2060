"""Toxicity by a classifier chain.

Categories are predicted one after the other by logistic models.  Each model
also sees the probabilities of the categories before it; in training these come
from models that did not see the row (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbytes import KINDS, LOWER, NO_WORD, SpanHasher, mix, pieces, word_spans
from quarry.sources.tables import read_table
from quarry.workspace import durable

#: A word counts whole and by its first bytes, which catches inflected insults.
PREFIXES = (4, 5, 6)


def features(hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes by kind of feature and word, row of each word): the word, its
    prefixes, and its surface (capitals and the character after it)."""
    starts, ends, bounds = word_spans(data, offsets, NO_WORD)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    if not len(starts):
        return np.zeros((len(PREFIXES) + 2, 0), np.uint64), rows
    hashes = hasher.prefixes(LOWER[data], starts, ends, PREFIXES)
    after = np.where(ends < offsets[1:][rows], KINDS[data[np.minimum(ends, len(data) - 1)]], 7)
    surface = (KINDS[data[starts]] * 8 + KINDS[data[ends - 1]]) * 8 + after
    kinds = np.arange(1, len(PREFIXES) + 2, dtype=np.uint64)[:, None]
    return np.vstack([mix(hashes + kinds), mix(surface.astype(np.uint64))]), rows


@dataclass
class Chain:
    """``known`` holds the sorted hashes of the features in use; column ``c`` of
    ``weights`` has the model of category ``c``: features, then the probabilities
    of earlier categories, then the intercept."""

    categories: list[str]
    known: np.ndarray
    weights: np.ndarray

    def active(self, hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, features) present, each pair once.  ``maybe`` marks the low bits of known hashes."""
        found, rows = features(hasher, data, offsets)
        near = maybe[found & np.uint64(len(maybe) - 1)]
        hashes, rows = found[near], np.broadcast_to(rows, found.shape)[near]
        at = np.searchsorted(self.known, hashes)
        sure = self.known[np.minimum(at, len(self.known) - 1)] == hashes if len(self.known) else at < 0
        pairs = np.unique(rows[sure] * max(1, len(self.known)) + at[sure])
        return np.divmod(pairs, max(1, len(self.known)))

    def marks(self) -> np.ndarray:
        maybe = np.zeros(1 << 20, bool)
        maybe[self.known & np.uint64(len(maybe) - 1)] = True
        return maybe


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 8) -> np.ndarray:
    """Newton's method; the last column of ``x`` is the intercept and isn't shrunk."""
    weights, shrink = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    shrink[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights.astype(np.float32)).astype(np.float64)
        slope = x.T @ (y - p).astype(np.float32) - shrink * weights
        curve = (x * np.maximum(p * (1 - p), 1e-4)[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(curve.astype(np.float64) + np.diag(shrink), slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-3:
            break
    return weights


def log_odds(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much more likely each feature is within a category than outside, in logs."""
    inside, outside = x.T @ labels + 0.5, x.T @ (1 - labels) + 0.5
    return np.log(inside / (labels.sum(axis=0) + 1)) - np.log(outside / ((1 - labels).sum(axis=0) + 1))


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = 3) -> np.ndarray:
    """Weights of all categories from features ``x`` (rows in random order) and 0/1 ``labels``.

    Features are scaled by their log odds, so that shrinking spares the telling
    ones even where few rows have them.
    """
    n, width = x.shape
    scales = np.ones((width + labels.shape[1], labels.shape[1]))
    scales[:width] = np.abs(log_odds(x, labels))
    fold, earlier = np.arange(n) % folds, np.zeros((n, 0), np.float32)
    weights = np.zeros((width + labels.shape[1], labels.shape[1]))
    for c in range(labels.shape[1]):
        own = np.hstack([x * scales[:width, c].astype(np.float32), earlier, np.ones((n, 1), np.float32)])
        full = fit_logistic(own, labels[:, c])
        weights[: width + c, c], weights[-1, c] = full[:-1] * scales[: width + c, c], full[-1]
        held = np.zeros(n)
        if c + 1 < labels.shape[1]:
            for f in range(min(folds, n)):
                held[fold == f] = sigmoid(own[fold == f] @ fit_logistic(own[fold != f], labels[fold != f, c]))
        earlier = np.hstack([earlier, held[:, None].astype(np.float32)])
    return weights


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, rows, rows by category) over a few megabytes each, from (text, marks)."""
    hasher = SpanHasher()
    for batch in batches:
        marks, row = np.array(batch["marks"].to_pylist(), np.int64), 0
        for data, offsets in pieces(batch["text"]):
            found, rows = features(hasher, data, offsets)
            rows = np.broadcast_to(rows, found.shape).ravel()
            _, first = np.unique(mix(rows.astype(np.uint64)) ^ found.ravel(), return_index=True)
            feature, at = np.unique(found.ravel()[first], return_inverse=True)
            own = marks[row : row + len(offsets) - 1][rows[first]]
            row += len(offsets) - 1
            sums = [np.bincount(at, own[:, c], len(feature)).astype(np.int64) for c in range(marks.shape[1])]
            table = pa.FixedSizeListArray.from_arrays(pa.array(np.column_stack(sums).ravel()), marks.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(feature.view(np.int64)), pa.array(np.bincount(at, minlength=len(feature))), table], ["feature", "n", "marked"]
            )


def learn_chain(labelled: DataFrame, categories: list[str], max_rows: int = 20_000, per_category: int = 250, least_rows: int = 5) -> Chain:
    """Fit a chain on (``doc_id``, ``text``, one 0/1 column per category).

    At most ``max_rows`` rows take part, those with the smallest hash of their
    id; the driver holds them as 0/1 features only.  Rows with a null label are
    left out.  A category that never occurs, or no rows, gives probability 0.
    """
    some = (
        labelled.select("doc_id", "text", F.array(*[F.col(c).cast("long") for c in categories]).alias("marks"))
        .where(~F.exists("marks", F.isnull))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    some = durable(some)
    total, *marked = some.agg(F.count("*"), *[F.coalesce(F.sum(F.col("marks")[c]), F.lit(0)) for c in range(len(categories))]).first()
    counts = (
        some.select("text", "marks")
        .mapInArrow(count_features, "feature long, n long, marked array<long>")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), *[F.sum(F.col("marked")[c]).alias(f"n{c}") for c in range(len(categories))])
        .where((F.col("n") >= least_rows) & (F.col("n") < total))
    )
    counts = durable(counts)
    chosen: set[int] = set()
    present = [c for c in range(len(categories)) if marked[c]]
    for c in present:
        share = marked[c] / max(1, total)
        surprise = F.abs(F.col(f"n{c}") - F.col("n") * share) / F.sqrt(F.col("n") * (1 - F.col("n") / total))
        chosen |= {r.feature for r in counts.orderBy(F.desc(surprise), "feature").limit(per_category).collect()}
    known = np.sort(np.array(list(chosen), np.int64).view(np.uint64))
    chain = Chain(categories, known, np.zeros((len(known) + len(categories), len(categories))))
    chain.weights[-1] = -40
    if present:
        rows = some.select("marks", F.arrow_udf(lister(chain), "array<int>")("text").alias("active")).toPandas()
        x = np.zeros((len(rows), len(known)), np.float32)
        for i, own in enumerate(rows["active"]):
            x[i, own] = 1
        used = [*range(len(known)), *(len(known) + c for c in present[:-1]), -1]
        chain.weights[np.ix_(used, present)] = fit_chain(x, np.array(rows["marks"].tolist(), float)[:, present])
    return chain


def lister(chain: Chain) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Task code that lists the features present in each text."""

    def active(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, maybe = SpanHasher(), chain.marks()
        for text in texts:
            found: list[np.ndarray] = []
            for data, offsets in pieces(text):
                rows, own = chain.active(hasher, data, offsets, maybe)
                found += np.split(own.astype(np.int32), np.searchsorted(rows, np.arange(1, len(offsets) - 1)))
            yield pa.array(found, pa.list_(pa.int32()))

    return active


def predictor(chain: Chain) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, maybe, width = SpanHasher(), chain.marks(), len(chain.known)
        for text in texts:
            parts = [np.zeros((0, len(chain.categories)))]
            for data, offsets in pieces(text):
                rows, own = chain.active(hasher, data, offsets, maybe)
                found = np.zeros((len(offsets) - 1, len(chain.categories)))
                for c in range(len(chain.categories)):
                    weights = chain.weights[:, c]
                    sums = np.bincount(rows, weights[own], len(found)) + found[:, :c] @ weights[width : width + c] + weights[-1]
                    found[:, c] = sigmoid(sums)
                parts.append(found)
            yield pa.array(np.vstack(parts).tolist(), pa.list_(pa.float64()))

    return predict


def classify(documents: DataFrame, chain: Chain) -> DataFrame:
    """Add ``toxicity``, a struct with a probability for each category, from the whole ``text``.

    Null and empty texts get what a text without any known feature gets.
    """
    found = documents.withColumn("toxicity", F.arrow_udf(predictor(chain), "array<double>")("text"))
    return found.withColumn("toxicity", F.struct(*[F.col("toxicity")[i].alias(c) for i, c in enumerate(chain.categories)]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is low-quality and that it is toxic, learnt
    from ``labels``; ``is_toxic`` where the latter is at least 0.3."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    sample = labels.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(20_000)
    chain = learn_chain(docs.join(F.broadcast(sample), "doc_id"), ["low_quality", "toxic"])
    return classify(docs, chain).select("doc_id", "toxicity.*", (F.col("toxicity.toxic") >= 0.3).alias("is_toxic"))
