"""Keep good documents by importance resampling.

Two generative models over hashed n-grams are counted: one of documents known
to be good (the target), one of all documents (the raw text).  The log of their
ratio, per word so that length doesn't matter, is a document's importance
weight; Gumbel noise on the weights turns a plain top-k into a sample without
replacement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.names import free_name
from quarry.llm.textbytes import KINDS, WHITE_SPACE, SpanHasher, pieces, word_spans
from quarry.sources.tables import read_table
from quarry.workspace import durable

#: Hash buckets for words, and as many again for pairs of word shapes.
BUCKETS = 1 << 14


def hashed_ngrams(hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each word, bucket of its shape and the one before, bounds of rows).

    A shape is the kind of the first, second and last byte, the length, and
    whether the word repeats the one before.
    """
    starts, ends, bounds = word_spans(data, offsets, WHITE_SPACE)
    if not len(starts):
        return starts, starts, bounds
    words, lengths = hasher.spans(data, starts, ends), ends - starts
    kinds = (KINDS[data[starts]] * 7 + KINDS[data[np.minimum(starts + 1, ends - 1)]]) * 7 + KINDS[data[ends - 1]]
    repeats = np.concatenate([[False], words[1:] == words[:-1]])
    shapes = (kinds * 16 + np.minimum(lengths, 15)) * 2 + repeats
    before = np.concatenate([[0], shapes[:-1] + 1])
    first = bounds[:-1][bounds[1:] > bounds[:-1]]
    before[first] = 0
    pairs = (before * 1_000_003 + shapes * 7_919) % BUCKETS
    return (words % np.uint64(BUCKETS)).astype(np.int64), pairs + BUCKETS, bounds


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, raw, target) sums of a whole task, from (text, good)."""
    hasher, raw, target = SpanHasher(), np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
    for batch in batches:
        good, row = batch["good"].to_numpy(zero_copy_only=False).astype(bool), 0
        for data, offsets in pieces(batch["text"]):
            words, pairs, bounds = hashed_ngrams(hasher, data, offsets)
            of_target = np.repeat(good[row : row + len(offsets) - 1], np.diff(bounds))
            row += len(offsets) - 1
            for found in (words, pairs):
                raw += np.bincount(found, minlength=2 * BUCKETS)
                target += np.bincount(found[of_target], minlength=2 * BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, raw[used], target[used])], ["bucket", "raw", "target"])


def learn_ratios(documents: DataFrame, good_ids: DataFrame, prior: float = 1.0) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket, over all documents.

    ``good_ids`` (``doc_id``, no duplicates) is broadcast and must be bounded.
    ``prior`` counts are added on either side, so a bucket with little evidence says little.
    """
    marked = documents.select("doc_id", "text").join(F.broadcast(good_ids.withColumn("good", F.lit(True))), "doc_id", "left")
    counts = (
        marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
        .mapInArrow(count_buckets, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    expected = raw * target.sum() / max(1, raw.sum())
    return np.log((target + prior) / (expected + prior))


def weigher(ratios: np.ndarray) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def weigh(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for text in texts:
            weights = [np.zeros(0)]
            for data, offsets in pieces(text):
                words, pairs, bounds = hashed_ngrams(hasher, data, offsets)
                sums = np.concatenate([[0.0], np.cumsum(ratios[words] + ratios[pairs])])
                weights.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)))
            yield pa.array(np.concatenate(weights), pa.float64())

    return weigh


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The exact ``k``-th largest value, by counting ever finer bins; the driver
    sees bin counts and at most about ``few`` values, or one repeated value."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    inside = values.select(F.col(column).alias("v"))
    while True:
        width = (high - low) / 1000
        now = inside.where(F.col("v").between(low, high))
        if width <= abs(high) * 1e-12:
            return low
        counts = dict(map(tuple, now.groupBy(F.floor((F.col("v") - F.lit(low)) / width)).count().collect()))
        if sum(counts.values()) <= few:
            return sorted((r.v for r in now.collect()), reverse=True)[k - 1]
        for chosen in sorted(counts, reverse=True):
            if k <= counts[chosen]:
                break
            k -= counts[chosen]
        edges = now.where(F.floor((F.col("v") - F.lit(low)) / width) == chosen).agg(F.min("v"), F.max("v")).first()
        low, high = edges


def resample(
    documents: DataFrame, labels: DataFrame, keep: int | None = None, max_labels: int = 100_000, sharpness: float = 100, seed: int = 0
) -> DataFrame:
    """Add ``log_weight`` and ``selected`` to ``documents`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``quality``) marks good documents with 1 and bad ones
    with 0; at most ``max_labels`` of its rows are used, those with the smallest
    hash of their id.  All documents count for the raw model and all are weighed
    over their whole text.  ``keep`` documents are sampled; by default as many as
    weigh no less than the cut that best parts good labels from bad.  The chance
    of a document grows with ``exp(sharpness * log_weight)``.

    Null and empty texts weigh 0.  Rows that repeat id and text share their noise
    and are kept or left out together.  Without good or bad labels all is kept.
    """
    known = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    known = durable(known)
    ratios = learn_ratios(documents, known.where("quality = 1").select("doc_id"))
    uniform = (F.xxhash64(F.lit(seed), "doc_id", "text") / F.lit(2.0**64) + 0.5) * (1 - 2.0**-50) + 2.0**-51
    key = free_name("gumbel_key", documents.columns)
    weighed = documents.withColumn("log_weight", F.arrow_udf(weigher(ratios), "double")("text")).withColumn(
        key, F.col("log_weight") * sharpness - F.log(-F.log(uniform))
    )
    scores = durable(weighed.select("doc_id", "log_weight", F.col(key).alias("gumbel_key")))
    if keep is None:
        cut = best_cut(scores.join(F.broadcast(known), "doc_id").select("log_weight", "quality").toPandas().to_numpy(float))
        keep = scores.where(F.col("log_weight") >= cut).count()
    least = kth_largest(scores, "gumbel_key", keep) if 0 < keep < scores.count() else -np.inf if keep else np.inf
    return weighed.withColumn("selected", F.col(key) >= F.lit(float(least))).drop(key)


def best_cut(scored: np.ndarray) -> float:
    """The weight that parts good from bad with the fewest errors, each side counting alike."""
    weight, good = scored[:, 0], scored[:, 1] == 1
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weight, kind="stable")
    lost = np.concatenate([[0], np.cumsum(good[order])]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good[order])]) / (~good).sum()
    at = int((lost + passed).argmin())
    edges = np.concatenate([[-np.inf], weight[order], [np.inf]])
    return float((edges[at] + edges[at + 1]) / 2)


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document and whether the quality sample keeps it."""
    found = resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return found.select("doc_id", "log_weight", "selected")
