"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent n-grams in order.  A document gets
such a list too; the language with the smallest out-of-place distance wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.textbytes import pieces
from quarry.sources.tables import read_table

#: Letters a to z are 1 to 26, bytes beyond ASCII follow; all else parts words.
LETTERS = np.zeros(256, np.int32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LETTERS[128:] = np.arange(27, 155)
BASE = 155


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers with one 0 between words, and the rows' new offsets."""
    codes = LETTERS[data]
    if len(data):
        latin = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
        codes[1:][latin] += 0x20  # capital accented letters of Latin-1 to small ones
    keep = codes > 0
    keep[1:] |= keep[:-1]
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def ngrams(codes: np.ndarray) -> np.ndarray:
    """All one- to three-letter n-grams as numbers; none spans two words."""
    one, two = codes[codes > 0], codes[:-1] * BASE + codes[1:]
    middle = codes[1:-1] > 0
    three = (two[:-1] * BASE + codes[2:])[middle]
    return np.concatenate([one, two + BASE, three + BASE + BASE * BASE])


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, ngram, n) sums over a few megabytes each, from (lang, text)."""
    for batch in batches:
        for lang in batch["lang"].unique():
            own = batch.filter(pa.compute.equal(batch["lang"], lang))
            for data, offsets in pieces(own["text"]):
                gram, n = np.unique(ngrams(letters(data, offsets)[0]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(gram), pa.string()), pa.array(gram, pa.int32()), pa.array(n, pa.int64())],
                    ["lang", "ngram", "n"],
                )


def learn_profiles(labelled: DataFrame, size: int = 300) -> pd.DataFrame:
    """The ``size`` most frequent n-grams of each language, over all rows of
    (``lang``, ``text``) with a language: columns ``lang``, ``ngram``, ``place``."""
    counts = (
        labelled.where("lang is not null")
        .select("lang", "text")
        .mapInArrow(count_ngrams, "lang string, ngram int, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    return counts.select("lang", "ngram", (F.row_number().over(order) - 1).alias("place")).where(F.col("place") < size).toPandas()


def ranker(profiles: pd.DataFrame, size: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    langs = sorted(profiles["lang"].unique())
    known = np.unique(profiles["ngram"].to_numpy(np.int32))
    places = np.full((len(known) + 1, len(langs)), -1, np.int32)
    for i, lang in enumerate(langs):
        own = profiles[profiles["lang"] == lang]
        places[np.searchsorted(known, own["ngram"]), i] = own["place"]

    def distance(codes: np.ndarray) -> np.ndarray:
        """Mean out-of-place distance to each language, 0 to 1."""
        gram, n = np.unique(ngrams(codes), return_counts=True)
        gram = gram[np.argsort(-n, kind="stable")[:size]]
        at = np.searchsorted(known, gram)
        at[known[np.minimum(at, len(known) - 1)] != gram] = len(known)
        own = places[at]
        apart = np.abs(own - np.arange(len(gram), dtype=np.int32)[:, None])
        return np.where(own < 0, size, apart).mean(axis=0) / size

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in texts:
            found, row = [], 0
            for data, offsets in pieces(text):
                codes, places_of = letters(data, offsets)
                for start, end in zip(places_of[:-1], places_of[1:]):
                    own = codes[start:end]
                    has_letter = bool(((own > 0) & (own < 27)).any()) or any(map(str.isalpha, text[row].as_py() or ""))
                    row += 1
                    if has_letter and langs:
                        far = distance(own)
                        best = int(far.argmin())
                        found.append({"lang": langs[best], "score": 1.0 - float(far[best])})
                    else:
                        found.append({"lang": "und", "score": 0.0})
            yield pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predict


def identify_language(documents: DataFrame, profiles: pd.DataFrame, size: int = 300) -> DataFrame:
    """Add ``language`` (``lang``, ``score``) to ``documents`` from its whole ``text``.

    The score is 1 minus the mean out-of-place distance.  Null texts and texts
    without a letter are ``und`` with score 0, as is everything when there are
    no profiles; ties go to the first language in code point order.
    """
    return documents.withColumn("language", F.arrow_udf(ranker(profiles, size), "struct<lang:string,score:double>")("text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a checksum of their id, is held out from learning.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text", held_out.alias("held_out"))
    found = identify_language(docs, learn_profiles(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
