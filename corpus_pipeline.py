"""Turn raw documents into a training corpus.

Five stages run one after the other, each over all that the one before it kept:
low quality goes, one document of each group of near-duplicates stays, repeated
passages are cut, documents with benchmark text go, and the rest is mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import link_documents
from quarry.llm.quality import resample
from quarry.llm.repeated_passages import decode_kept, remove_repeats
from quarry.sources.tables import read_table
from quarry.workspace import durable


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality sample rejects."""
    return resample(docs, read_table(spark, sf_dir, "labels")).where("selected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths
    of its five-word shingles."""
    kept = link_documents(docs, words=5, percent=80).where("doc_id is null or doc_id = component_id")
    kept = durable(kept.select("text_key").distinct())
    return docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["text_key"], "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that an earlier place has already."""
    cut = remove_repeats(docs, length=51, keep_first=True, words=True)
    text = F.when(F.col("passages.n_removed") > 0, F.arrow_udf(decode_kept, "string")("passages.kept")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("benchmark_hits.n_hit = 0").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with how many words the mix takes of it."""
    return mix_sources(docs, whole_rows=True)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = durable(stage(spark, docs, sf_dir))
    return docs
