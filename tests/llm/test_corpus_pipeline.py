"""The whole pipeline over stored documents, and over odd rows made up for the test."""

import corpus_pipeline
from quarry.sources.tables import read_table
from quarry.workspace import durable


def test_each_stage_keeps_its_promise(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = durable(stage(spark, docs, sf001))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 0.6 * counts[0]
    bad = read_table(spark, sf001, "labels").where("quality = 0")
    assert docs.join(bad, "doc_id").count() <= 2
    assert corpus_pipeline.mix(spark, docs, sf001).count() == counts[4]


def test_odd_rows(spark, sf001):
    schema = read_table(spark, sf001, "documents").schema
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "some words", None, None, 10)]
    docs = spark.createDataFrame(rows, schema)
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            frame = durable(stage(spark, frame, sf001))


def test_repeated_passages_of_over_50_words_go(spark, sf001):
    # made-up words; the longest passage has 254 bytes
    passage = lambda name, n: " ".join(f"{name}{i}" for i in range(100, 100 + n))
    shared = [passage("a", 51), passage("b", 50), "漢字" + "".join(chr(0x4E00 + 7 * i) for i in range(90))]
    texts = [f"first{i} {s} end{i}" for i, s in enumerate(shared)] + [f"later{i}\n{s}\nlast{i}" for i, s in enumerate(shared)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in corpus_pipeline.cut_repeats(spark, docs, sf001).orderBy("doc_id").collect()]
    assert got == [*texts[:3], "later0\n\nlast0", texts[4], "later2\n\nlast2"]
