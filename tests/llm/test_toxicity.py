"""Classifier chain: held-out accuracy, use of earlier categories, made-up odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.toxicity import classify, fit_chain, learn_chain, sigmoid
from quarry.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = read_table(spark, root, "documents").join(read_table(spark, root, "labels"), "doc_id")
    rows = rows.withColumn("low_quality", 1 - F.col("quality"))
    chain = learn_chain(rows.where("doc_id % 2 = 0"), ["low_quality", "toxic"])
    got = classify(rows.where("doc_id % 2 = 1"), chain).select("toxic", F.col("toxicity.toxic").alias("p")).collect()
    caught = [r.p >= 0.3 for r in got if r.toxic]
    flagged = [r.p >= 0.3 for r in got if not r.toxic]
    # about one label in twelve stands on a text without any toxic word
    assert sum(caught) / len(caught) > 0.88
    assert sum(flagged) / len(flagged) < 0.01


def test_later_categories_learn_from_earlier_ones():
    rng = np.random.default_rng(2)
    x = (rng.random((3000, 6)) < 0.3).astype(np.float32)
    first = (x[:, 0] + x[:, 1] + x[:, 2] >= 2).astype(float)
    weights = fit_chain(x, np.column_stack([first, first]))
    assert weights[6, 1] > 1 and weights[6, 0] == 0
    p = sigmoid(x @ weights[:6, 0] + weights[-1, 0])
    assert ((p > 0.5) == (first == 1)).mean() > 0.99


def test_odd_rows(spark):
    # made-up insults and praise
    rows = [(i, "a kind blorkface for everybody " + "xyz"[i % 3], 1, 0) for i in range(30)]
    rows += [(i, "a kind word for everybody " + "xyz"[i % 3], 0, i % 2) for i in range(30, 90)]
    rows += [(None, None, 0, 0), (91, "", 0, 0), (92, "no label", None, 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, insult int, praise int")
    chain = learn_chain(labelled, ["praise", "insult"])
    texts = ["BLORKFACE!", "such blorkfaces", "a kind word", None, "", "kind " * 300_000 + "blorkface", "a kind word"]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, toxicity int")
    assert [r.toxicity.insult > 0.5 for r in classify(docs, chain).collect()] == [True, True, False, False, False, True, False]
    nothing = learn_chain(labelled.limit(0), ["praise", "insult"])
    assert all(r.toxicity.insult < 0.01 for r in classify(docs, nothing).collect())


def test_category_that_never_occurs(spark):
    # made-up insults
    rows = [(i, f"a kind {'blorkface' if i % 3 else 'word'} for everybody", 0, int(i % 3 > 0)) for i in range(90)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, praise int, insult int")
    docs = spark.createDataFrame([("blorkface",), ("a kind word",)], "text string")
    for categories in (["praise", "insult"], ["insult", "praise"]):
        got = [r.toxicity for r in classify(docs, learn_chain(labelled, categories)).collect()]
        assert [t.insult > 0.5 for t in got] == [True, False]
        assert all(t.praise < 1e-9 for t in got)
