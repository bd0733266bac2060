"""Importance resampling: separation of labelled rows, exact top-k, made-up odd rows."""

import random

from pyspark.sql import functions as F

from quarry.llm.quality import best_cut, kth_largest, learn_ratios, quality_sample, resample, weigher
from quarry.sources.tables import read_table


def test_good_labels_stay_and_bad_ones_go(spark, sf001):
    got = quality_sample(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").collect()
    kept = {q: [r.selected for r in got if r.quality == q] for q in (0, 1)}
    assert sum(kept[1]) / len(kept[1]) > 0.98
    assert sum(kept[0]) / len(kept[0]) < 0.1


def test_weights_part_labels_they_were_not_learnt_from(spark, sf001):
    docs = read_table(spark, sf001, "documents").join(read_table(spark, sf001, "labels"), "doc_id")
    ratios = learn_ratios(docs, docs.where("quality = 1 and doc_id % 2 = 0").select("doc_id"))
    held_out = docs.where("doc_id % 2 = 1").select("quality", F.arrow_udf(weigher(ratios), "double")("text").alias("w")).collect()
    assert sum((r.w > -0.8) == (r.quality == 1) for r in held_out) / len(held_out) > 0.95


def test_kth_largest_is_exact(spark):
    rng = random.Random(5)
    values = [rng.choice([rng.gauss(0, 1), rng.gauss(0, 1e6), 3.0]) for _ in range(3000)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 1500, 3000):
        assert kth_largest(frame, "v", k, few=20) == sorted(values, reverse=True)[k - 1]


def test_odd_rows(spark):
    docs = [(i, "all is well with this text", "x") for i in range(40)] + [(i, "BAD!! BAD!! BAD!!", "x") for i in range(40, 60)]
    docs += [(None, None, "x"), (61, "", "x"), (61, "", "x"), (62, "well " * 300_000, "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, selected string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 60, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = resample(frame, labels).collect()
    assert len(got) == len(docs)
    assert all(r.selected for r in got if (r.text or "").startswith("all"))
    assert not any(r.selected for r in got if (r.text or "").startswith("BAD"))
    assert {r.log_weight for r in got if not r.text} == {0.0}
    assert sum(r.selected for r in resample(frame.where("doc_id < 50"), labels, keep=7).collect()) == 7
    assert all(r.selected for r in resample(frame, labels.limit(0)).collect())
    assert resample(frame.limit(0), labels).count() == 0


def test_best_cut():
    import numpy as np

    assert 1 < best_cut(np.array([[0, 0], [1, 0], [2, 1], [3, 1]], float)) < 2
    assert best_cut(np.array([[0, 1]], float)) == -np.inf
