import random
import re
from collections import Counter
from math import floor, log

import pytest

from quarry.llm.ranked_search import benchmark_sources, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score int", "item_id long, text string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        own = set(terms(text))
        scored = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def ranked(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("block_bytes, max_items_bytes", [(300, 60), (1 << 20, 1 << 20)])
def test_equals_scoring_every_document(spark, block_bytes, max_items_bytes):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "The", "x" * 500]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(64)], k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(200)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .,; "), (2003, "the THE the")]
    items = [(i, text(6)) for i in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (23, docs[3][1]), (23, docs[3][1])]
    rng.shuffle(docs)
    frames = spark.createDataFrame([(*d, 0) for d in docs], DOCS).repartition(3), spark.createDataFrame([(*i, 0) for i in items], ITEMS)
    assert ranked(rank_documents(*frames, block_bytes=block_bytes, max_items_bytes=max_items_bytes)) == score_all(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert ranked(rank_documents(docs.limit(0), items)) == ranked(rank_documents(docs, items.limit(0))) == []


def test_stored_documents(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert ranked(benchmark_sources(spark, sf001)) == score_all(docs, items)
