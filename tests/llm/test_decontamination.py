"""Benchmark matches against a word-by-word search; all texts are made up."""

import random
import re

from quarry.llm.decontamination import find_benchmark


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text, items, n):
    words, hit, found = plain_words(text), set(), set()
    for item, line in items:
        own = plain_words(line)
        for run in [own[i : i + n] for i in range(max(1, len(own) - n + 1))] if own else []:
            for i in range(len(words) - len(run) + 1):
                if words[i : i + len(run)] == run:
                    hit.update(range(i, i + len(run)))
                    if item is not None:
                        found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_plain_search_for_one_and_for_several_automata(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "É1", "c"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(30)] + [(30, None), (31, "?!"), (None, "a a a b"), (2, "B b a a")]
    docs = [(i, text(rng.randint(0, 60)), 1) for i in range(200)] + [(None, None, 1), (1, "", 1), (1, "", 1)]
    docs += [(900, " ".join(["zz"] * 50_000) + f" {items[0][1]}", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, benchmark_hits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (10**6, 60):
        for r in find_benchmark(frame, bench, 4, limit).collect():
            h = r.benchmark_hits
            assert (h.n_words, h.n_hit, h["items"]) == plain_search(r.text, items, 4)
            raw = (r.text or "").encode()
            assert sum(len(plain_words(raw[s.start : s.end].decode())) for s in h.spans) == h.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [(r.benchmark_hits.n_words, r.benchmark_hits.n_hit) for r in find_benchmark(docs, bench).collect()] == [(2, 0)]
    assert find_benchmark(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
