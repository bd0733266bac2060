"""Repeated passages against a plain count of all windows; texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.repeated_passages import longest_previous, remove_repeats, repeated_passages
from quarry.sources.tables import read_table
from quarry.workspace import checkpoint_root, data_folders


def plain(rows, length, keep_first):
    windows, seen, out = Counter(), set(), []
    for _, text in rows:
        data = (text or "").encode()
        windows.update(data[i : i + length] for i in range(len(data) - length + 1))
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if (window in seen) if keep_first else windows[window] > 1:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc, len(data), sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""), kept))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_plain_count(spark, keep_first):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [word(rng.randrange(15, 90)) for _ in range(12)]
    texts = ["".join(rng.choice([word(rng.randrange(30)), rng.choice(shared)]) for _ in range(rng.randrange(9))) for _ in range(150)]
    texts += [None, "", "x" * 3000, "x" * 19, "ab" * 700, texts[5], texts[6]]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, cuts int").repartition(5)
    got = [(r.doc_id, r.passages.n_bytes, r.passages.n_removed, r.passages.n_spans, bytes(r.passages.kept)) for r in remove_repeats(frame, 20, keep_first).collect()]
    assert sorted(got) == plain(rows, 20, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_passage_framed_differently_in_many_documents(spark, keep_first):
    rng = random.Random(7)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = word(60)
    rows = [(i, word(25) + passage + word(25) + "xy" * (i % 9 * 5)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for most in (0, 500):
        got = remove_repeats(frame, 20, keep_first, most_windows=most).collect()
        assert sorted((r.doc_id, *r.passages[:3], bytes(r.passages.kept)) for r in got) == plain(rows, 20, keep_first)


def test_long_texts_in_pieces(spark):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = word(900)
    rows = [(1, word(131_000) + passage + word(140_000)), (2, word(500) + passage), (3, word(300_000) + passage[:400])]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 400, keep_first=False).orderBy("doc_id").collect()
    assert [tuple(r.passages[:3]) for r in got] == [(271_900, 900, 1), (1400, 900, 1), (300_400, 400, 1)]


def test_longest_previous_factor():
    text = "abaababaabaab"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    shared = lambda a, b: next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or a + k >= len(text)), 0)
    common = [0] + [shared(a, b) for a, b in zip(order, order[1:])]
    assert longest_previous(order, common) == [max((shared(i, j) for j in range(i)), default=0) for i in range(len(text))]


def test_stored_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    wanted = [(*r[:4], hashlib.sha256(r[4]).hexdigest(), r[2] > 0) for r in plain(rows, 400, False)]
    assert sorted(map(tuple, repeated_passages(spark, sf0001).collect())) == wanted


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fragments_do_not_stay_on_disk(spark):
    root = f"{checkpoint_root(spark)}/quarry"
    before = set(data_folders(spark, root))
    shared = "".join(random.Random(7).choices("abcdef", k=60))
    rows = [(i, f"{i} {shared} {i}") for i in range(4)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20, keep_first=False)
    assert all(r.passages.n_removed >= 60 for r in found.collect())
    left = set(data_folders(spark, root)) - before
    assert left and not any("fragment" in spark.read.parquet(f"{root}/{f}").columns for f in left)


def test_crowded_anchors_need_no_further_pass_over_the_texts(spark):
    rng = random.Random(11)
    word = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    common, rare = word(60), word(60)
    rows = [(i, word(25) + (common if i < 200 else rare) + word(25)) for i in range(203)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")

    def texts_read(most_windows):
        read = spark.sparkContext.accumulator(0)

        def count(text):
            read.add(1)
            return text

        counted = frame.select("doc_id", F.udf(count, "string")("text").alias("text"))
        got = remove_repeats(counted, 20, keep_first=False, most_windows=most_windows).collect()
        assert sorted((r.doc_id, *r.passages[:3], bytes(r.passages.kept)) for r in got) == plain(rows, 20, False)
        return read.value

    assert texts_read(500) == texts_read(10**6)
