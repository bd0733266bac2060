import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from quarry.llm import collocations
from quarry.llm.collocations import corpus_collocations, rank_collocations, route_suffixes

SCHEMA = "doc_id long, text string, lang string"


def count_all(rows, least=10, most=2000, share=50):
    counts = defaultdict(Counter)
    totals = Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {part for p, n in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * n >= share * own[part]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def test_equals_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "GROUP_WORDS", 500)
    monkeypatch.setattr(collocations, "MOST_COMMON", 12)
    rng = random.Random(5)
    words = ["The", "cat", "sat", "é", "on a", "mat", "x" * 300, "日本", "of"]
    rows = [(i, " ".join(rng.choices(words, range(9, 0, -1), k=60)).replace("cat ", rng.choice(["cat, ", "cat\t ", "cat\n", "cat "])), rng.choice(["en", "de", None])) for i in range(150)]
    rows += [(200, None, "en"), (201, "", "fr"), (202, " .,; ", "it"), (203, "one", "es")] + [rows[0]] * 20
    assert found(rank_collocations(spark.createDataFrame(rows, SCHEMA).repartition(5))) == count_all(rows)
    assert found(rank_collocations(spark.createDataFrame(rows, SCHEMA), least=3, most=15, share=80)) == count_all(rows, 3, 15, 80)


def test_one_row_for_each_group():
    texts = [" ".join(f"w{(i * j) % 97}" for j in range(200)) for i in range(1, 40)]
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"], "text": [t]}) for t in texts]
    rows = [r for b in route_suffixes({"en": ["w0", "w1"]}, {"en": 20})(iter(batches)) for r in b.to_pylist()]
    groups = [(r["lang"], r["counted"], r["route"]) for r in rows]
    assert len(groups) == len(set(groups)) <= 40
    assert all(4 * len(r["lengths"]) == len(r["times"]) and sum(r["lengths"]) == r["suffixes"].count(b" ") for r in rows)


def test_empty_table(spark):
    assert rank_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    assert found(corpus_collocations(spark, sf001)) == count_all(rows)
