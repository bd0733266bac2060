"""Source mixing against its laws and small worked cases; all rows are made up."""

import re
from collections import defaultdict

import pytest

from quarry.llm.mixing import apportion, apportion_blocks, mix_sources, target_sizes

SCHEMA = "doc_id long, source string, text string, size string"


def test_targets_stop_at_the_limit_and_share_the_excess():
    assert target_sizes([10, 100, 100], [1, 1, 1], 3) == [30, 90, 90]
    assert target_sizes([0, 0], [1, 2], 3) == [0, 0]


def test_seats_go_to_the_highest_quotient():
    # Sainte-Laguë's textbook case: 53,000, 24,000 and 23,000 votes for 7 seats
    assert apportion(7, [53000, 24000, 23000], [9, 9, 9]) == [3, 2, 2]
    assert apportion(7, [53000, 24000, 23000], [1, 9, 2]) == [1, 4, 2]
    assert apportion(5, [], []) == []
    assert apportion(10**12, [6e11, 4e11, 3], [10**12, 10**11, 9]) == [9 * 10**11 - 4, 10**11, 4]


def test_blocks_come_near_the_claims():
    assert apportion_blocks(1003, [500.0, 300.0, 203.0], [1500, 900, 609], 10) == [500, 300, 203]
    claims = [500_123.5, 299_999.5, 200_000.0]
    given = apportion_blocks(1_000_123, claims, [3 * int(c) for c in claims], 100)
    assert sum(given) == 1_000_123 and all(abs(g - c) <= 100 for g, c in zip(given, claims))


def test_whole_rows(spark):
    rows = [(1, "a", "x y", "3"), (1, "a", "x y", "4"), (2, None, None, None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), whole_rows=True)
    assert got.columns == ["doc_id", "source", "text", "size", "source_size", "target", "taken"]
    assert sorted((r.doc_id, r.text, r["size"]) for r in got.collect()) == [(1, "x y", 2), (1, "x y", 2), (2, None, 0)]


def test_small_source_beside_a_large_one(spark):
    rows = [(i, "large", "word " * 3000, "") for i in range(200)] + [(900, "small", "a b c", "")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.taken for r in got.where("doc_id = 900").collect()} == {900: 9}


def test_mix_meets_targets_and_survives_odd_rows(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, "word " * (i % 50), "x") for i in range(600)]
    rows += [(5, "hot", "a\x0bb c", "x")] * 4 + [(None, "hot", None, None), (7, "", "", None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id or -1, r["size"]) for r in got) == sorted(
        ((i or -1), len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, _, t, _ in rows
    )
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    taken = defaultdict(int)
    for r in got:
        taken[r.source_size, r.target] += r.taken
    assert sum(t for _, t in taken) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s, t] - t) <= 1 for s, t in taken)
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
