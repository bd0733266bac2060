"""Split records are put together as a plain loop over each file would."""

import random

from quarry.plans.legacy import hive_text_read, legacy_record_repair
from quarry.sources.hive_text import join_split_records


def loop(lines):
    """Records of one file, and the lines left over."""
    records, open_lines = [], []
    for number, line in enumerate(lines, 1):
        open_lines.append((number, line))
        joined = "\n".join(text for _, text in open_lines)
        if joined.count("\x01") >= 2:
            records.append((open_lines[0][0], len(open_lines), joined, True))
            open_lines = []
    left = [(open_lines[0][0], len(open_lines), "\n".join(t for _, t in open_lines), False)] if open_lines else []
    return records + left


def test_chunks_give_what_a_loop_gives(spark):
    rng = random.Random(3)
    kinds = ["", "a", "b\x01c", "\x01", "d\x01e\x01f", "\x01g\x01\x01h"]
    files = {f"f{i}": rng.choices(kinds, weights=[1, 2, 4, 2, rng.choice([0, 3]), 1], k=rng.randint(1, 60)) for i in range(40)}
    rows = [(path, i, line) for path, own in files.items() for i, line in enumerate(own, 1)]
    rng.shuffle(rows)
    got = join_split_records(spark.createDataFrame(rows, "path string, line_no int, line string"), chunk_lines=7)
    found = sorted((r.path, r.line_no, r.num_lines, r.line, r.complete) for r in got.collect())
    assert found == sorted((path, *record) for path, own in files.items() for record in loop(own))


def test_whole_lines_stay_as_they_are(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/warehouse_lines.parquet")
    repaired = legacy_record_repair(spark, sf0001)
    whole = lines.where("size(split(line, '\x01')) < 3").select("path").distinct()
    columns = ["path", "line_no", "text", "link", "id", "ds"]
    got, expected = (df.join(whole, "path", "left_anti").select(columns) for df in (repaired, hive_text_read(spark, sf0001)))
    assert got.count() and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
