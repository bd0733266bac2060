"""Current-state merge laws and title history."""

import datetime as dt

from quarry.operators.history import merge_latest, title_versions
from quarry.operators.quality import dedupe, partition_counts
from quarry.plans.questions import merge_question_day
from quarry.sinks.buckets import BucketedTable

T0 = dt.datetime(2024, 1, 1, 0, 0)
SCHEMA = "event_id bigint, qid int, text string, link string, day date, emitted_at timestamp"


def _recs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _state(df):
    return sorted((r.id, r.text, r.link, r.first_ds, r.last_ds) for r in df.collect())


def test_merge_order_and_rerun_do_not_matter(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    day1 = [(1, 10, "a", "/a", d1, T0), (2, 11, "b", "/b", d1, T0)]
    day2 = [(3, 10, "a2", "/a", d2, T0), (4, 10, "a3", "/a", d2, T0 + dt.timedelta(hours=1))]
    day3 = [(5, 11, None, "/b", d3, T0), (6, 12, "c", "/c", d3, T0)]
    all_at_once = merge_latest(None, _recs(spark, day1 + day2 + day3))
    in_order = merge_latest(merge_latest(merge_latest(None, _recs(spark, day1)), _recs(spark, day2)), _recs(spark, day3))
    reversed_ = merge_latest(merge_latest(merge_latest(None, _recs(spark, day3)), _recs(spark, day2)), _recs(spark, day1))
    rerun = merge_latest(in_order, _recs(spark, day2))
    want = [(10, "a3", "/a", d1, d2), (11, None, "/b", d1, d3), (12, "c", "/c", d3, d3)]
    for s in (all_at_once, in_order, reversed_, rerun):
        assert _state(s) == want


def test_title_versions_restart_on_change(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    rows = [(1, 7, "A", None, d[0], T0), (2, 7, "A", None, d[1], T0), (3, 7, "B", None, d[2], T0), (4, 7, "A", None, d[3], T0), (5, 8, "x", None, d[4], T0)]
    got = sorted(tuple(r) for r in title_versions(_recs(spark, rows).drop("link")).collect())
    assert got == [
        (7, 1, "A", d[0], d[2], False),
        (7, 2, "B", d[2], d[3], False),
        (7, 3, "A", d[3], None, True),
        (8, 1, "x", d[4], None, True),
    ]


def test_dedupe_and_counts(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, seq int, v string")
    assert sorted(tuple(r) for r in dedupe(df, ["k"], ["seq"]).collect()) == [(1, 2, "b"), (2, 1, "c")]
    existing = spark.createDataFrame([(2,)], "k int")
    assert [tuple(r) for r in dedupe(df, ["k"], ["seq"], existing).collect()] == [(1, 2, "b")]
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 1),)], "ds date")
    assert partition_counts(days, "2024-01-02").collect()[0].num_rows == 0
    assert partition_counts(days).collect()[0].num_rows == 2


def test_sequence_is_consecutive_across_partitions(spark):
    from quarry.operators.history import with_sequence

    df = spark.range(0, 5000).selectExpr("id % 7 AS k", "id AS v").repartition(8)
    got = sorted((r.k, r.v, r.idx) for r in with_sequence(df, ["k", "v"]).collect())
    want = sorted((k, v, i) for i, (k, v) in enumerate(sorted((v % 7, v) for v in range(5000))))
    assert got == want


def test_title_versions_with_a_hot_id(spark):
    import random

    rnd = random.Random(3)
    rows, eid = [], 0
    for qid, n in ((1, 3000), (2, 40), (3, 1)):
        for _ in range(n):
            eid += 1
            day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(30))
            rows.append((eid, qid, rnd.choice("AAB"), None, day, T0 + dt.timedelta(seconds=rnd.randrange(10**6))))
    want = set()
    for qid in (1, 2, 3):
        mine = sorted((r for r in rows if r[1] == qid), key=lambda r: (r[4], r[5], r[0]))
        vers = []
        for r in mine:
            if not vers or r[2] != vers[-1][0]:
                vers.append((r[2], r[4]))
        for i, (t, d) in enumerate(vers):
            nxt = vers[i + 1][1] if i + 1 < len(vers) else None
            want.add((qid, i + 1, t, d, nxt, nxt is None))
    got = {tuple(r) for r in title_versions(_recs(spark, rows).drop("link")).collect()}
    assert got == want


def test_history_merges_days_in_any_order(spark):
    import tempfile

    from quarry.plans.questions import TitleHistory

    d = [dt.date(2024, 1, i) for i in range(1, 5)]
    rows = [
        (1, 7, "A", None, d[0], T0),
        (2, 7, "B", None, d[1], T0),
        (3, 8, "x", None, d[1], T0),
        (4, 7, "A", None, d[2], T0),
        (5, 9, "q", None, d[3], T0),
        (6, 7, "A", None, d[3], T0),
    ]
    recs = _recs(spark, rows).drop("link")
    whole = sorted(tuple(r) for r in title_versions(recs).collect())
    by_day = TitleHistory(spark, tempfile.mkdtemp(prefix="hist-"))
    for day in (d[3], d[1], d[0], d[2], d[1]):  # out of order, one day twice
        got = by_day.merge(recs.where(recs.day == day))
    assert sorted(tuple(r) for r in got.collect()) == whole


def test_new_questions_keep_long_titles(spark):
    import tempfile

    from quarry.plans.questions import NEW_QUESTIONS
    from quarry.sinks.warehouse import Warehouse

    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    w.ensure_table(NEW_QUESTIONS)
    rows = spark.createDataFrame([(1, "t" * 5000, "/questions/1/" + "x" * 2000)], "id int, text string, link string")
    w.append_partition(rows, "new_questions", "2024-01-02")
    got = w.scan("new_questions", "2024-01-02").first()
    assert len(got.text) == 5000 and len(got.link) == 2013


def test_state_goes_on_in_a_new_job(spark, tmp_path):
    from quarry.plans.questions import StateTable, TitleHistory

    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(1, 7, "A", "/a", days[0], T0), (2, 8, "x", "/x", days[0], T0), (3, 7, "B", "/b", days[1], T0)]
    recs = _recs(spark, rows)
    for day in (*days, days[1]):  # a new object each time; the last day runs twice
        part = recs.where(recs.day == day)
        state = StateTable(spark, f"{tmp_path}/state").merge(part)
        history = TitleHistory(spark, f"{tmp_path}/history").merge(part)
    assert sorted((r.id, r.text, r.first_ds, r.last_ds) for r in state.collect()) == [
        (7, "B", days[0], days[1]),
        (8, "x", days[0], days[0]),
    ]
    assert sorted(tuple(r) for r in history.collect()) == [
        (7, 1, "A", days[0], days[1], False),
        (7, 2, "B", days[1], None, True),
        (8, 1, "x", days[0], None, True),
    ]


def version_rows(history):
    return sorted(tuple(r) for r in history.select("id", "version", "text", "valid_from", "valid_to", "is_current").collect())


def test_day_merges_into_the_stored_history(spark, tmp_path):
    d = [dt.date(2024, 1, i) for i in range(1, 8)]
    history = [
        (7, 1, "A", d[0], d[2], False),
        (7, 2, "old merge", d[2], d[4], False),
        (7, 3, "B", d[4], None, True),
        (8, 1, "x", d[5], None, True),
        (9, 1, "kept", d[2], None, True),
    ]
    schema = "id long, version int, text string, valid_from date, valid_to date, is_current boolean"
    BucketedTable(spark, f"{tmp_path}/h", "id", 64).replace(spark.createDataFrame(history, schema))
    before = BucketedTable(spark, f"{tmp_path}/h", "id").folders()
    later = T0 + dt.timedelta(hours=1)
    rows = [(3, 7, "B", later), (2, 7, "b", later), (1, 7, "A", T0), (1, 7, "A", T0), (4, 8, "x", T0), (5, 10, "new", T0)]
    records = spark.createDataFrame(rows, "event_id long, qid int, text string, emitted_at timestamp")
    for _ in range(2):  # the same day again, by a new object
        table = BucketedTable(spark, f"{tmp_path}/h", "id")
        merge_question_day(table, records, d[2])
        assert version_rows(table.read()) == [
            (7, 1, "A", d[0], d[2], False),
            (7, 2, "b", d[2], d[2], False),
            (7, 3, "B", d[2], None, True),
            (8, 1, "x", d[2], None, True),
            (9, 1, "kept", d[2], None, True),
            (10, 1, "new", d[2], None, True),
        ]
    changed = set(table.touched(records, "qid"))
    after = table.folders()
    assert {b for b in before if before[b] != after[b]} <= changed and set(before) - changed


def test_history_without_new_records_stays(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/h", "id")
    records = spark.createDataFrame([(1, 7, "A", T0)], "event_id long, qid int, text string, emitted_at timestamp")
    merge_question_day(table, records.limit(0), dt.date(2024, 1, 1))
    assert table.read() is None
    merge_question_day(table, records, dt.date(2024, 1, 1))
    folders = table.folders()
    merge_question_day(table, records.limit(0), dt.date(2024, 1, 2))
    assert table.folders() == folders and table.read().count() == 1
