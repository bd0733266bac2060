"""Streaming jobs survive restarts: two runs over arriving files equal one batch."""

import datetime as dt
import os
import tempfile

from quarry.sinks.warehouse import Warehouse
from quarry.streaming.items import daily_counts_job, dedupe_job, read_item_stream, stream_ingest_job

SCHEMA = (
    "event_id bigint, crawl_id bigint, spider string, ds string, emitted_at timestamp, host string, "
    "page_url string, pos int, text string, link string, id bigint"
)


def _events(n0, n1, extra=()):
    t = dt.datetime(2024, 1, 1, 8, 0, 0)
    rows = []
    for i in range(n0, n1):
        ds = ["2024-01-01", "2024-01-02", "None", None, "2024-1-5"][i % 5]
        text = "x" * 1001 if i % 7 == 0 else f"title {i}"
        rows.append((i, 1, "questions", ds, t + dt.timedelta(minutes=i), "qa.example.com", "http://qa.example.com/q", i, text, f"/questions/{i}/a", i * 1000 if i % 3 else 2**33))
    return rows + list(extra)


def _stream(spark, folder):
    return read_item_stream(spark, folder, "*.parquet")


def test_ingest_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    first = _events(0, 20)
    second = _events(20, 40, extra=[first[1]])  # one redelivery in a later file
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"
    warehouse = Warehouse(spark, f"{base}/warehouse")
    stream_ingest_job(_stream(spark, src), warehouse, landing, checkpoint)
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    stream_ingest_job(_stream(spark, src), warehouse, landing, checkpoint)
    stream_ingest_job(_stream(spark, src), warehouse, landing, checkpoint)
    table = warehouse.scan("questions")
    allrows = first + second
    valid = [r for r in allrows if r[3] in ("2024-01-01", "2024-01-02") and len(r[8]) <= 1000]
    assert table.count() == len(valid)
    rejected = spark.read.parquet(warehouse.quarantine_location("questions"))
    assert {r.source.event_id for r in rejected.collect()} == {r[0] for r in allrows} - {r[0] for r in valid}
    assert rejected.count() + table.count() == len(allrows)
    assert spark.read.json(landing).count() == len(valid)
    ids = sorted(r.id for r in table.collect() if r.id is not None)
    assert 2**33 not in ids


def test_daily_counts_and_dedupe_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    first = _events(0, 10)
    second = _events(10, 20, extra=[first[0], first[1]])
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    daily_counts_job(_stream(spark, src), os.path.join(base, "counts"), os.path.join(base, "c1"))
    dedupe_job(_stream(spark, src), os.path.join(base, "dedup"), os.path.join(base, "c2"))
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    daily_counts_job(_stream(spark, src), os.path.join(base, "counts"), os.path.join(base, "c1"))
    dedupe_job(_stream(spark, src), os.path.join(base, "dedup"), os.path.join(base, "c2"))
    counts = {r.ds.isoformat(): r.num_rows for r in spark.read.parquet(os.path.join(base, "counts")).collect()}
    allrows = first + second
    want = {}
    for r in allrows:
        if r[3] in ("2024-01-01", "2024-01-02"):
            want[r[3]] = want.get(r[3], 0) + 1
    assert counts == want
    dedup = spark.read.parquet(os.path.join(base, "dedup"))
    assert dedup.count() == 20
    assert dedup.select("event_id").distinct().count() == 20


def test_hourly_windows_drop_rows_past_the_lateness(spark):
    from quarry.streaming.items import hourly_host_job

    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    os.makedirs(src)

    def ev(eid, hh, mm, host="a.example.com"):
        t = dt.datetime(2024, 1, 1, hh, mm)
        return (eid, 1, "questions", "2024-01-01", t, host, "http://a/q", 1, "t", "/questions/1/a", 1)

    first = [ev(1, 8, 10), ev(2, 8, 20), ev(3, 9, 30), ev(4, 12, 0), ev(5, 8, 40, "b.example.com")]
    second = [ev(6, 7, 30), ev(2, 8, 20), ev(7, 13, 5)]  # a row 4.5 hours late, a redelivery, a new hour
    out, ckpt = os.path.join(base, "hourly"), os.path.join(base, "ckpt")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    hourly_host_job(_stream(spark, src), out, ckpt)
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    hourly_host_job(_stream(spark, src), out, ckpt)
    got = {(r.window_start.hour, r.host): r.num_items for r in spark.read.parquet(out).collect()}
    assert got[(8, "a.example.com")] == 2
    assert got[(8, "b.example.com")] == 1
    assert got[(9, "a.example.com")] == 1
    assert (7, "a.example.com") not in got
    assert all(h < 11 for h, _ in got)  # later hours stay open until the watermark passes them
