"""Values that real files hold and that parsers tend to misread."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.html_anchors import walk_anchors
from quarry.functions.values import parse_date, parse_int32, parse_int64
from quarry.functions.workers import json_line_problem
from quarry.operators.robots import decide, parse_rules
from quarry.plans import streams


def test_line_breaks_are_no_part_of_a_value(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("2024-01-05",), ("2024-01-05\n",)], "v string")
    got = rows.select(parse_int32("v"), parse_int64("v"), parse_date("v")).collect()
    day = dt.date(2024, 1, 5)
    assert [tuple(r) for r in got] == [(12, 12, None), (None, None, None), (None, None, None), (None, None, day), (None, None, None)]


def test_only_strict_json_counts():
    assert [json_line_problem(x) for x in ('{"id": NaN}', '{"a": -Infinity}', '{"a": 1}')] == ["invalid", "invalid", None]


def test_stray_end_tags_part_no_text():
    assert [texts for _, texts in walk_anchors("<a>x</span>y</a><a>x<b>n</b>y</a>")[0]] == [["xy"], ["x", "y"]]


def test_agent_with_an_empty_rule_may_fetch_everything(spark):
    body = "User-agent: mybot\nDisallow:\n\nUser-agent: *\nDisallow: /\n"
    robots = spark.createDataFrame([("h.example.com", 200, body)], "host string, http_status int, body string")
    urls = spark.createDataFrame([("h.example.com", "http://h.example.com/a")], "host string, absolute_url string")
    allowed = lambda agent: decide(urls, parse_rules(robots), robots, agent).first().allowed
    assert (allowed("mybot"), allowed("other")) == (True, False)


@pytest.mark.parametrize("name", ["stream_ingest", "stream_daily_counts", "stream_dedupe_items", "stream_hourly_host_items"])
def test_streams_read_folders_as_they_read_files(spark, sf0001, tmp_path, name):
    events = spark.read.parquet(f"{sf0001}/item_events.parquet")
    events.coalesce(1).write.parquet(
        f"{tmp_path}/item_events.parquet"
    )
    totals = lambda root: getattr(streams, name)(spark, root).agg(F.count("*")).first()[0]
    assert totals(str(tmp_path)) == totals(sf0001) > 0
