"""Each question is loaded once, on the first run date that finds it."""

import datetime as dt

import pytest

from quarry.plans.daily_crawl import crawl_new_questions
from quarry.sinks.warehouse import Warehouse

URL = "http://qa.example.com/q"


def page(ids, following=None):
    """A listing page made up for the test."""
    items = "".join(f'<a class="s-link" href="/questions/{i}/t">title {i}</a>' for i in ids)
    return items + (f'<a rel="next" href="{following}">next</a>' if following else "")


@pytest.fixture
def crawls(spark):
    long_title = f'<a class="s-link" href="/questions/7/t">{"x" * 1001}</a>'
    pages = [
        (1, f"{URL}1", page([1, 2], "q2")),
        (2, f"{URL}2", page([3, 2], "q1") + long_title),
        (3, f"{URL}3", page([2, 4]) + '<a class="s-link" href="/users/1">no id</a>'),
        (4, f"{URL}4", page([5, 4, 1])),
    ]
    runs = [(11, f"{URL}1", "2024-01-02"), (10, f"{URL}3", "2024-01-02"), (12, f"{URL}4", "2024-01-03"), (13, f"{URL}4", "None"), (14, f"{URL}9", "2024-01-05")]
    stored = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr(
        "*", "1L AS crawl_id", "timestamp'2024-01-01' AS fetched_at", "200 AS http_status"
    )
    return stored, spark.createDataFrame(runs, "crawl_id long, seed_url string, ds string")


def rows(warehouse):
    return sorted((r.id, r.text, r.ds.day, r.crawl_id) for r in warehouse.scan("questions").collect())


def test_first_date_wins(spark, tmp_path, crawls):
    expected = [(1, "title 1", 2, 11), (2, "title 2", 2, 10), (3, "title 3", 2, 11), (4, "title 4", 2, 10), (5, "title 5", 3, 12)]
    whole = Warehouse(spark, f"{tmp_path}/whole")
    crawl_new_questions(*crawls, whole, f"{tmp_path}/landing")
    assert rows(whole) == expected

    daily = Warehouse(spark, f"{tmp_path}/daily")
    for day in ("2024-01-02", "2024-01-03", "2024-01-02", "2024-01-03"):  # each date twice
        crawl_new_questions(*crawls, daily, f"{tmp_path}/landing2", [day])
    assert rows(daily) == expected
    landed = spark.read.json(f"{tmp_path}/landing2/questions_2024-01-03.json")
    assert sorted(r.id for r in landed.collect()) == [1, 4, 5]
    assert spark.read.json(f"{tmp_path}/landing/questions_2024-01-02.json").count() == 7
