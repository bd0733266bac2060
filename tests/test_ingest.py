"""Pages into any table whose records are anchors."""

import datetime as dt

import pytest

from quarry.plans.ingest import ingest_pages
from quarry.sinks.warehouse import Warehouse
from quarry.sources.specs import TableSpec


def test_rule_and_spec_are_the_callers(spark, tmp_path):
    html = '<a class="tag" href="/tags/7/x">one</a><a class="tag" href="/t">much too long</a><a class="s-link">no</a>'
    pages = spark.createDataFrame([(1, "2024-01-01", 200, html), (2, "2024-01-01", 500, html), (3, "2024-01-02", 200, html)], "page_id long, ds string, http_status int, html string")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    tags = TableSpec("tags", (("id", "int", None), ("text", "varchar(5)", 5)))
    rule = {"spec": tags, "match": {"class": "tag"}, "id_pattern": r"^/tags/([0-9]+)/"}
    with pytest.raises(ValueError):
        ingest_pages(pages, warehouse, f"{tmp_path}/landing", "None", **rule)
    for _ in range(2):
        report = ingest_pages(pages, warehouse, f"{tmp_path}/landing", "2024-01-01", **rule)
        assert [tuple(r) for r in report.collect()] == [(dt.date(2024, 1, 1), 1, 2, 1)]
    assert [tuple(r) for r in warehouse.scan("tags").collect()] == [(7, "one", dt.date(2024, 1, 1))] * 2
    assert [tuple(r) for r in spark.read.json(f"{tmp_path}/landing/tags_2024-01-01.json").collect()] == [(7, "one")]
    empty = ingest_pages(pages, warehouse, f"{tmp_path}/landing", "2024-01-09", **rule)
    assert [tuple(r)[1:] for r in empty.collect()] == [(0, 0, 0)]
