"""Anchor extraction, field loading and id parsing on small hand-made pages."""

import tracemalloc

import pyarrow as pa

from quarry.functions.html_anchors import listing_contents, matching_anchors, walk_anchors
from quarry.operators.anchors import extract_anchors, extract_id, question_anchors, question_items


def _pages(spark, htmls, url="http://example.com/q"):
    return spark.createDataFrame([(i, url, h) for i, h in enumerate(htmls)], "page_id bigint, url string, html string")


def test_question_records_follow_the_rules(spark):
    html = (
        '<a class="s-link" href="/questions/1/a">A &lt;b&gt; </a>'
        '<a class="s-link" href="/questions/2/a"><b>x</b>y<br>z</a>'
        "<A HREF='/questions/3/a' CLASS=s-link>\u00e9</A>"
        '<a class="s-link" href="/questions/4/a"></a>'
        '<a class="s-link" href="/questions/5">x</a>'
        '<a class="s-link big" href="/questions/6/a">x</a>'
        '<!-- <a class="s-link" href="/questions/7/a">c</a> -->'
        '<script>var s = \'<a class="s-link" href="/questions/8/a">s</a>\';</script>'
        '<a class="s-link" href="/questions/99999999999/a">big</a>'
    )
    got = question_items(question_anchors(_pages(spark, [html]))).orderBy("pos").collect()
    assert [(r.pos, r.text, r.link, r.id) for r in got] == [
        (1, "A <b> ", "/questions/1/a", 1),
        (2, "y", "/questions/2/a", 2),
        (3, "\u00e9", "/questions/3/a", 3),
        (4, None, "/questions/4/a", 4),
        (5, "x", "/questions/5", None),
        (6, "big", "/questions/99999999999/a", None),
    ]


def test_direct_texts_and_attributes():
    anchors, base = walk_anchors(
        '<base href="/root/"><base href="/other/">'
        '<a class="s-link" href="/q" class="x" data-x=1>x<b>y</b>z a &amp; b<!-- c -->w</a>'
    )
    attrs, texts = anchors[0]
    assert base == "/root/"
    assert attrs == {"class": "s-link", "href": "/q", "data-x": "1"}
    assert texts == ["x", "z a & b", "w"]


def test_text_with_a_bare_less_than_is_one_node():
    (attrs, texts), = walk_anchors('<a href="/q">a < b</a>')[0]
    assert texts == ["a < b"]


def test_extract_id_pattern(spark):
    df = spark.createDataFrame(
        [("/questions/12/x",), ("/questions/12",), ("http://a/questions/12/x",), (None,), ("/Questions/1/x",)], "link string"
    )
    assert [r[0] for r in df.select(extract_id("link")).collect()] == [12, None, None, None, None]


def test_no_match_gives_no_rows(spark):
    assert extract_anchors(_pages(spark, ["<p>nothing</p>", None]), equal={"class": "s-link"}).count() == 0


def test_add_id_error_modes(spark):
    import pytest

    from quarry.operators.anchors import add_id

    df = spark.createDataFrame([("/questions/1/a",), ("/questions/2",), (None,)], "link string")
    assert sorted((r.link, r.id) for r in add_id(df, "link").collect() if r.link) == [("/questions/1/a", 1), ("/questions/2", None)]
    assert [r.id for r in add_id(df, "link", on_error="drop").collect()] == [1, None]
    with pytest.raises(ValueError):
        add_id(df, "link", on_error="error")


def _peak(read, count):
    """Bytes of Python objects held at most while ``read`` works through ``count`` made-up pages."""
    html = "".join(f'<a class="s-link" href="/questions/{i}/a">title {i}</a>' for i in range(20))
    batch = pa.record_batch({"page_id": pa.array(range(count)), "html": pa.array([html] * count)})
    tracemalloc.start()
    try:
        rows = read(batch)
        return rows, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_anchor_rows_does_not_grow_with_the_batch():
    run = matching_anchors("html", ["page_id"], {"class": "s-link"}, (), False)
    read = lambda batch: sum(part.num_rows for part in run(iter([batch])))
    (few, small), (many, large) = _peak(read, 50), _peak(read, 1000)
    assert (few, many) == (1000, 20000)
    assert large < 2 * small


def test_memory_of_listing_contents_does_not_grow_with_the_batch():
    read = lambda batch: listing_contents(True)(batch.column("html"))
    (few, small), (many, large) = _peak(read, 50), _peak(read, 1000)
    assert (len(few), len(many)) == (50, 1000) and len(many[999]["items"]) == 20
    assert large < 2 * small
    assert listing_contents(False)(pa.array(["<a class=s-link href=/q>t</a>"])).to_pylist() == [{"next_href": None, "base_href": None, "items": None}]
