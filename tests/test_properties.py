"""Property tests: rendering then extracting, formatting then reading, are identities."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.html_anchors import walk_anchors
from quarry.functions.workers import json_line_problem, title_key

titles = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\r"), min_size=1, max_size=60
)
hrefs = st.from_regex(r"/questions/[0-9]{1,12}/[a-z\-]{0,12}", fullmatch=True)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(titles, hrefs), min_size=1, max_size=8))
def test_render_then_extract(items):
    body = "".join(
        f'<div><a class="s-link" href="{html.escape(h)}">{html.escape(t)}</a>'
        f'<a class="s-link big" href="/x/">decoy</a></div>'
        for t, h in items
    )
    page = f"<html><body><!-- <a class=\"s-link\" href=\"/c/\">c</a> -->{body}</body></html>"
    anchors, _ = walk_anchors(page)
    got = [(attrs["href"], texts) for attrs, texts in anchors if attrs.get("class") == "s-link"]
    assert got == [(h, [t]) for t, h in items]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(max_size=8), st.one_of(st.none(), st.integers(), st.text(max_size=20)), max_size=5))
def test_json_objects_are_accepted(obj):
    import json

    assert json_line_problem(json.dumps(obj)) is None
    assert json_line_problem(json.dumps(obj) + " x") == "invalid"
    assert json_line_problem(json.dumps([obj])) == "not_object"


@settings(max_examples=200, deadline=None)
@given(titles)
def test_title_key_is_idempotent(t):
    k = title_key(t)
    assert title_key(k) == k


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("abcXYZ \t\u00a0"), max_size=30))
def test_title_key_ignores_case_and_spacing(t):
    assert title_key(t.upper()) == title_key(t.lower())
    assert title_key("  " + t.replace(" ", "\t  ") + "\n") == title_key(t)


def test_fixed_width_format_then_read(spark):
    import random

    from quarry.sources.fixed_width import read_fixed_width
    from quarry.sources.specs import FieldLayout

    rnd = random.Random(11)
    layout = [FieldLayout("tag", "tag", 12, "text"), FieldLayout("active", "active", 1, "boolean"), FieldLayout("n", "n", 8, "integer")]
    rows = []
    for i in range(300):
        tag = "".join(rnd.choice("abcxyz-é") for _ in range(rnd.randrange(1, 12)))
        active = rnd.choice([True, False])
        n = rnd.randrange(-9999999, 99999999)
        rows.append((i, tag.ljust(12) + ("1" if active else "0") + str(n).rjust(8), tag, active, n))
    df = spark.createDataFrame([(i, line) for i, line, *_ in rows], "line_no int, line string")
    got = {r.line_no: (r.tag, r.active, r.n) for r in read_fixed_width(df, layout).collect()}
    assert got == {i: (t, a, n) for i, _, t, a, n in rows}


param = st.tuples(st.from_regex(r"[a-z]{1,3}", fullmatch=True), st.from_regex(r"[a-z0-9%]{0,3}", fullmatch=True))
url_parts = st.tuples(
    st.sampled_from(["http", "HTTPS", "Http"]),
    st.from_regex(r"[A-Za-z]{1,5}\.example\.(com|ORG)", fullmatch=True),
    st.from_regex(r"(/[a-z0-9%]{0,4}){0,3}", fullmatch=True),
    st.lists(param, max_size=4),
    st.one_of(st.none(), st.from_regex(r"[a-z]{0,4}", fullmatch=True)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(url_parts, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_canonical_url_laws(spark, parts, rnd):
    from pyspark.sql import functions as F

    from quarry.functions.urls import canonical_url

    pairs = []
    for scheme, host, path, params, frag in parts:
        q = "&".join(f"{k}={v}" for k, v in params)
        shuffled = params[:]
        rnd.shuffle(shuffled)
        q2 = "&".join(f"{k}={v}" for k, v in shuffled)
        a = f"{scheme}://{host}{path}" + (f"?{q}" if q else "")
        b = f"{scheme}://{host}{path}" + (f"?{q2}" if q2 else "") + (f"#{frag}" if frag is not None else "")
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a string, b string")
    out = df.select(canonical_url(F.col("a")).alias("ca"), canonical_url(F.col("b")).alias("cb"))
    out = out.select("ca", "cb", canonical_url(F.col("ca")).alias("cca"))
    for r in out.collect():
        assert r.ca is not None
        assert r.ca == r.cb
        assert r.cca == r.ca
