"""Main text of pages; all pages are made up for the test."""

import random
from itertools import combinations

from quarry.llm.html_text import align, article_text, extract_articles, heaviest_rising, leaves, page_articles, tree
from quarry.sources.tables import read_table

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class=top>Welcome to our site</div>
<div id="story"><h2>Head &amp; line %d</h2><p>First <b>text</b> of<br>page %d<p>Second&#32;one %d
<form>Sign up</form><div class="comments"><p>Nice!</div></div><div>All rights reserved</div><script>"</p>"</script></body>"""


def test_wrapper_finds_the_varying_part(spark):
    rows = [(i, "http://a.example.com/%d" % i, PAGE % (i, i, i), "old") for i in range(20)]
    rows += [(90, None, None, ""), (91, "x", "", ""), (92, "http://b.example.com", "<p>Lone</p><nav>menu</nav>", ""), (0, *rows[0][1:])]
    got = extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(texts[i] == f"Head & line {i}\nFirst text of page {i}\nSecond one {i}" for i in range(20))
    assert (texts[90], texts[91], texts[92]) == ("", "", "Lone")


def test_tree_matching_keeps_order():
    a, b = (tree(leaves(page)) for page in ("<div>x</div><ul><li>1<li>2</ul><p>y", "<p>y</p><div>x</div><ul><li>1</ul>"))
    assert align(a, b) == (4, {"", "/div", "/ul", "/ul/li"})


def test_heaviest_choice_equals_all_choices():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(0, 8)
        items = list(zip(rng.sample(range(20), n), rng.choices(range(1, 6), k=n)))
        rising = [c for k in range(n + 1) for c in combinations(range(n), k) if all(items[i][0] < items[j][0] for i, j in zip(c, c[1:]))]
        weight, chosen = heaviest_rising(items)
        assert weight == sum(items[i][1] for i in chosen) == max(sum(items[i][1] for i in c) for c in rising)
        assert tuple(chosen) in rising


def test_articles_keep_what_they_share(spark):
    page = "<body><nav>menu</nav><div id=story><h2>Summary</h2><p>The same sentence.<p>Own text of page %d</div><p>Imprint</body>"
    for n in (2, 12):
        rows = [(i, "http://a.example.com", page % i if n == 2 else page.replace("The same sentence", f"Sentence {i}") % i, "kept") for i in range(n)]
        got = extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string, wrapper_root string"))
        texts = {r.page_id: (r.text, r.wrapper_root) for r in got.collect()}
        assert texts == {i: (f"Summary\n{'The same sentence' if n == 2 else f'Sentence {i}'}.\nOwn text of page {i}", "kept") for i in range(n)}


def test_deep_and_wide_pages(spark):
    deep = "<body>" + "<font>" * 5_000 + "all the text</body>"
    wide = "<body>" + "".join(f"<div id=d{i}>{i} %s</div>" for i in range(10_000)) + "</body>"
    rows = [(i, "http://a.example.com", deep + str(i)) for i in range(3)] + [(10 + i, "http://b.example.com", wide.replace("%s", str(i))) for i in range(3)]
    texts = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert texts[1].startswith("all the text") and texts[12].count("\n") == 9_999


def test_damaged_markup():
    assert article_text("<article><h1>A</h1><p>b &lt; c<p>d</article>e", None) == "A\nb < c\nd"
    assert article_text("<article>a<p>cut of<a href='x", None) == "a\ncut of"
    assert article_text("<article>" + "<p>long</p>" * 30_000, None).count("\n") == 29_999


def test_stored_pages(spark, sf001):
    pages = {r.page_id: r.html for r in read_table(spark, sf001, "pages").collect()}
    got = page_articles(spark, sf001).collect()
    assert len(got) == len(pages)
    for r in got:
        article = pages[r.page_id].split("<article>")[1].split("</article>")[0]
        assert r.text == article_text(article, None) and r.n_chars == len(r.text)


def test_names_of_frames_and_longer_names_are_no_asides():
    page = "<body class='has-sidebar widget'><article class=social><h2 id=related-work>Related work</h2><p>Text</article></body>"
    assert article_text(page, None) == "Related work\nText"
    assert article_text("<div class=widget><p>All there is</div>", None) == "All there is"


def test_named_elements_go_where_other_pages_have_them(spark):
    page = "<body><div id=story><p>Long text of page %d<p>Follow us<div class=comments>Nice %d</div>%s</div><p>Imprint</body>"
    rows = [(i, "http://a.example.com", page % (i, i, "<div class=social>On society</div>" * (i == 3))) for i in range(12)]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    wanted = {i: f"Long text of page {i}" + "\nOn society" * (i == 3) for i in range(12)}
    for parts in (1, 12):
        assert {r.page_id: r.text for r in extract_articles(frame.repartition(parts, "page_id")).collect()} == wanted
