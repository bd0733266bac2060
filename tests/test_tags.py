"""Tags per question summary, and their shares over calendar days with gaps."""

import datetime as dt
import random

from quarry.plans.tags import listed_tags, tag_shares

# Made up for the test: nested and unclosed markup, decoys in comments.
PAGE = """<DIV class=s-post-summary><div><a class="s-link" href="/questions/1/a">A</a></div>
<a class="s-link" href="/questions/9/b">B</a><a class=post-tag> x </a><!-- <a class="post-tag">no</a> --><a class="post-tag"><b>no text</b></a></div>
<a class="post-tag">outside</a><div class="s-post-summary big"><a class="s-link" href="/questions/2/a">C</a></div>
<div class="s-post-summary"><a class="post-tag">lost</a><a class="s-link" href="/users/2">D</a></div>
<div class="s-post-summary"><a class="s-link" href="/questions/3/a">E</a><a class="post-tag">y</a><a class="post-tag">y</a><a class="post-tag">x&amp;</a>"""


def test_tags_stay_within_their_summary(spark):
    pages = [(PAGE, "2024-01-01", 200), (PAGE, "2024-1-1", 200), (PAGE, "2024-01-02", 500), (None, "2024-01-02", 200)]
    pages.append(('<div class="s-post-summary"><a class="s-link" href="/questions/4/a">E</a></div>', "2024-01-01", 200))
    found = listed_tags(spark.createDataFrame(pages, "html string, ds string, http_status int"))
    day = dt.date(2024, 1, 1)
    assert sorted(map(repr, found.collect())) == sorted(
        f"Row(ds={day!r}, id={i}, tag={tag!r})" for i, tag in ((1, " x "), (3, "y"), (3, "x&"), (4, None))
    )


def test_shares_equal_a_plain_count(spark):
    rng = random.Random(1)
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(d) for d in (0, 1, 2, 5, 9, 10, 18, 19, 40)]
    seen = {(rng.choice(days), rng.randint(1, 12), rng.choice(["a", "b", "c", None])) for _ in range(150)} | {(days[0], 1, "rare")}

    def share(period, tag):
        all_ids = {i for d, i, _ in seen if d in period}
        return len({i for d, i, t in seen if d in period and t == tag}) / len(all_ids) if all_ids else None

    expected = {}
    for day, _, tag in seen:
        if tag is not None:
            week = {day - dt.timedelta(n) for n in range(1, 8)}
            expected[day, tag] = len({i for d, i, t in seen if d == day and t == tag}), share({day}, tag), share(week, tag)
    got = tag_shares(spark.createDataFrame(list(seen), "ds date, id int, tag string")).collect()
    assert {(r.ds, r.tag): (r.num_questions, r.share, r.prev_share) for r in got} == expected
