"""Answers with the title of the day, and answer counts per question."""

import datetime as dt

from quarry.plans.answers import add_titles, answers_with_titles

DAYS = [dt.date(2024, 1, d) for d in range(1, 8)]


def test_each_answer_gets_the_title_of_its_day(spark):
    history = [
        (1, 1, "old", DAYS[0]),
        (1, 2, "same day", DAYS[2]),
        (1, 3, "same day, later", DAYS[2]),
        (1, 4, "future", DAYS[5]),
        (2, 1, None, DAYS[0]),
        (3, 1, "no start", None),
    ]
    history = spark.createDataFrame(history, "id long, version int, text string, valid_from date")
    asked = [(1, DAYS[0]), (1, DAYS[1]), (1, DAYS[2]), (1, DAYS[4]), (1, DAYS[4]), (1, DAYS[6]), (2, DAYS[1]), (3, DAYS[1]), (4, DAYS[1]), (None, DAYS[1]), (None, DAYS[1])]
    answers = spark.createDataFrame([("f", i, *a) for i, a in enumerate(asked)], "path string, line_no int, question_id int, ds date")
    found = {r.line_no: (r.title, r.version) for r in add_titles(answers, history).collect()}
    later = ("same day, later", 3)
    assert [found[i] for i in range(len(asked))] == [
        ("old", 1), ("old", 1), later, later, later, ("future", 4), (None, 1), (None, None), (None, None), (None, None), (None, None)
    ]
    assert add_titles(answers, history).count() == len(asked)
    assert add_titles(answers.limit(0), history).count() == 0
