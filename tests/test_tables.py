"""Laws of the date-partitioned table sinks and the daily load."""

import datetime as dt
import tempfile

import pytest
from quarry.sinks.warehouse import  check_day

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "text string, link string, id int")


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_check_day_refuses_bad_labels():
    for bad in (None, "None", "2024-1-5", " 2024-01-05", "2024-02-30"):
        with pytest.raises(ValueError):
            check_day(bad)
    assert check_day("2024-02-29") == dt.date(2024, 2, 29)


def _landing(spark):
    # made-up landing lines and specs for the test
    hdr = '"column name",width,datatype'
    specs = [("specs/questions.csv", i + 1, l) for i, l in enumerate([hdr, "text,1000,TEXT", "link,1000,TEXT", "id,10,INTEGER"])]
    specs += [("specs/badges.csv", 1, hdr), ("specs/badges.csv", 2, "b,10,date")]
    lines = [
        ("landing/questions_2022-07-01.json/p0.json", 1, '{"text":"a","link":"/l","id":1}'),
        ("landing/questions_2022-07-01.json/p0.json", 2, '{"text":"b","link":"/l","id":"2"}'),
        ("landing/questions_2022-07-01.json/p0.json", 3, '{"text":"c","link":"/l","id":"x"}'),
        ("landing/questions_2022-07-01.json/p0.json", 4, '{"text":"d"}'),
        ("landing/questions_2022-07-01.json/p0.json", 5, ""),
        ("landing/questions_2022-07-01.json/p0.json", 6, '{"text":"e","li'),
        ("landing/questions_2022-07-01.json/p0.json", 7, '{"text":"%s"}' % ("w" * 1001)),
        ("landing/questions_2022-07-02.json/p0.json", 1, '{"id":5,"link":"/m","text":"z"}'),
        ("landing/top_tags_2022-07-01.json/p0.json", 1, '{"tag":"x"}'),
        ("landing/badges_2022-07-01.json/p0.json", 1, '{"b":"x"}'),
    ]
    return (
        spark.createDataFrame(lines, "path string, line_no int, line string"),
        spark.createDataFrame(specs, "spec_path string, line_no int, line string"),
    )
