"""Fixed-width, JSON Lines, Hive text and spec parsing on small hand-made inputs."""

import datetime as dt

from quarry.sources.fixed_width import infer_types, read_fixed_width
from quarry.sources.hive_text import read_hive_text
from quarry.sources.landing import discover_files, malformed_lines, parse_records
from quarry.sources.specs import FieldLayout, load_specs, spec_columns, spec_problems

LAYOUT = [FieldLayout("name", "name", 10, "text"), FieldLayout("valid", "valid", 1, "boolean"), FieldLayout("count", "count", 3, "integer")]


def test_fixed_width_lines(spark):
    lines = ["Diabetes  1 1", "Asthma,   0-14", "  Stroke  1122", "Flu       1abc", "Gout      2", "a ,       0  7", "Cold", ""]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no int, line string")
    got = read_fixed_width(df, LAYOUT).orderBy("line_no").collect()
    assert [(r["name"], r["valid"], r["count"]) for r in got] == [
        ("Diabetes", True, 1),
        ("Asthma", False, -14),
        ("Stroke", True, 122),
        ("Flu", True, None),
        ("Gout", True, None),
        ("a ", False, 7),
        ("Cold", None, None),
        ("", None, None),
    ]


def test_fixed_width_strips_unicode_white_space(spark):
    df = spark.createDataFrame([("\u00a0x\t       1  5\u3000",)], "line string")
    r = read_fixed_width(df, LAYOUT).first()
    assert (r["name"], r["valid"], r["count"]) == ("x", True, 5)


def test_type_inference(spark):
    layout = [FieldLayout("A", "a", 3, "text"), FieldLayout("B", "b", 4, "text"), FieldLayout("C", "c", 3, "text")]
    df = spark.createDataFrame([("1  1.5 x",), (" NA2   y",), ("   ",), ("-3     ",)], "line string")
    got = {r.column_name: (r.position, r.inferred_type, r.num_missing) for r in infer_types(df, layout).collect()}
    assert got == {"A": (1, "bigint", 1), "B": (2, "double", 1), "C": (3, "string", 1)}


def test_json_lines(spark):
    # made-up landing lines for the test
    lines = [
        '{"text":"a","link":"/l","id":1}',
        '{"text":"b","link":"/l","id":"2"}',
        '{"text":"c","link":"/l","id":"x"}',
        '{"text":"d"}',
        "",
        '{"text":"e","li',
        '[{"text":"f"}]',
        '{"text":"g"} trailing',
        '{"text":5,"link":null,"id":3.0,"extra":1}',
        '  {"text":"\\u00e9"}  ',
    ]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "path string, line_no int, line string")
    recs = parse_records(df).orderBy("line_no").collect()
    got = [(r.line_no, r.fields.get("text"), r.fields.get("link"), r.fields.get("id")) for r in recs]
    assert got == [(1, "a", "/l", "1"), (2, "b", "/l", "2"), (3, "c", "/l", "x"), (4, "d", None, None), (9, "5", None, "3.0"), (10, "\u00e9", None, None)]
    bad = {r.line_no: r.reason for r in malformed_lines(df).collect()}
    assert bad == {5: "blank", 6: "invalid", 7: "not_object", 8: "invalid"}


def test_landing_file_names(spark):
    paths = [
        "landing/questions_2022-07-01.json/part-0.json",
        "landing/top_tags_2022-07-01.json",
        "landing/questions_None.json",
        "landing/questions.json",
        "landing/questions_2024-02-30.json/p.json",
        "landing/questions_2022-07-02.json",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.table_name, r.file_date) for r in discover_files(df).collect()}
    assert got == {
        paths[0]: ("questions", dt.date(2022, 7, 1)),
        paths[1]: ("top_tags", dt.date(2022, 7, 1)),
        paths[4]: ("questions", None),
        paths[5]: ("questions", dt.date(2022, 7, 2)),
    }
    assert {r.path for r in discover_files(df, "2022-07-01").collect()} == {paths[0], paths[1]}


def test_hive_text(spark):
    # made-up warehouse lines for the test
    lines = [
        ("w/questions/ds=2022-07-07/p", "a\x01/l\x0112"),
        ("w/questions/ds=None/p", "\\N\x01/l\x01\\N"),
        ("w/questions/ds=2022-07-06/p", "x\\y\r\x01/l"),
        ("w/questions/ds=2022-07-06/p", "only"),
    ]
    df = spark.createDataFrame(lines, "path string, line string")
    got = [(r.text, r.link, r.id, r.ds_label, r.ds) for r in read_hive_text(df, ["text", "link", "id"], {"id": "int"}).collect()]
    assert got == [
        ("a", "/l", 12, "2022-07-07", dt.date(2022, 7, 7)),
        (None, "/l", None, "None", None),
        ("x\\y\r", "/l", None, "2022-07-06", dt.date(2022, 7, 6)),
        ("only", None, None, "2022-07-06", dt.date(2022, 7, 6)),
    ]


def _specs(spark, files):
    rows = [(f"specs/{t}.csv", i + 1, line) for t, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "spec_path string, line_no int, line string")


def test_spec_schema_and_problems(spark):
    hdr = '"column name",width,datatype'
    specs = _specs(
        spark,
        {
            "questions": [hdr, "text,1000,TEXT", "link,1000,TEXT", "id,10,INTEGER"],
            "testformat1": [hdr, " Name ,10, text ", "valid,1,BOOLEAN", "count,3,integer", "amt,9,DECIMAL", "c,2,char"],
            "bad": [hdr, "a,0,TEXT", "b,x,FLOAT", "A,3,text", "ds,1,TEXT"],
            "empty": [hdr],
            "nohead": ["name,width,type", "a,1,TEXT"],
        },
    )
    cols = {(r.table_name, r.position): (r.column_name, r.data_type) for r in spec_columns(specs).collect()}
    assert cols[("testformat1", 1)] == ("name", "varchar(10)")
    assert cols[("testformat1", 2)] == ("valid", "boolean")
    assert cols[("testformat1", 3)] == ("count", "int")
    assert cols[("testformat1", 4)] == ("amt", "decimal(9,0)")
    assert cols[("testformat1", 5)] == ("c", "char(2)")
    assert cols[("testformat1", 6)] == ("ds", "date")
    assert cols[("questions", 4)] == ("ds", "date")
    assert {t for t, _ in cols} == {"questions", "testformat1"}
    probs = {(r.table_name, r.line_no, r.problem) for r in spec_problems(specs).collect()}
    assert probs == {
        ("bad", 2, "bad_width"),
        ("bad", 3, "bad_width"),
        ("bad", 3, "unsupported_type"),
        ("bad", 4, "duplicate_name"),
        ("bad", 5, "reserved_name"),
        ("empty", 1, "no_columns"),
        ("nohead", 1, "bad_header"),
    }
    assert set(load_specs(specs)) == {"questions", "testformat1"}


def test_conform_overflow_modes(spark):
    import pytest

    from quarry.operators.conform import conform
    from quarry.sources.specs import TableSpec

    spec = TableSpec("t", (("text", "varchar(3)", 3), ("id", "int", None)))
    df = spark.createDataFrame([("abc", 2**33), ("abcd", 5), (None, None)], "text string, id bigint")
    assert sorted(conform(df, spec).collect(), key=repr) == sorted([("abc", None), ("abcd", 5), (None, None)], key=repr)
    assert [r.over_width for r in conform(df, spec, on_overflow="flag").orderBy("id").collect()] == [False, False, True]
    assert conform(df, spec, on_overflow="drop").count() == 2
    with pytest.raises(ValueError):
        conform(df, spec, on_overflow="error")
