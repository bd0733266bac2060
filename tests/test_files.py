"""File-based sources and sinks: exact round trips through real files."""

import datetime as dt
import os
import tempfile
from quarry.sources.fixed_width import read_fixed_width_files
from quarry.sources.hive_text import read_hive_text_files
from quarry.sources.specs import FieldLayout


def test_hive_text_files(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    # made-up warehouse records for the test
    parts = {
        "ds=2022-07-07": "a\x01/l\x0112\nb\\x\r\x01/m\x01\\N\n",
        "ds=None": "\\N\x01/n\x017\n",
    }
    for d, body in parts.items():
        os.makedirs(os.path.join(root, d))
        with open(os.path.join(root, d, "part-00000-c000"), "w", newline="") as f:
            f.write(body)
    got = read_hive_text_files(spark, root, ["text", "link", "id"], {"id": "int"})
    rows = sorted(((r.text, r.link, r.id, r.ds_label, r.ds) for r in got.collect()), key=repr)
    assert rows == sorted(
        [
            ("a", "/l", 12, "2022-07-07", dt.date(2022, 7, 7)),
            ("b\\x\r", "/m", None, "2022-07-07", dt.date(2022, 7, 7)),
            (None, "/n", 7, "None", None),
        ],
        key=repr,
    )


def test_fixed_width_files(spark):
    root = tempfile.mkdtemp(prefix="fixed-")
    with open(os.path.join(root, "tag_counts_2024-01-01.txt"), "w") as f:
        f.write("Diabetes  1 1\nAsthma,   0-14\n")
    layout = [FieldLayout("name", "name", 10, "text"), FieldLayout("valid", "valid", 1, "boolean"), FieldLayout("count", "count", 3, "integer")]
    got = sorted((r["name"], r["valid"], r["count"]) for r in read_fixed_width_files(spark, root, layout).collect())
    assert got == [("Asthma", False, -14), ("Diabetes", True, 1)]
