"""Licence scan on a small source tree made up for the test."""

from pyspark.sql import functions as F

from quarry.llm.licenses import detect_licenses

TREE = [
    ("LICENSE", "The project\n\nReleased under the MIT License.\n"),
    ("readme.md", "Nothing to see"),
    ("lib/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
    ("lib/a/b/code.py", "import os"),
    ("lib/a/own.py", "# This work is licensed under the GNU General Public License, version 3.\n" + "x = 1\n" * 50_000),
    ("lib/a/own.py", None),
    ("library/code.py", ""),
    ("lib/under.py", "under the version of this license we are free"),
    (None, None),
]


def test_own_lines_and_nearest_folder(spark):
    files = spark.createDataFrame([(p, t, 1) for p, t in TREE], "path string, text string, score int")
    got = {r.path: (r.license, r.declared_in) for r in detect_licenses(files).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"),
        "readme.md": ("MIT", "LICENSE"),
        "lib/LICENSE.txt": ("Apache-2.0", "lib/LICENSE.txt"),
        "lib/a/b/code.py": ("Apache-2.0", "lib/LICENSE.txt"),
        "lib/a/own.py": ("GPL-3.0", "lib/a/own.py"),
        "library/code.py": ("MIT", "LICENSE"),
        "lib/under.py": ("Apache-2.0", "lib/LICENSE.txt"),
        None: (None, None),
    }
    assert detect_licenses(files).count() == len(TREE)
    assert detect_licenses(files.limit(0)).count() == 0


def test_lone_files_have_no_licence(spark):
    files = spark.createDataFrame([("a/x", "text"), ("b/LICENSE", "SPDX-License-Identifier: MIT")], "path string, text string")
    got = detect_licenses(files).orderBy("path").select("license", F.round("score", 6)).collect()
    assert [tuple(r) for r in got] == [(None, None), ("MIT", 1.0)]


def test_unknown_licence_of_a_nearer_folder(spark):
    tree = [
        ("LICENSE", "Released under the MIT License"),
        ("mpl/LICENSE", "Mozilla Public License Version 2.0"),
        ("mpl/src/code.c", "int x;"),
        ("tool/license.py", "import os"),
        ("tool/run.py", "import license"),
    ]
    got = {r.path: (r.license, r.declared_in) for r in detect_licenses(spark.createDataFrame(tree, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"),
        "mpl/LICENSE": (None, "mpl/LICENSE"),
        "mpl/src/code.c": (None, "mpl/LICENSE"),
        "tool/license.py": ("MIT", "LICENSE"),
        "tool/run.py": ("MIT", "LICENSE"),
    }


#: Headers as they stand in source files, wrapped and commented.
GNU = """/* This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} as published by
 * the Free Software Foundation; either version {} of the License,
 * or (at your option) any later version.
 */
int main() {{ return 0; }}"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
CLAUSE = """

3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
RELATIVES = [
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "// SPDX-License-Identifier: CC-BY-4.0"),
    ("CC-BY-SA-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("LGPL-2.1", GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("GPL-2.0", GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", GNU.format("program", "General Public License", "3")),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + CLAUSE),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("ISC", "# SPDX-License-Identifier: ISC"),
    (None, "SPDX-License-Identifier: Beerware"),
]


def test_relatives_are_told_apart(spark):
    files = spark.createDataFrame([(f"{i:02}/file", text) for i, (_, text) in enumerate(RELATIVES)], "path string, text string")
    assert [r.license for r in detect_licenses(files).orderBy("path").collect()] == [license for license, _ in RELATIVES]
