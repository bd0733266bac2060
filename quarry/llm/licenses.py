"""Find the licence of every file of a source tree.

Each line and each paragraph of a file is compared with licence templates by the
cosine of sparse TF-IDF vectors; an SPDX identifier is a vector of one word.  Files without a licence line of their own inherit from the
licence file in the nearest directory above them.  All of it runs as DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either {} of the License, or (at your option) any later version."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
#: Sentences by which files declare common licences.  Relatives are listed each with
#: its own words, as the nearest template wins.
TEMPLATES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", "This program is free software: " + _GNU.format("Affero General Public License", "version 3")],
    "Apache-1.1": ["Licensed under the Apache Software License, Version 1.1", "Licensed under the Apache License, Version 1.1"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 2-Clause License",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", _CC.format("Attribution")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", _CC.format("Attribution-NonCommercial")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", _CC.format("Attribution-ShareAlike")],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "This program is free software; " + _GNU.format("General Public License", "version 2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: " + _GNU.format("General Public License", "version 3"),
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; " + _GNU.format("Lesser General Public License", "version 2.1"),
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "This library is free software: " + _GNU.format("Lesser General Public License", "version 3"),
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
}
#: Licences that hold all clauses of another one and more: found together, the stricter one counts.
STRICTER = ("BSD-3-Clause",)
SPDX = r"(?i)spdx-license-identifier:\s*([a-z0-9.+-]*[a-z0-9+])"
#: Paragraphs of several lines are compared where they speak of one of these.
SUBJECT = "(?i)licen[cs]e|redistribut|permission"
#: By name; source code that deals with licences, such as license.py, isn't one.
LICENSE_FILE = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)"
    r"(?![^/]*\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|lua|php|pl|py|rb|rs|scala|sh|sql|swift|toml|ts|tsx|xml|ya?ml)$)([.-][^/]*)?$"
)


def words_of(text: Column) -> Column:
    """Distinct words in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != ""))


def spdx_tags(license: str) -> list[str]:
    """The identifiers of a licence, in lower case."""
    return [license.lower() + ending for ending in (["", "-only", "-or-later", "+"] if "GPL" in license else [""])]


def detect_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_score: float = 0.7) -> DataFrame:
    """Licence of each row of ``files`` (``path``, ``text``): all columns but the
    text, then ``license``, ``score`` (cosine) and ``declared_in`` (a path).

    All lines of the whole text are compared, and its paragraphs of several lines that
    speak of a licence; the best one at ``least_score`` or above decides, ties going
    to the last name in code point order.  Without one
    the three columns come from the nearest directory at or above the file that
    has a licence file, or are null.  A licence file without such a line declares
    an unknown licence: ``license`` and ``score`` are null, ``declared_in`` is set.
    Null paths have no directory; rows with equal paths share their best line.
    """
    spark = files.sparkSession
    sentences = spark.createDataFrame([(k, t) for k, own in templates.items() for t in own], "license string, sentence string")
    known = sentences.select("license", words_of(F.col("sentence")).alias("words")).collect()
    vocabulary = sorted({w for r in known for w in r.words})
    paragraphs = F.filter(F.split("text", r"\n[\s\p{Punct}]*\n"), lambda p: p.contains("\n") & p.rlike(SUBJECT))
    parts = F.when(F.col("text").rlike(SUBJECT), F.concat(F.split("text", "\n"), paragraphs)).otherwise(F.split("text", "\n"))
    lines = files.select("path", F.explode(parts).alias("line")).select("path", words_of(F.col("line")).alias("words"))
    lines = lines.select("path", F.size("words").alias("n"), F.array_intersect("words", F.lit(vocabulary)).alias("shared"))

    # One row per template word, counted over every line; other words are taken as the rarest.
    frequency = {r.w: r.n for r in lines.select(F.explode("shared").alias("w")).groupBy("w").agg(F.count("*").alias("n")).collect()}
    total = lines.count()
    square = {w: float(_inverse_frequency(total, frequency.get(w, 0)) ** 2) for w in vocabulary}
    rarest = float(_inverse_frequency(total, 0) ** 2)
    weights = F.create_map(*[F.lit(x) for pair in square.items() for x in pair])
    mass = lambda own: F.aggregate(own, F.lit(0.0), lambda sum_, w: sum_ + weights[w])

    scored = lines.where(F.size("shared") > 0).withColumn("mass", mass(F.col("shared")))
    norm = F.col("mass") + (F.col("n") - F.size("shared")) * rarest
    scored = scored.withColumn("norm", norm).where(F.col("mass") >= least_score**2 * F.col("norm"))
    cosines = [
        F.struct(
            (mass(F.array_intersect("shared", F.lit(r.words))) / F.sqrt(F.col("norm") * sum(square[w] for w in r.words))).alias("score"),
            F.lit(r.license).alias("license"),
        )
        for r in known
    ]
    stricter = lambda c: F.struct(c["license"].isin(*STRICTER).alias("strict"), c["score"].alias("score"), c["license"].alias("license"))
    best = scored.select("path", stricter(F.array_max(F.array(*cosines))).alias("best")).where(F.col("best.score") >= least_score)
    # An identifier is a vector of one word: equal or not.
    names = F.create_map(*[F.lit(x) for k in templates for tag in spdx_tags(k) for x in (tag, k)])
    tags = files.where(F.col("text").rlike(SPDX)).select("path", F.explode(F.regexp_extract_all("text", F.lit(SPDX), F.lit(1))).alias("tag"))
    tagged = tags.select("path", F.struct(F.lit(1.0).alias("score"), names[F.lower("tag")].alias("license")).alias("best")).where("best.license IS NOT NULL")
    best = best.union(tagged.select("path", stricter(F.col("best")).alias("best")))
    unknown = files.where(F.col("path").rlike(LICENSE_FILE)).select("path", F.lit(None).cast(best.schema["best"].dataType).alias("best"))
    own = best.union(unknown).groupBy("path").agg(F.max("best").alias("best")).withColumnRenamed("path", "own_path")

    home = F.regexp_extract("own_path", r"^(.*/)?[^/]*$", 1)
    homes = own.where(F.col("own_path").rlike(LICENSE_FILE)).groupBy(home.alias("above")).agg(F.max(F.struct("best", "own_path")).alias("from"))
    folders = files.where("path is not null").select(F.regexp_extract("path", r"^(.*/)?[^/]*$", 1).alias("folder")).distinct()
    steps = F.split("folder", "/")
    up = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.when(i == 1, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, i - 1), "/"), F.lit("/"))))
    inherited = (
        folders.select("folder", F.explode(up).alias("above"))
        .join(homes, "above")
        .groupBy("folder")
        .agg(F.max_by("from", F.length("above")).alias("from"))
    )
    rows = files.drop("text", "license", "score", "declared_in").withColumn("folder_", F.regexp_extract("path", r"^(.*/)?[^/]*$", 1))
    found = rows.join(own, F.col("path") == F.col("own_path"), "left").join(inherited, F.col("folder_") == F.col("folder"), "left")
    chosen = F.when(F.col("own_path").isNull(), F.col("from.best")).otherwise(F.col("best"))
    return found.select(
        *rows.drop("folder_").columns,
        chosen["license"].alias("license"),
        chosen["score"].alias("score"),
        F.coalesce("own_path", "from.own_path").alias("declared_in"),
    )


def _inverse_frequency(total: int, count: int) -> float:
    import math

    return math.log((1 + total) / (1 + count)) + 1
