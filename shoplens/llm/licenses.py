"""Licences of files, from their own notices or from the nearest directory above.

A file that is the text of a licence is told by that text, other files by their
notices: lines that speak of a licence are compared with notice templates. Both go by
the cosine of sparse TF-IDF vectors; term frequencies are counted over all files. Licence files
pass what they say on to their directory, and a file without a notice of its own
inherits from the nearest directory above it that has one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.workspace import saved

# Notices by which common licences are applied to a work.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal dedication.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Licensed under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# What short notices call the licences.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPL, version 2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPL, version 3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the LGPL, version 2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPL, version 3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
}
SHORT_NOTICES = ("Licensed under {}.", "Released under {}.", "This project is licensed under {} - see the LICENSE file for details.")
# The header that the GNU licences ask for, by name and version.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version. "
    "You should have received a copy of the {} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
GNU_NAMES = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
STYLE_NOTICES = ("Use of this source code is governed by {} license that can be found in the LICENSE file.", "Governed by {} license.")
STYLES = {"BSD-3-Clause": "a BSD-style", "MIT": "an MIT-style"}
# Licences that files name by identifier, besides those that have a full text or another notice.
OTHER_IDENTIFIERS = ("AGPL-3.0", "BSL-1.0", "EPL-2.0", "Unlicense", "Zlib")
IDENTIFIER_NOTICE = "SPDX-License-Identifier: {}"
# Words of a name that many licences share; a short notice counts only where all the other words of the name stand.
SHARED_WORDS = {"the", "license", "version"}
CUES = re.compile("licen[sc]|copyright|permission|redistribut|public domain|governed by|subject to the terms")
TERM = "[a-z0-9]+"
LEAST_COSINE = 0.6
# The full text of each licence, and how alike a whole file must be to it. A word that stands so often in
# a file, and never in the licence, makes it another licence.
TEXTS = Path(__file__).with_name("licence_texts")
LEAST_WHOLE_COSINE = 0.9
FOREIGN_WORD = 3
LICENCE_FILE = r"(?i)^(?:licen[sc]e|copying|notice)(?:[.-][a-z0-9.-]*)?$"


def vector(text: str, worth: dict[str, float], rarest: float) -> dict[str, float]:
    """The TF-IDF vector of a text, of length 1; terms outside the templates count as the rarest."""
    weights = {term: n * worth.get(term, rarest) for term, n in Counter(re.findall(TERM, text.lower())).items()}
    length = sqrt(sum(w * w for w in weights.values()))
    return {term: w / length for term, w in weights.items()}


def notice_lines(text: str) -> list[str]:
    """The lines that speak of a licence."""
    lower, out, done = text.lower(), [], 0
    while found := CUES.search(lower, done):
        start = lower.rfind("\n", 0, found.start()) + 1
        done = lower.find("\n", found.end())
        done = len(lower) if done < 0 else done
        out.append(lower[start:done])
    return out


def notices() -> list[tuple[str, str, set[str]]]:
    """All notices as (licence, text, terms that a passage must hold)."""
    short = [
        (licence, form.format(name), set(re.findall(TERM, name.lower())) - SHARED_WORDS)
        for licence, names in NAMES.items() for name in names for form in SHORT_NOTICES
    ]
    gnu = []
    for licence in GNU_VERSIONS:
        family, version = licence.split("-")
        name, number = GNU_NAMES[family], version.removesuffix(".0")
        gnu.append((licence, GNU_HEADER.format(name, number, name), set(re.findall(TERM, f"{name} {number}".lower())) - SHARED_WORDS))
    style = [(licence, form.format(name), set(re.findall(TERM, name.lower()))) for licence, name in STYLES.items() for form in STYLE_NOTICES]
    identifiers = sorted({*NAMES, *OTHER_IDENTIFIERS, *(path.stem for path in TEXTS.glob("*.txt"))})
    identified = [(name, IDENTIFIER_NOTICE.format(name), set(re.findall(TERM, name.lower()))) for name in identifiers]
    return [(licence, text, set()) for licence, text in TEMPLATES.items()] + short + gnu + style + identified


def whole_licence(text: str, licences: dict[str, dict[str, float]], worth: dict[str, float], rarest: float) -> tuple[str | None, float | None]:
    """The licence whose full text a file is, with their cosine."""
    own, often = vector(text, worth, rarest), {term for term, n in Counter(re.findall(TERM, text.lower())).items() if n >= FOREIGN_WORD}
    cosine, name = max((round(sum(w * own.get(term, 0) for term, w in licence.items()), 12), name) for name, licence in licences.items())
    return (name, cosine) if cosine >= LEAST_WHOLE_COSINE and often <= licences[name].keys() else (None, None)


def _match_task(batches: Iterator[pa.RecordBatch], worth: dict[str, float], rarest: float, least: float, texts: dict[str, str]) -> Iterator[pa.RecordBatch]:
    templates = [(name, vector(text, worth, rarest), needed) for name, text, needed in notices()]
    licences = {name: vector(text, worth, rarest) for name, text in texts.items()}

    def best(text: str | None) -> tuple[str | None, float | None]:
        lines = notice_lines(text or "")
        if lines and (whole := whole_licence(text, licences, worth, rarest))[0]:
            return whole
        top = (-least, None)
        for passage in dict.fromkeys([*lines, "\n".join(lines)]):
            own = vector(passage, worth, rarest)
            for name, template, needed in templates:
                if needed <= own.keys() and (cosine := sum(w * own.get(term, 0) for term, w in template.items())) >= least:
                    top = min(top, (-round(cosine, 12), name), key=lambda x: (x[0], x[1] or "~"))
        return (top[1], -top[0]) if top[1] else (None, None)

    for batch in batches:
        found = [best(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("path"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
        ], names=["doc_id", "path", "own", "cosine"])


def find_licences(files: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file.

    files: ``doc_id``, ``path`` with "/" between directories, and ``text``; other
    columns are left out. Returns doc_id, path, licence, cosine of the file's own
    notice (NULL without one), and ``inherited_from``, the directory that an
    inherited licence comes from. A whole licence text counts before the notices in it. Of several notices the closest to a template
    counts, and of equally close templates the first by name. Empty and NULL texts
    have no notice; a NULL path has no directories. Every row stays.
    """
    files = files.select(F.col("doc_id").cast("bigint"), F.col("path").cast("string"), F.col("text").cast("string"))
    vocabulary = sorted({term for _, text, _ in notices() for term in re.findall(TERM, text.lower())})
    held = F.array_intersect(F.split(F.lower("text"), "[^a-z0-9]+"), F.array(*map(F.lit, vocabulary)))
    counted = files.select(F.explode(F.array_append(F.coalesce(held, F.array().cast("array<string>")), F.lit(""))).alias("term")).groupBy("term").count()
    counts = {r.term: r["count"] for r in counted.collect()}
    total = counts.pop("", 0)
    worth = {term: log((total + 1) / (counts.get(term, 0) + 1)) + 1 for term in vocabulary}
    texts = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    own = saved(files.mapInArrow(
        lambda batches: _match_task(batches, worth, max(worth.values()), least_cosine, texts), "doc_id bigint, path string, own string, cosine double"
    ), "licences").withColumn("directory", F.regexp_extract("path", "^(.*)/[^/]*$", 1))

    given = own.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILE) & F.col("own").isNotNull()).groupBy("directory").agg(
        F.min(F.struct(-F.col("cosine"), F.col("own").alias("own"))).alias("top")
    ).select(F.col("directory").alias("above"), F.col("top.own").alias("passed_on"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = own.where("path is not null").select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above")).join(
        given, "above").groupBy("directory").agg(F.max(F.struct(F.length("above"), "above", "passed_on")).alias("near"))
    return own.join(nearest, "directory", "left").select(
        "doc_id", "path", F.coalesce("own", "near.passed_on").alias("licence"), "cosine",
        F.when(F.col("own").isNull(), F.col("near.above")).alias("inherited_from"),
    )
