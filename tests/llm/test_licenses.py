"""Notices are recognised, and files inherit from the nearest directory above."""

from shoplens.llm.licenses import TEMPLATES, TEXTS, find_licences

GPL, MIT = TEMPLATES["GPL-3.0"], TEMPLATES["MIT"]


def test_written_files(spark):
    prose = "The quick brown fox jumps over the lazy dog. " * 20
    files = [
        (0, "a/LICENSE", f"{MIT}, without limits.\nMore text follows here."), (1, "a/b/one.txt", prose), (2, "a/b/c/two.txt", None),
        (3, "a/b/c/three.txt", f"{prose}\n{GPL}\n{prose}"), (4, "a/b/c/COPYING.md", GPL), (5, "top.txt", ""), (6, None, GPL), (7, None, None),
        (8, "ab/x.txt", "You need a driving license to rent this lovely red car in town today"), (1, "a/b/one.txt", prose), (None, "a/z", ""),
        *((10 + k, f"t/{k}", text) for k, text in enumerate(TEMPLATES.values())),
    ]
    got = [(r.doc_id, r.licence, r.inherited_from) for r in find_licences(spark.createDataFrame([(*f, "x") for f in files], "doc_id long, path string, text string, own string")).collect()]
    want = [
        (0, "MIT", None), (1, "MIT", "a"), (2, "GPL-3.0", "a/b/c"), (3, "GPL-3.0", None), (4, "GPL-3.0", None), (5, None, None),
        (6, "GPL-3.0", None), (7, None, None), (8, None, None), (1, "MIT", "a"), (None, "MIT", "a"),
        *((10 + k, name, None) for k, name in enumerate(TEMPLATES)),
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_whole_small_corpus(spark, odd):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = find_licences(docs.withColumn("path", F.concat("source", F.lit("/x")))).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    notices = {
        "General Public License, version 3": "GPL-3.0", "under the MIT License": "MIT", "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    want = {r.doc_id: licence for r in rows for notice, licence in notices.items() if notice in (r.text or "")}
    assert {r.doc_id: r.licence for r in rows if r.licence} == want and set(want.values()) == set(notices.values())


def test_short_notices(spark):
    texts = {
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Released under the BSD 3-Clause License.": "BSD-3-Clause", "Released under the Example License.": None,
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT", "Licensed under the Apache License, Version 1.1.": None,
    }
    files = spark.createDataFrame([(k, f"{k}/x", text) for k, text in enumerate(texts)], "doc_id long, path string, text string")
    assert [r.licence for r in find_licences(files).orderBy("doc_id").collect()] == list(texts.values())


def test_whole_licence_files(spark):
    texts = {path.stem: path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 Example Ltd.\n\n{text}") for name, text in texts.items()]
    files += [(f"{name}/src/code.py", "print(1)") for name in texts]
    # Made up from the text of CC BY, as a licence that has no full text here.
    files += [("other/LICENSE", texts["CC-BY-4.0"].replace("Attribution 4.0", "Attribution-NonCommercial 4.0"))]
    rows = find_licences(spark.createDataFrame([(k, *f) for k, f in enumerate(files)], "doc_id long, path string, text string")).collect()
    got = {r.path: r.licence for r in rows}
    assert {p: got[p] for p in got if not p.startswith("other")} == {f"{name}/{file}": name for name in texts for file in ("LICENSE", "src/code.py")}
    assert got["other/LICENSE"] == "CC-BY-NC-4.0"


def test_file_headers(spark):
    gnu = lambda name, version: (
        "# This program is free software: you can redistribute it and/or modify\n"
        f"# it under the terms of the {name} as published by\n"
        f"# the Free Software Foundation, either version {version} of the License, or\n# (at your option) any later version.\n#\n"
        "# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
        f"# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the\n# {name} for more details.\n#\n"
        f"# You should have received a copy of the {name}\n# along with this program. If not, see <https://www.gnu.org/licenses/>.\n"
    )
    headers = [
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
        ("LGPL-2.1", "# SPDX-License-Identifier: LGPL-2.1-or-later"),
        ("BSD-2-Clause", "# SPDX-License-Identifier: BSD-2-Clause"),
        ("CC-BY-NC-4.0", "<!-- SPDX-License-Identifier: CC-BY-NC-4.0 -->"),
        ("ISC", "; SPDX-License-Identifier: ISC"),
        (None, "// SPDX-License-Identifier: LicenseRef-Example"),
        ("BSD-3-Clause", "governed by a BSD-style license"),
        ("BSD-3-Clause", "// Copyright 2020 The Example Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."),
        ("MIT", "// Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
        ("Apache-2.0", '''# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS.'''),
        ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"),
        ("GPL-2.0", gnu("GNU General Public License", "2")),
        ("GPL-3.0", gnu("GNU General Public License", "3")),
        ("LGPL-3.0", gnu("GNU Lesser General Public License", "3")),
        ("AGPL-3.0", gnu("GNU Affero General Public License", "3")),
    ]
    files = [(k, f"{k}/x.c", f"{header}\n\nint main(void) {{ return 0; }}\n") for k, (_, header) in enumerate(headers)]
    files += [(100 + k, f"prose/{k}", f"The weather of day {k} was fine and the license of a driver is a card.") for k in range(200)]
    rows = find_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == [name for name, _ in headers] + [None] * 200
