"""Licences of source trees: SPDX lines, titles, denials and inheritance.  All files here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wagegrid.llm.license_scan import OTHER, corpus_licences, scan_licences, spdx_expression, spdx_licence


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("mit", "MIT"), ("gpl-2.0-OR-LATER", "GPL-2.0-or-later"), ("LicenseRef-Own", "LicenseRef-Own"), ("GPL-2.0+", "GPL-2.0+"),
        ("MIT or ( apache-2.0 and ISC )", "MIT OR (Apache-2.0 AND ISC)"), ("GPL-2.0-only with Classpath-exception-2.0", "GPL-2.0-only WITH Classpath-exception-2.0"),
        ("", None), ("Apache 2", None), ("MIT OR", None), ("AND MIT", None), ("(MIT", None), ("MIT)", None), ("()", None), ("see/below", None),
    ],
)
def test_spdx_expressions(text, expected):
    assert spdx_expression(text) == expected


def test_spdx_lines_of_one_file_add_up():
    assert spdx_licence(b"/* SPDX-License-Identifier: MIT OR ISC */\r\n# spdx-license-identifier:mpl-2.0\r\n") == "(MIT OR ISC) AND MPL-2.0"
    assert spdx_licence(b"<!-- SPDX-License-Identifier: MIT -->\n// SPDX-License-Identifier: MIT") == "MIT"
    assert spdx_licence(b"# SPDX-License-Identifier: Apache 2") == OTHER
    assert spdx_licence(b'print("SPDX-License-Identifier: MIT")') is None


def test_what_files_say_and_what_they_inherit(spark):
    code = "x = 1\n" * 3
    files = [
        ("LICENSE", "Mozilla Public License\r\nVersion 2.0\r\n\r\nCopyright (c) 2020 Nobody", "MPL-2.0", "notice"),
        ("./top.py", code, "MPL-2.0", ""),
        ("quoted.py", 'print("MIT License")\n', "MPL-2.0", ""),
        ("sold/COPYING", "All rights reserved\n\nAsk first.", OTHER, "notice"),
        ("sold\\deep\\x.py", code, OTHER, "sold"),
        ("lib/Licence.md", "  MIT  License\n  \n  Do as you like.", "MIT", "notice"),
        ("lib/NOTICE", "Thanks to all.", OTHER, "notice"),
        ("lib//./x.py", code, "MIT", "lib"),
        ("lib/license_check.py", code, "MIT", "lib"),
        ("lib/gone.py", "# No longer licensed under the MIT License.", OTHER, "notice"),
        ("lib/gpl.c", "/* This file is free software under the GNU General Public License, version 3. */", "GPL-3.0", "notice"),
        ("empty/LICENSE", " \n", "MPL-2.0", ""),
        ("empty/x.py", None, "MPL-2.0", ""),
    ]
    rows = spark.createDataFrame(files, "path string, text string, expected string, origin string")
    # Columns named like those that the scan uses itself.
    for name in ("file", "directory", "above", "part", "nearest", "inherited", "licensing", "dir", "from", "a.b"):
        rows = rows.withColumn(name, F.lit(1))
    found = scan_licences(rows)
    assert found.columns[-3:] == ["licence", "cosine", "licensed_by"]
    assert {r["path"]: (r["licence"], r["licensed_by"]) for r in found.collect()} == {path: tuple(rest) for path, _, *rest in files}


def test_inheritance_equals_a_walk_up_the_tree(spark):
    rng = random.Random(5)
    folders = {"/".join(rng.choice("abc") for _ in range(rng.randint(1, 5))) for _ in range(60)}
    licensed = {folder: rng.choice(["MIT", "ISC", "MPL-2.0"]) for folder in sorted(folders) if rng.random() < 0.3}
    files = [(f"{folder}/LICENSE", f"SPDX-License-Identifier: {name}") for folder, name in licensed.items()]
    files += [(f"{folder}/{i}.py", "pass") for folder in folders for i in range(3)]

    def walked(path):
        folder = path
        while folder:
            folder = folder.rpartition("/")[0]
            if folder in licensed:
                return licensed[folder], folder
        return None, None

    found = scan_licences(spark.createDataFrame(files, "path string, text string")).where("path like '%.py'").collect()
    assert len(found) == 3 * len(folders)
    assert all((r["licence"], r["licensed_by"]) == walked(r["path"]) for r in found)


def test_documents_and_source_files_are_scanned_together(spark, tmp_path):
    docs = [(1, "News.\nReleased under the MIT License.\nMore news."), (2, "Nothing here."), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    files = [(1, "one", "COPYING", "ISC License"), (2, "one", "a\\b.c", "int x;"), (3, "two", "a/b.c", "int x;")]
    spark.createDataFrame(files, "file_id long, repo string, path string, content string").write.parquet(f"{tmp_path}/source_files.parquet")
    found = {(r["doc_id"], r["file_id"]): (r["licence"], r["licensed_by"]) for r in corpus_licences(spark, str(tmp_path)).collect()}
    assert found == {
        (1, None): ("MIT", "notice"), (2, None): (None, None), (3, None): (None, None),
        (None, 1): ("ISC", "notice"), (None, 2): ("ISC", "one"), (None, 3): (None, None),
    }
