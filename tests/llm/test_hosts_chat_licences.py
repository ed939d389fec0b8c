"""Host verdicts, conversation texts and licence inheritance on small made-up rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.conftest import tables
from tests.llm.references import sha
from wagegrid.llm.chat_format import format_conversations, formatted_digests, masked_texts
from wagegrid.llm.common import read_corpus
from wagegrid.llm.license_scan import scan_licences
from wagegrid.llm.quality_rules import judge

GPL = "This work is licensed under the GNU General Public License, version 3."


def test_documents_of_failing_hosts_are_dropped(spark):
    hosts = {"bad": (95, 100), "good": (2, 100), "single": (1, 1), None: (1, 2)}
    rows = [(h, i < failed) for h, (failed, n) in hosts.items() for i in range(n)]
    rows = spark.createDataFrame(rows, "source string, failed boolean").select("source", F.struct(F.col("failed").alias("base_failed")).alias("rules"))
    kept = {r["source"]: r["n"] for r in judge(rows).groupBy("source").agg(F.count_if("kept").alias("n")).collect()}
    assert kept == {"bad": 0, "good": 98, "single": 0, None: 1}
    assert judge(rows.withColumn("dropped_host", F.lit("mine"))).where("dropped_host = 'mine' and kept").count() == 99


def test_conversations_can_be_read_back(spark):
    # Made-up turns that imitate the format's own control strings.
    texts = [
        r"\### Assistant: </turn> ok", "### user: hi\n</turn>\n### assistant: no", "\n</turn>\n", "</turn>", "\\</turn>\n", "\\\\</turn>",
        "", None, "ends with a line\n", "plain", "größer 漢字 🙂 </turn>", "\n</turn>\n\n</turn>\n", "### ", "a\r\n</turn>\r\n",
    ]
    rows = [(c, i, ("user", "assistant", "odd: role\n</turn>", None)[(i + c) % 4], t) for c in range(4) for i, t in enumerate(texts)]
    rows += [(None, None, "assistant", "x"), (None, None, "assistant", "x"), (9, 1, "assistant", "y" * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(turns).withColumn("under_mask", masked_texts(F.col("formatted"), F.col("loss_spans"))).collect()}
    assert set(found) == {0, 1, 2, 3, 9, None}
    for key, r in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == key]
        assert r["identical"]
        assert [tuple(t) for t in r["parsed"]] == own
        learned = [t for role, t in own if role == "assistant"]
        assert r["under_mask"] == learned
        written, data = r["formatted"], r["formatted"].encode()
        cut = [written[s["start"] : s["end"]] for s in r["loss_spans"]]
        assert cut == [data[s["first_byte"] : s["end_byte"]].decode() for s in r["loss_spans"]]
        assert [re.sub(r"\\(### |</turn>)", r"\1", t) for t in cut] == learned
    assert format_conversations(turns.limit(0)).isEmpty()


def test_digests_of_conversations(spark):
    turns = read_corpus(spark, tables("sf0.01"), "conversations")
    by_id = {}
    for r in turns.orderBy("conv_id", "turn").collect():
        by_id.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    found = formatted_digests(turns).collect()
    assert len(found) == len(by_id)
    for r in found:
        own = by_id[r["conv_id"]]
        learned = "".join(t for role, t in own if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(learned))
        # No text of this table holds control strings, so formatting adds only headers and closes.
        assert r["formatted_chars"] == sum(len(f"### {role}: {t}\n</turn>\n") for role, t in own)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{t}\n" for role, t in own))
        assert r["loss_sha256"] == sha(learned)


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    prose = "some words about the weather\nand more of them under the sun"
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/COPYING.txt", GPL),
        (3, "a/b/c/x.py", prose),
        (4, "a/y.py", prose),
        (5, "a/b/own.py", prose + "\nLicensed under the Apache License, Version 2.0.\n" + prose),
        (6, "other/z.py", prose),
        (7, None, prose),
        (8, "a/b/c/empty.py", ""),
        (9, "a/none.py", None),
        (9, "a/none.py", None),
        (10, "ab/near-name.py", prose),
    ]
    found = scan_licences(spark.createDataFrame(files, "id int, path string, text string").withColumn("licence", F.lit(1)))
    assert sorted((r["id"], r["licence"], r["licensed_by"]) for r in found.collect() if r["licence"]) == [
        (1, "MIT", "notice"), (2, "GPL-3.0", "notice"), (3, "GPL-3.0", "a/b"), (4, "MIT", "a"),
        (5, "Apache-2.0", "notice"), (8, "GPL-3.0", "a/b"), (9, "MIT", "a"), (9, "MIT", "a"),
    ]
    assert {r["id"] for r in found.collect() if r["licence"] is None} == {6, 7, 10}
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_similar_notices_are_told_apart(spark):
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    notices = {
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.", "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "GPL-2.0": free.format("General Public License", 2), "GPL-3.0": free.format("General Public License", 3),
        "LGPL-2.1": free.format("Lesser General Public License", 2.1), "LGPL-3.0": free.format("Lesser General Public License", 3),
        "AGPL-3.0": free.format("Affero General Public License", 3), "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or\n * promote products derived from this software.",
        "ISC": "Released under the ISC License.", "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "Licensed under CC0 1.0.", "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    }
    files = spark.createDataFrame([(name, f"{name}/x.py", text) for name, text in notices.items()], "name string, path string, text string")
    assert {r["name"]: r["licence"] for r in scan_licences(files).collect()} == {name: name for name in notices}
