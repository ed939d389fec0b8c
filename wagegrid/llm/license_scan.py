"""The licence of every file: from its own notice, or from the nearest licence file above it.

A notice is recognised by the cosine between its words and those of known licence texts,
weighted by how rare a word is in the whole corpus.  Only words of the licence texts
span the vector space, so the prose around a notice hardly counts.  In licence files the bare
title of a licence is enough; elsewhere it may be a mere mention.  An SPDX line states the licence
outright.  A file without a notice has the licence of the nearest directory above it that
holds a licence file, also if that file's terms are none of the known ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.llm.common import read_corpus, stored
from wagegrid.session import ship_package

# The sentences by which a licence is usually declared, and the first paragraph of its text.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [
        "Released under the 2-Clause BSD License.",
        "Licensed under the 2-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Released under the 3-Clause BSD License.",
        "Licensed under the 3-Clause BSD License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This file is free software under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This file is free software under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This file is free software under the GNU Lesser General Public License, version 2.1.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This file is free software under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This file is free software under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License 2.0",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
# The titles at the top of licence files.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-3.0": "GNU General Public License Version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-2.0": "GNU General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "AGPL-3.0": "GNU Affero General Public License Version 3",
    "EPL-2.0": "Eclipse Public License Version 2.0",
    "ISC": "ISC License",
    "Unlicense": "The Unlicense",
}
# Licences that start like another one: that one, words of the clause they add, and their name.
ADDED_CLAUSES = [("BSD-2-Clause", b"endorse or promote products", "BSD-3-Clause")]
LEAST_COSINE = 0.8
# Names of files that license their whole directory.
LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|notice)(\.(txt|md|rst))?$"
# The licence of files whose terms are stated, but are none of the known ones.
OTHER = "other"
# Files of one directory are joined to its licence in so many parts, since one may hold a large share of all files.
_PARTS = 8

_TERM = re.compile(rb"[a-z0-9]+(?:\.[0-9]+)*")
_PARAGRAPH = re.compile(rb"\n[ \t\r]*\n")
_DENIED = re.compile(rb"\b(?:not|no longer|never)\s+(?:\w+\s+)?(?:licen[sc]ed|released|available|covered)\b", re.I)
# Only comment marks may stand before the line, so that strings in code don't count.
_SPDX = re.compile(rb"^[^\w\"'\n]*SPDX-License-Identifier:([^\r\n]*)", re.I | re.M)
_COMMENT_END = re.compile(r"\s*(?:\*/|-->|\*\)|#>)?\s*$")
_SPDX_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9.:-]*\+?")
_SPDX_NAMES = {name.lower(): name for name in TEMPLATES}
_SPDX_SUFFIX = re.compile(r"(?:-only|-or-later|\+)?$", re.I)


def spdx_expression(text: str) -> str | None:
    """An SPDX licence expression in its usual spelling; None if it isn't one.

    Names of unknown licences stay as written.
    """
    parts, depth, complete = [], 0, False
    for word in re.findall(r"[()]|[^\s()]+", text):
        operator = word.upper() in ("AND", "OR", "WITH")
        # A name or bracket opens an operand; an operator or closing bracket follows one.
        if complete != (operator or word == ")"):
            return None
        if word in "()":
            depth += 1 if word == "(" else -1
            if depth < 0:
                return None
        elif operator:
            word, complete = word.upper(), False
        elif _SPDX_NAME.fullmatch(word):
            suffix = _SPDX_SUFFIX.search(word)
            known = _SPDX_NAMES.get(word[: suffix.start()].lower())
            word, complete = known + suffix[0].lower() if known else word, True
        else:
            return None
        parts.append(word)
    return " ".join(parts).replace("( ", "(").replace(" )", ")") if complete and not depth else None


def spdx_licence(text: bytes) -> str | None:
    """What the SPDX lines of a file say together; ``OTHER`` if one is no valid expression, None without any."""
    lines = [_COMMENT_END.sub("", line.decode(errors="replace")) for line in _SPDX.findall(text)]
    stated = list(dict.fromkeys(spdx_expression(line) for line in lines))
    if not stated:
        return None
    if None in stated:
        return OTHER
    return stated[0] if len(stated) == 1 else " AND ".join(f"({one})" if " OR " in one else one for one in stated)


def _terms(text: bytes) -> list[bytes]:
    return _TERM.findall(text.lower())


class Notices:
    """The licence texts and titles as weighted, normalised term vectors."""

    def __init__(self, templates: dict[str, list[str]], used: dict[bytes, int], documents: int):
        texts = [(name, Counter(_terms(t.encode()))) for name, all_texts in sorted(templates.items()) for t in all_texts]
        titles = [(name, Counter(_terms(TITLES[name].encode()))) for name in sorted(templates) if name in TITLES]
        self.weights = {term: log(1 + documents / (1 + used.get(term, 0))) for _, terms in texts + titles for term in terms}
        self.texts = [(name, self._vector(terms)) for name, terms in texts]
        self.texts_and_titles = self.texts + [(name, self._vector(terms)) for name, terms in titles]

    def _vector(self, terms: dict[bytes, int]) -> dict[bytes, float]:
        vector = {t: (1 + log(n)) * self.weights[t] for t, n in terms.items() if t in self.weights}
        size = sqrt(sum(v * v for v in vector.values()))
        return {t: v / size for t, v in vector.items()} if size else {}

    @staticmethod
    def _possible(vectors: list[tuple[str, dict[bytes, float]]], terms: set[bytes], least: float) -> bool:
        """Whether a text with these terms can reach the cosine at all, by the Cauchy-Schwarz bound."""
        return any(sum(v * v for t, v in vector.items() if t in terms) >= least * least for _, vector in vectors)

    def best(self, text: bytes, least: float, licence_file: bool = False) -> tuple[str | None, float | None]:
        """The licence of an SPDX line, or the one declared most clearly in a line or paragraph; of equals the first by name.

        A licence file that declares none of the known licences has the licence ``OTHER``, unless it has no text.  So has a
        file that says it is not, or no longer, under a licence.
        """
        stated = spdx_licence(text)
        if stated:
            return stated, None if stated == OTHER else 1.0
        found = self._closest(text, least, self.texts_and_titles if licence_file else self.texts)
        return (OTHER, None) if licence_file and not found[0] and text.strip() else found

    def _closest(self, text: bytes, least: float, vectors: list[tuple[str, dict[bytes, float]]]) -> tuple[str | None, float | None]:
        if not self._possible(vectors, self.weights.keys() & _terms(text), least):
            return None, None
        found, denied = (0.0, None), False
        for paragraph in _PARAGRAPH.split(text):
            lines = paragraph.split(b"\n")
            for part in (paragraph, *lines) if len(lines) > 1 else lines:
                terms = Counter(t for t in _terms(part) if t in self.weights)
                if not self._possible(vectors, terms.keys(), least):
                    continue
                if _DENIED.search(part):
                    denied = True
                    continue
                own = self._vector(terms)
                for name, vector in vectors:
                    cosine = round(sum(v * vector.get(t, 0.0) for t, v in own.items()), 9)
                    if cosine >= least and cosine > found[0]:
                        found = (cosine, name)
        for shorter, clause, longer in ADDED_CLAUSES:
            if found[1] == shorter and clause in b" ".join(_terms(text)):
                found = (found[0], longer)
        return (found[1], found[0]) if found[1] else (OTHER if denied else None, None)


def _term_counts(wanted: frozenset[bytes]):
    """Rows of ``(term, n)``: how many of a task's texts hold each wanted term; null counts all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes | None] = Counter()
        for batch in batches:
            counts[None] += batch.num_rows
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(wanted.intersection(_terms(text or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return run


def _declared(files: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """``file, path, licence, cosine`` of rows with ``file, path, text``; the last two are null without a notice."""
    spark = files.sparkSession
    ship_package(spark)
    # As many terms as the templates have.
    wanted = frozenset(term for texts in [*templates.values(), TITLES.values()] for t in texts for term in _terms(t.encode()))
    counts = files.select("text").mapInArrow(_term_counts(wanted), "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    used = {bytes(r["term"]) if r["term"] is not None else None: r["n"] for r in counts}
    notices = spark.sparkContext.broadcast(Notices(templates, used, used.get(None, 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, licensing = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("licensing").to_pylist()
            found = [notices.value.best(t, least, here) if t else (None, None) for t, here in zip(texts, licensing)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("path"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["file", "path", "licence", "cosine"],
            )

    added = [T.StructField("licence", T.StringType()), T.StructField("cosine", T.DoubleType())]
    licensing = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False)).alias("licensing")
    return files.select("file", "path", "text", licensing).mapInArrow(run, T.StructType([files.schema["file"], files.schema["path"], *added]))


def _plain_path(path: Column) -> Column:
    """A path with slashes only, without ``./`` and doubled slashes."""
    return F.regexp_replace(F.translate(path, "\\", "/"), r"(^|/)(\.?/)+", "$1")


def _directory(path: Column) -> Column:
    """The directory of a file without a slash at its end; empty for files at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """``files`` without their text, with ``licence``, ``cosine`` and ``licensed_by``.

    ``licensed_by`` is ``notice`` for a file's own notice, else the directory that the licence comes from;
    null, like ``licence``, where there is none.  Of several licence files in a directory the clearest
    counts, then the first by name.  A file without a path inherits nothing; null and empty texts have no
    notice.  Columns with the names of results are replaced; all others and repeated rows stay as they are.
    """
    kept = [name for name in files.columns if name not in (text_col, "licence", "cosine", "licensed_by")]
    # The caller's columns travel in a struct, so that their names can't clash with those used here.
    rows = files.select(F.struct(*(F.col(f"`{name}`") for name in kept)).alias("file"), _plain_path(F.col(path_col)).alias("path"), F.col(text_col).alias("text"))
    found = stored(_declared(rows, templates, least), "licence-notices").withColumn("directory", _directory(F.col("path")))
    licensed = (
        found.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.col("directory").alias("above"))
        .agg(F.min(F.struct(-F.coalesce("cosine", F.lit(0.0)), "licence")).getField("licence").alias("inherited"))
    )
    # Every directory once, with all directories above it: the nearest licensed one wins.
    directories = found.where(F.col("licence").isNull() & F.col("path").isNotNull()).select("directory").distinct()
    names = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.char_length("above").alias("depth"), "above", "inherited")).alias("nearest"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    )
    # Only files that can inherit are joined; the others have no key and would all meet in one task.
    inherits = F.col("licence").isNull() & F.col("path").isNotNull()
    part = F.pmod(F.xxhash64("path"), F.lit(_PARTS)).cast("int")
    heirs = found.where(inherits).withColumn("part", part).join(nearest, ["directory", "part"], "left")
    heirs = heirs.select("file", F.col("nearest.inherited").alias("licence"), "cosine", F.col("nearest.above").alias("licensed_by"))
    others = found.where(~inherits).select("file", "licence", "cosine", F.when(F.col("licence").isNotNull(), "notice").alias("licensed_by"))
    return heirs.unionByName(others).select("file.*", "licence", "cosine", "licensed_by")


def corpus_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, file_id, path, licence, cosine, licensed_by`` of every document and every source file.

    Documents belong to no source tree: they have only the licence that their own text states.  The
    paths of source files start with the repository.
    """
    none = F.lit(None)
    documents = read_corpus(spark, tables_dir, "documents").select(
        "doc_id", none.cast("long").alias("file_id"), none.cast("string").alias("path"), "text"
    )
    files = read_corpus(spark, tables_dir, "source_files").select(
        none.cast("long").alias("doc_id"), "file_id", F.concat_ws("/", "repo", "path").alias("path"), F.col("content").alias("text")
    )
    return scan_licences(documents.unionByName(files))
