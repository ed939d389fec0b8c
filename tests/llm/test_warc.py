"""WARC files: pages come back from them as they were, and damage is noticed.  All pages are made up."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from wagegrid.llm import warc

LOOKS_LIKE_RECORDS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
HTML = [
    None, "", "a" * 50, "a" * 50, "b" * 200, "b" * 200, "b" * 200, "\r\n\r\n", LOOKS_LIKE_RECORDS,
    LOOKS_LIKE_RECORDS * 3000, "é\r\n" * 9000, "0\r\n\r\n" * 5000, "x" * warc.SEGMENT_BYTES,
]
SCHEMA = "page_id long, url string, html string, digest string, first int"


def digest(html):
    return hashlib.sha256((html or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """An archive with repeated rows, pages without an id or address, and columns named like the writer's own."""
    rows = [(i, f"http://example.org/{i}", html, "x", 1) for i, html in enumerate(HTML)]
    rows += [rows[10], rows[10], rows[4], (None, None, "b" * 200, None, None), (None, "a\r\nb", "c" * 300, None, None)]
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    warc.write_archive(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    return rows, path


def test_all_pages_come_back(spark, archive):
    rows, path = archive
    found = warc.read_archive(spark, path).collect()
    assert all(row["complete"] for row in found)
    assert Counter((row["payload_digest"], row["payload_bytes"]) for row in found) == Counter(
        (digest(html), len((html or "").encode())) for _, _, html, _, _ in rows
    )
    assert all(row["type"] == "revisit" or digest(row["payload"].decode()) == row["payload_digest"] for row in found)


def test_equal_pages_are_stored_once(spark, archive):
    found = warc.read_archive(spark, archive[1]).where("type = 'revisit'").collect()
    first = warc.page_key(4, digest("b" * 200))
    assert Counter(row["record_id"].split(":")[2] for row in found) == Counter(["5", "6", ""])
    assert {row["refers_to"] for row in found} == {first}


def test_the_parser_joins_files_cut_anywhere_a_record_seems_to_start():
    pages = [(str(i), (html or "").encode()) for i, html in enumerate(HTML)]
    records = [r for key, html in pages for r in warc.page_records(key, None, None, html, "", "now", 1 << 30)]
    stored = b"".join(record + b"\r\n\r\n" for record in records)
    blocks = [block for _, block in warc.parse_records(stored.split(b"\r\n\r\nWARC/1."))]
    assert [warc.http_payload(block)[0] for block in blocks] == [html for _, html in pages]


def test_missing_segments_and_broken_content_are_reported(spark, tmp_path):
    long, small = b"y" * 40_000, b"z" * 30
    records = list(warc.page_records("long", None, None, long, hashlib.sha256(long).hexdigest(), "now"))
    lost_last = list(warc.page_records("lost", None, None, long, hashlib.sha256(long).hexdigest(), "now"))[:-1]
    wrong = list(warc.page_records("wrong", None, None, small, "0" * 64, "now"))
    rows = [(record.decode(),) for record in [*reversed(records), *lost_last, *wrong]]
    path = str(tmp_path / "damaged")
    spark.createDataFrame(rows, "record string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    found = {row["record_id"]: (row["complete"], row["payload"]) for row in warc.read_archive(spark, path).collect()}
    assert found == {"long": (True, long), "lost": (False, None), "wrong": (False, None)}


def test_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0
