"""Web pages in WARC files: writing them, and reading them back whole.

A page is stored as the HTTP message that delivered it, with the page in chunked transfer framing.  Long
messages are cut into segments: the first record has the page's own headers, and
continuation records name it as their origin.  A page with the same content as another is a revisit, which
holds no content but refers to the other.

Spark's text files carry the archives: a record is a line that ends with two line breaks.
For reading, Spark cuts the files where a record seems to start.  Page content can look like that
as well, so the parser joins the parts again and goes by the records' stated lengths.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.common import in_parts, read_corpus
from wagegrid.session import ship_package
from wagegrid.sources.store import checkpoint_root

# The longest block of one record; longer messages are cut into segments.
SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 12
# Shorter contents are stored again each time: a revisit record would take as much room.
FEWEST_REVISITED = 100

_BREAK = b"\r\n"
_END = b"\r\n\r\n"
_VERSION = b"WARC/1.1"
_CUT = b"\r\n\r\nWARC/1."
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"

_RECORD = (
    "record_id string, type string, refers_to string, uri string, digest string, "
    "origin string, number int, total long, block binary"
)
_PAGE = (
    "record_id string, type string, refers_to string, uri string, "
    "payload binary, payload_bytes long, payload_digest string, complete boolean"
)


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BREAK.join([_VERSION, *(line.encode() for line in lines), b"Content-Length: %d" % len(block), b"", block])


def _chunked(payload: bytes) -> Iterator[bytes]:
    for start in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[start : start + CHUNK_BYTES]
        yield b"%x\r\n%b\r\n" % (len(chunk), chunk)
    yield b"0\r\n\r\n"


def page_records(key: str, first: str | None, uri: str | None, payload: bytes, digest: str, date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page; ``first`` is the key of the page that it repeats, if any."""
    headers = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{key}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe=_URI_CHARACTERS) if uri else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if first:
        known = {"WARC-Refers-To": f"<{first}>", "WARC-Profile": _PROFILE}
        yield _record(headers | known, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    message += b"".join(_chunked(payload))
    if len(message) <= segment_bytes:
        yield _record(headers, message)
        return
    for number, start in enumerate(range(0, len(message), segment_bytes), 1):
        block = message[start : start + segment_bytes]
        if number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{key}:{number}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{key}>",
            }
        last = start + segment_bytes >= len(message)
        yield _record(headers | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(message) if last else None}, block)


def _with_first(pages: DataFrame) -> DataFrame:
    """``pages`` with ``first``, the smallest id among pages of the same content if that is another one.

    A content that takes more than a thousandth of all pages would overload one task of the
    join.  There are less than a thousand such, so they are broadcast.
    """
    spark = pages.sparkSession
    known = pages.where(F.octet_length("payload") >= FEWEST_REVISITED).groupBy("digest")
    known = known.agg(F.min("id").alias("smallest"), F.count("*").alias("copies")).where("copies > 1 and smallest is not null")
    known = known.crossJoin(F.broadcast(pages.agg(F.count("*").alias("total"))))
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/repeated-pages-{uuid.uuid4().hex}"
    known.write.parquet(path)
    known = spark.read.schema(known.schema).parquet(path)
    common = known.where("copies * 1000 > total").select("digest", F.col("smallest").alias("common"))
    rare = known.where("copies * 1000 <= total").select(F.col("digest").alias("rare_digest"), F.col("smallest").alias("rare"))
    pages = pages.join(F.broadcast(common), "digest", "left")
    # Pages that have found theirs get keys of their own, which spread over all tasks.
    key = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.concat("digest", F.coalesce(F.col("id").cast("string"), F.lit(""))))
    first = F.coalesce("common", "rare")
    return pages.join(rare, key == F.col("rare_digest"), "left").withColumn("first", F.when(~first.eqNullSafe(F.col("id")), first))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record per page, or several segments, as compressed files in the new folder ``path``.

    Null content counts as empty.  Pages of equal content, of 100 bytes at least, are revisits of the one with the smallest
    id; rows that repeat that id with the same content are stored in full as well, as are
    rows without an id if no page with that content has one.  Other columns are left out.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = _with_first(pages.withColumn("digest", F.sha2("payload", 256)))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            records = []
            for key, first, url, payload, digest in zip(*(column.to_pylist() for column in batch.columns)):
                own = page_key(key, digest)
                records += page_records(own, None if first is None else page_key(first, digest), url, payload, digest, date)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = pages.select("id", "first", "url", "payload", "digest").mapInArrow(run, "record binary")
    lines = records.select(F.col("record").cast("string"))
    lines.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def page_key(page_id: object, digest: str) -> str:
    """The record id of a page's content: pages that share an id by mistake are told apart by content."""
    return f"urn:page:{'' if page_id is None else page_id}:{digest}"


def _headers(lines: bytes) -> dict[str, str]:
    fields = (line.partition(b":") for line in re.sub(rb"\r\n[ \t]+", b" ", lines).split(_BREAK))
    return {name.strip().lower().decode(): value.strip().decode(errors="replace") for name, _, value in fields}


def parse_records(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in files that were cut at ``_CUT``, one after the other."""
    rest = b""
    for part in parts:
        starts_file = part.startswith(b"WARC/1.")
        if starts_file and rest.strip():
            raise ValueError("a WARC file ends within a record")
        rest = part if starts_file else rest + _CUT + part
        while True:
            begin = len(rest) - len(rest.lstrip(_BREAK))
            head = rest.find(_END, begin)
            if head < 0:
                break
            headers = _headers(rest[rest.index(_BREAK, begin) + 2 : head])
            end = head + 4 + int(headers["content-length"])
            if len(rest) < end:
                break
            yield headers, rest[head + 4 : end]
            rest = rest[end:]
    if rest.strip():
        raise ValueError("a WARC file ends within a record")


def _dechunked(body: bytes) -> bytes | None:
    """The content behind chunked transfer framing; null if the framing is broken."""
    chunks, at = [], 0
    while True:
        line = body.find(_BREAK, at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:line]) if line > 0 else None
        if not size:
            return None
        length = int(size[0], 16)
        if not length:
            return b"".join(chunks)
        at = line + 2 + length
        if body[at : at + 2] != _BREAK:
            return None
        chunks.append(body[line + 2 : at])
        at += 2


def http_payload(message: bytes) -> tuple[bytes | None, int | None]:
    """The content of an HTTP message, and the length that its headers state, if they do."""
    head, _, body = message.partition(_END)
    headers = _headers(head)
    stated = headers.get("content-length", "")
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunked(body)
    return body, int(stated) if stated.isdigit() else None


def _parse(segmented: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            *((name, pa.string()) for name in ("record_id", "type", "refers_to", "uri", "digest", "origin")),
            ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary()),
        ])
        rows, size = [], 0
        parts = (part for batch in batches for part in batch.column(0).cast(pa.binary()).to_pylist())
        for headers, block in parse_records(parts):
            number = headers.get("warc-segment-number")
            if headers["warc-type"] not in ("response", "revisit", "continuation") or (number is not None) != segmented:
                continue
            own, total = headers["warc-record-id"].strip("<>"), headers.get("warc-segment-total-length")
            rows.append({
                "record_id": own, "type": headers["warc-type"], "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
                "uri": headers.get("warc-target-uri"), "digest": headers.get("warc-payload-digest"),
                "origin": headers.get("warc-segment-origin-id", own).strip("<>"),
                "number": number and int(number), "total": total and int(total), "block": block,
            })
            size += len(block)
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = []
        for row in batch.to_pylist():
            message = b"".join(row["blocks"])
            payload, length = http_payload(message)
            digest = row["digest"] and row["digest"].removeprefix("sha256:")
            whole = row["total"] in (None, len(message)) and payload is not None
            if row["type"] == "revisit":
                payload = None
            elif whole:
                found = sha256(payload).hexdigest()
                whole = found == digest or not (row["digest"] or "").startswith("sha256:")
                length, digest = len(payload), found
            rows.append((row["record_id"], row["type"], row["refers_to"], row["uri"], payload if whole else None, length, digest, whole))
        types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        columns = zip(*rows) if rows else [()] * len(types)
        names = [field.split()[0] for field in _PAGE.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages stored in the WARC files under ``path``, one row for each response or revisit.

    ``record_id``, ``type``, ``refers_to`` (revisits: the id of the record with the content), ``uri``, ``payload`` (null
    for revisits), ``payload_bytes``, ``payload_digest`` (SHA-256) and ``complete``.  That is false, and
    the payload null, if segments are missing, the total length or the digest is not the stated one, or
    the chunked framing is broken.  Only segmented records are shuffled.  A record that is stored several times
    gives as many rows.
    """
    ship_package(spark)
    parts = spark.read.option("lineSep", _CUT.decode()).text(path)
    whole = parts.mapInArrow(_parse(False), _RECORD)
    columns = ["record_id", "type", "refers_to", "uri", "digest", "total"]
    single = whole.select(*columns, F.array("block").alias("blocks"))
    segments = parts.mapInArrow(_parse(True), _RECORD)
    is_first = F.col("number") == 1
    joined = segments.groupBy("origin").agg(
        F.max(F.when(is_first, F.struct("record_id", "type", "refers_to", "uri", "digest"))).alias("first"),
        F.greatest(F.count_if(is_first), F.lit(1)).cast("int").alias("copies"),
        # Without the last segment no length is right.
        F.coalesce(F.max("total"), F.lit(-1)).alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"),
    )
    # Segments whose first is missing still show up, as an incomplete response.
    joined = joined.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.coalesce("first.record_id", "origin").alias("record_id"),
        F.coalesce("first.type", F.lit("response")).alias("type"),
        "first.refers_to", "first.uri", "first.digest", "total",
        F.col("parts.block").alias("blocks"),
    )
    return single.unionByName(joined).mapInArrow(_decoded, _PAGE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to an archive and return what it holds of each: length, digest, and which page it repeats."""
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/archive-{uuid.uuid4().hex}"
    write_archive(read_corpus(spark, tables_dir, "pages"), path)
    key = lambda column: F.nullif(F.split_part(column, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return read_archive(spark, path).select(
        key(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        key(F.col("refers_to")).alias("refers_to"),
        "complete",
    )
