"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block, and each record has one header line whose fields
depend on the version, the last being the length of what follows:

    version 1: URL IP-address Archive-date Content-type Archive-length
    version 2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset
               Filename Archive-length

A converted record gets an identifier made from its own data, the archive date as a WARC
date, a type, and digests of block and payload.  Of records with equal payloads one stays a
response and the others become revisits of it.  Files are gzip-compressed as a whole, are
written and read by Spark, and hold a bounded number of bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.skew import join_groups
from mealgrid.session import materialize, work_dir

FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: Bytes of records that one written file holds, about.
FILE_BYTES = 32 << 20
#: The crawler's number of a page, kept among the headers of its response.
PAGE_HEADER = b"X-Page-Id"


def digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def arc_record(version: bytes, url: bytes, date: bytes, kind: bytes, content: bytes) -> bytes:
    """One ARC record without the line end that follows it."""
    url = re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], url) or b"-"
    middle = b"" if version == b"1" else b"200 - - 0 - "
    return b"%s 0.0.0.0 %s %s %s%d\n%s" % (url, date, kind, middle, len(content), content)


def version_block(version: bytes) -> bytes:
    """The record that opens an ARC file of a version."""
    return arc_record(version, b"filedesc://pages.arc", b"20260101000000", b"text/plain", b"%s 0 -\n%s\n" % (version, FIELDS[version]))


def read_arc(data: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """(header fields, content) of each record after the version block."""
    at, names = 0, FIELDS[b"1"].split()
    while at < len(data):
        line_end = data.index(b"\n", at)
        line = data[at:line_end].rstrip(b"\r")
        if not line:  # between records
            at = line_end + 1
            continue
        values = line.split(b" ")
        size = int(values[-1])
        content = data[line_end + 1 : line_end + 1 + size]
        if len(content) < size:
            raise ValueError("the archive ends within a record")
        if line.startswith(b"filedesc://"):
            names = content.split(b"\n")[1].rstrip(b"\r").split(b" ")
        elif len(values) != len(names):
            raise ValueError(f"{len(values)} fields where the version has {len(names)}")
        else:
            yield dict(zip(names, values)), content
        at = line_end + 1 + size


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """The headers of an HTTP response with the empty line, and its payload."""
    end = content.find(b"\r\n\r\n")
    return (content[: end + 4], content[end + 4 :]) if end >= 0 else (b"", content)


def header(block: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"^%s:[ \t]*([^\r\n]*)" % re.escape(name), block, re.I | re.M)
    return found and found[1]


def record_id(fields: dict[bytes, bytes], content: bytes) -> str:
    """The same record always gets the same identifier."""
    seed = hashlib.sha1(b"\n".join([fields[b"URL"], fields[b"Archive-date"], content])).hexdigest()
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, seed)}>"


def warc_record(kind: str, rid: str, url: bytes, date: bytes, block: bytes, payload_digest: str, refers_to: str | None) -> bytes:
    """One WARC record but for the last line end."""
    when = datetime.strptime(date.decode(), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: {rid}", f"WARC-Date: {when}", f"WARC-Payload-Digest: sha1:{payload_digest}"]
    if refers_to:
        lines += [f"WARC-Refers-To: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\nWARC-Target-URI: " + url + b"\r\n\r\n" + block + b"\r\n\r"


def read_warc(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """(WARC headers, block) of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        size = int(header(data[at:end], b"Content-Length"))
        yield data[at:end], data[end : end + size]
        at = end + size + 4


def _write(records: DataFrame, path: str) -> None:
    """Write the binary column ``record``, each followed by a line feed, in gzip files."""
    writer = records.select(F.col("record").cast("string")).write.option("zlib.compress.level", "BEST_SPEED")
    writer.option("compression", "gzip").text(path)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about a megabyte of binary values."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(v) for v in row.values() if isinstance(v, bytes))
        if size > 1 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


RECORD = pa.schema([("record", pa.binary())])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")


def _spread(rows: DataFrame, size: str) -> DataFrame:
    """Deal rows out so that the file of each task has about FILE_BYTES."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    return rows.repartition(total // FILE_BYTES + 1)


def write_arc(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as ARC files, every other one of version 2."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        version = None
        for batch in batches:
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                html = html or b""
                if version is None:
                    version = b"12"[len(html) % 2 :][:1]
                    yield {"record": version_block(version)}
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n%s: %s\r\nContent-Length: %d\r\n\r\n"
                content = head % (PAGE_HEADER, b"" if page_id is None else b"%d" % page_id, len(html)) + html
                yield {"record": arc_record(version, url or b"", b"20260101000000", b"text/html", content)}

    rows = pages.select("page_id", F.col("url").cast("binary"), F.col("html").cast("binary"))
    _write(rows.mapInArrow(lambda b: _batches(records(b), RECORD), "record binary"), path)


def convert(spark: SparkSession, arc_path: str, warc_path: str, min_bytes: int = 0) -> None:
    """Convert all ARC files (*.gz) of a folder to WARC files in another.

    Of records with equal payloads of at least ``min_bytes`` the one with the largest page
    number, or else identifier, is a response and the others revisit it.
    """

    def parse(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[dict]:
        for batch in batches:
            for data in batch.column(0):
                for fields, content in read_arc(gzip.decompress(data.as_py())):
                    head, payload = http_parts(content)
                    page = header(head, PAGE_HEADER)
                    row = {"id": record_id(fields, content), "page": int(page) if page else None, "digest": digest(payload), "size": len(payload)}
                    if whole:
                        row |= {"url": fields[b"URL"], "date": fields[b"Archive-date"], "head": head, "payload": payload}
                    yield row

    keys = [("id", pa.string()), ("page", pa.int64()), ("digest", pa.string()), ("size", pa.int64())]
    short = "id string, page bigint, digest string, size bigint"
    files = _files(spark, arc_path)
    seen = materialize(files.mapInArrow(lambda b: _batches(parse(b, False), pa.schema(keys)), short), "payloads").filter(F.col("size") >= min_bytes)
    groups = seen.groupBy("digest").agg(F.max(F.struct("page", "id")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = join_groups(seen, materialize(groups, "copied"), "digest", "n")
    revisits = copies.filter("NOT (id <=> first.id)").select("id", F.col("first.id").alias("refers_to")).distinct()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for r in batch.to_pylist():
                to = r["refers_to"]
                block = r["head"] if to else r["head"] + r["payload"]
                yield {"record": warc_record("revisit" if to else "response", r["id"], r["url"], r["date"], block, r["digest"], to)}

    full = pa.schema([*keys, *((name, pa.binary()) for name in ("url", "date", "head", "payload"))])
    records = files.mapInArrow(lambda b: _batches(parse(b, True), full), short + ", url binary, date binary, head binary, payload binary")
    joined = records.join(materialize(revisits, "revisits"), "id", "left")
    _write(joined.mapInArrow(lambda b: _batches(build(b), RECORD), "record binary"), warc_path)


def read_records(spark: SparkSession, warc_path: str) -> DataFrame:
    """(page_id, id, payload_bytes, payload_digest, record_type, refers_to) of all records.

    The payload's size is that of the response itself, or what a revisit's own HTTP headers
    say, null where they don't.  The digest of a response is computed from its payload and must match its header.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for head, block in read_warc(gzip.decompress(data.as_py())):
                    get = lambda name: (header(head, name) or b"").decode()
                    http, payload = http_parts(block)
                    said, kind, page = get(b"WARC-Payload-Digest").removeprefix("sha1:"), get(b"WARC-Type"), header(http, PAGE_HEADER)
                    if kind == "response" and digest(payload) != said:
                        raise ValueError(f"damaged record {get(b'WARC-Record-ID')}")
                    length = header(http, b"Content-Length")
                    size = len(payload) if kind == "response" else int(length) if length else None
                    rows.append((int(page) if page else None, get(b"WARC-Record-ID"), size, said, kind, get(b"WARC-Refers-To") or None))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return _files(spark, warc_path).mapInArrow(
        work, "page_id bigint, id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    )


def archive(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives, convert them and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the page_id of
    the response that a revisit stands for.  Null html and urls count as empty.
    """
    spark = pages.sparkSession
    arc, warc = work_dir(spark, "arc"), work_dir(spark, "warc")
    write_arc(_spread(pages.select("page_id", "url", "html", F.octet_length("html").alias("size")), "size"), arc)
    convert(spark, arc, warc)
    records = materialize(read_records(spark, warc), "records")
    # Pages that are equal in everything have records with the same identifier.
    target = records.groupBy(F.col("id").alias("refers_to")).agg(F.max("page_id").alias("page"))
    cited = records.groupBy("refers_to").agg(F.count("*").alias("n")).join(target, "refers_to")
    revisits = join_groups(records, materialize(cited, "cited"), "refers_to", "n")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = records.filter("refers_to IS NULL").select(*columns, F.lit(None).cast("bigint").alias("refers_to"))
    return responses.unionByName(revisits.select(*columns, F.col("page").alias("refers_to")))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """How every page is kept in the converted archives."""
    return archive(spark.read.parquet(f"{path}/pages.parquet"))
