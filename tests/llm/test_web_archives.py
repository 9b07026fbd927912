"""Archive conversion: hand-written ARC records and a round trip of pages."""

import base64
import gzip
import hashlib

import pytest

from mealgrid.llm import web_archives
from mealgrid.llm.web_archives import archive, header, read_arc, read_records, read_warc, version_block, warc_record

V1 = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 69\n1 0 Crawler\nURL IP-address Archive-date Content-type Archive-length\n\n"


def test_reads_both_versions_by_declared_length():
    body = b"HTTP/1.0 200 OK\r\n\r\nline\n\nhttp://x/ 1.1.1.1 2 text/html 3\n"
    data = V1[:-1] + b"\nhttp://a/ 1.2.3.4 20010203040506 text/html %d\n" % len(body) + body + b"\n"
    (fields, content), = read_arc(data)
    assert content == body and fields[b"URL"] == b"http://a/" and fields[b"Archive-date"] == b"20010203040506"
    data = version_block(b"2") + b"\nhttp://b/ 1.2.3.4 20010203040506 text/html 404 x - 9 a.arc 2\nhi\n\n"
    (fields, content), = read_arc(data)
    assert content == b"hi" and fields[b"Result-code"] == b"404"
    with pytest.raises(ValueError):
        list(read_arc(data[:-4]))
    with pytest.raises(ValueError):
        list(read_arc(version_block(b"2") + b"\nhttp://b/ 1.2.3.4 20010203040506 text/html 2\nhi\n"))


def test_warc_record_layout():
    record = warc_record("response", "<urn:uuid:1>", b"http://a/", b"20010203040506", b"HTTP/1.0 200 OK\r\n\r\n\r\n\r\nx", "D", None) + b"\n"
    assert record.endswith(b"x\r\n\r\n")
    (head, block), (_, again) = read_warc(record * 2)
    assert block == again == b"HTTP/1.0 200 OK\r\n\r\n\r\n\r\nx"
    assert header(head, b"WARC-Date") == b"2001-02-03T04:05:06Z"


def test_pages_survive_the_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "FILE_BYTES", 2000)
    texts = [None, "", "", "a", "é\r\n\r\nWARC/1.1\r\n\n", "a", "\x00\x1f\n", "x" * 300_000, "a"] + [f"<p>{i % 40}</p>" for i in range(300)]
    urls = [None, "", "http://a/ b\nc", "http://é/"]
    rows = [(i, t, urls[i % 4], "z") for i, t in enumerate(texts)]
    got = {r.page_id: r for r in archive(spark.createDataFrame(rows, "page_id bigint, html string, url string, id string")).collect()}
    assert len(got) == len(texts)
    last = {t or "": i for i, t in enumerate(texts)}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        r, keeps = got[i], last[t or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if keeps == i else ("revisit", keeps))


def test_equal_rows_and_empty_tables(spark):
    ddl = "page_id bigint, url string, html string"
    got = archive(spark.createDataFrame([(None, "u", "a"), (None, "v", "a"), (None, "w", "b")], ddl)).collect()
    assert sorted(r.record_type for r in got) == ["response", "response", "revisit"]
    assert archive(spark.createDataFrame([], ddl)).count() == 0


def test_repeated_pages_give_one_row_each(spark):
    rows = [(5, "http://u/", "same"), (5, "http://u/", "same"), (3, "http://v/", "same")]
    got = archive(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r.page_id, r.record_type) for r in got)[0] == (3, "revisit") and len(got) == 3
    assert {r.refers_to for r in got if r.record_type == "revisit"} == {5}


def test_a_revisit_may_lack_its_length(spark, tmp_path):
    record = warc_record("revisit", "<urn:uuid:1>", b"u", b"20010203040506", b"HTTP/1.0 200 OK\r\n\r\n", "D", "<urn:uuid:2>") + b"\n"
    (tmp_path / "a.gz").write_bytes(gzip.compress(record))
    (row,) = read_records(spark, str(tmp_path)).collect()
    assert (row.record_type, row.payload_bytes, row.refers_to) == ("revisit", None, "<urn:uuid:2>")


def test_damage_is_noticed(spark, tmp_path):
    record = warc_record("response", "<urn:uuid:1>", b"u", b"20010203040506", b"HTTP/1.0 200 OK\r\n\r\nx", "WRONG", None) + b"\n"
    (tmp_path / "a.gz").write_bytes(gzip.compress(record))
    with pytest.raises(Exception, match="damaged record"):
        read_records(spark, str(tmp_path)).collect()
