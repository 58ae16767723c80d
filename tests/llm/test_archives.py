"""ARC records found by their lengths, and WARC files read back."""

import base64
import gzip
import hashlib
import io
import os

import pytest

from hashline.llm import archives

# Made-up archives. The second record's page looks like a header line and a version block.
HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
TRAP = b"http://a.b/ 1.1.1.1 19990101000000 text/html 5\nfiledesc://x 0 0 text/plain 3\nWARC/1.1\r\n\r\n\r\nWARC-Type: x\r\n\r\n"
PAGES = [
    ("http://example.org/a b", "19970204153045", "text/html", HTTP + b"one\n"),
    ("http://example.org/trap", "199702", "text/html", HTTP + TRAP),
    ("dns:example.org", "19970204000000", "text/dns", b"10.0.0.1"),
    ("http://example.org/bytes", "20010101000000", "image/gif", HTTP + bytes(range(256))),
    ("http://example.org/empty", "20010101000000", "text/html", b""),
    ("http://example.org/again", "20020101000000", "text/html", HTTP.replace(b"1.0", b"1.1") + b"one\n"),
]


def arc(version):
    rest = {1: "", 2: " 200 - - 0 x.arc"}[version]
    block = f"{version} 0 x\nURL ...\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 19970204000000 text/plain{rest} {len(block)}\n".encode() + block + b"\n"
    for url, date, kind, content in PAGES:
        out += f"{url} 10.0.0.1 {date} {kind}{rest} {len(content)}\n".encode() + content + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_lengths_lead_from_record_to_record(version):
    data = arc(version)
    got = list(archives.arc_records(io.BytesIO(data)))
    assert [(r["url"], r["date"], r["content_type"], r["head"] + r["payload"]) for r in got] == PAGES
    assert all(data[r["offset"] :].startswith(r["url"].encode()) for r in got)
    cut = list(archives.arc_records(io.BytesIO(data[: data.index(b"\xfe\xff")])))
    assert [r["url"] for r in cut] == [p[0] for p in PAGES[:4]]
    damaged = data.replace(b"text/dns", b"text/ dns x", 1)
    assert len(list(archives.arc_records(io.BytesIO(damaged)))) in (5, 6)


@pytest.mark.parametrize("number", [0, 1, -1, 2**62, 2**63 - 1, -(2**63)])
def test_identifiers_hold_their_number(number):
    uri = archives.record_uri("some crawl", number)
    assert archives.record_number(uri) == number
    assert uri != archives.record_uri("another crawl", number)


def test_identifiers_of_records_without_a_number():
    assert archives.record_number(archives.record_uri("some crawl", None, "http://a/", "1997")) is None
    assert archives.record_number(None) is None


def test_dates():
    assert archives.warc_date("19970204153045") == "1997-02-04T15:30:45Z"
    assert archives.warc_date("199702") == "1997-02-01T00:00:00Z"
    assert archives.warc_date(None) == "1970-01-01T00:00:00Z"


@pytest.mark.parametrize("least", [0, 5])
def test_converted_archives_read_back(spark, tmp_path, least):
    old = tmp_path / "old"
    old.mkdir()
    (old / "one.arc").write_bytes(arc(1))
    (old / "two.arc.gz").write_bytes(gzip.compress(arc(2)))
    records = archives.read_arc(spark, str(old)).selectExpr("*", "if(file like '%one%', 0L, 1000000L) + offset as id")
    new = os.path.join(tmp_path, "new")
    archives.write_warc(records, new, "test", least)
    got = archives.read_warc(spark, new).collect()
    assert len(got) == 2 * len(PAGES) and all(r.intact for r in got)

    whole = {r.id: archives.split_http(next(p for p in PAGES if p[0] == r.url)[3]) for r in got}
    first = {}
    for i in sorted(whole):
        first.setdefault(bytes(whole[i][1]), i)
    for r in got:
        head, payload = whole[r.id]
        assert (r.payload_bytes, bytes(r.head)) == (len(payload), head)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = len(payload) >= least and first[payload] != r.id
        assert r.refers_to == (first[payload] if again else None)
        assert r.record_type == ("revisit" if again else "response" if head else "resource")
        assert r.payload == (None if again else payload)


def test_null_columns_repeated_rows_and_empty_tables(spark, tmp_path):
    schema = "id long, url string, ip string, date string, content_type string, head binary, payload binary, digest int"
    rows = [(None,) * 8, (None, "u", None, None, None, None, b"x", 1), (5,) + (None,) * 7, (5,) + (None,) * 7, (6,) + (None,) * 7]
    table = spark.createDataFrame(rows, schema)
    archives.write_warc(table, str(tmp_path / "a"), "test")
    got = archives.read_warc(spark, str(tmp_path / "a")).collect()
    assert sorted((r.id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "resource", None), (0, "resource", None), (5, "resource", None), (5, "resource", None), (6, "revisit", 5),
    ]
    archives.write_warc(table.where("false"), str(tmp_path / "b"), "test")
    assert archives.read_warc(spark, str(tmp_path / "b")).count() == 0


def test_long_pages_have_files_of_their_own():
    pages = [bytes([65 + i]) * 60 for i in range(2)] + [bytes(range(256)) * 2, b"d"]
    files = [f.column(0)[0].as_py() for f in archives.packed_files(pages, b">", limit=80)]
    assert [gzip.decompress(f) for f in files] == [b">" + pages[0] + pages[1], b">" + pages[2], b">d"]
