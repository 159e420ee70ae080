"""Archives written and read back, and captures put together from records in any order."""

import gzip
import hashlib

import pytest

from linkrank.llm import web_archives

SCHEMA = "page_id bigint, url string, html string, type string"


def _expected(rows):
    found = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "").encode() == data)
        again = len(data) >= 100 and first != page_id
        found.append((page_id, url, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(found, key=repr)


def _round_trip(spark, scratch, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    web_archives.write_archives(df, f"{scratch}/archive")
    return sorted((tuple(r) for r in web_archives.read_pages(spark, f"{scratch}/archive").collect()), key=repr)


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "FILE_RECORDS", 7)
    long, tricky = "<p>ä€😀</p>" * 20_000, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
    texts = ["", None, "short", "short", "a" * 99, "a" * 99, "b" * 100, "b" * 100, "b" * 100, long, long, tricky, "é" * 50, "é" * 50, "\0\r\n\n"]
    rows = [(40 - i, f"https://a.example/p/{i}?q=1", text) for i, text in enumerate(texts)]
    rows += [(1, None, "b" * 100), (2, "no url", "c")]
    expected = _expected([(p, u and u.replace(" ", "%20"), h) for p, u, h in rows])
    assert _round_trip(spark, scratch, rows) == expected


def test_repeated_rows_and_null_ids(spark, scratch):
    found = _round_trip(spark, scratch, [(5, "u", "d" * 200)] * 3 + [(7, "u", "d" * 200)] * 2 + [(None, None, None)])
    assert [(r[0], r[4], r[5]) for r in found] == [(5, "response", None)] * 3 + [(7, "revisit", 5)] * 2 + [(None, "response", None)]


def test_no_pages(spark, scratch):
    assert _round_trip(spark, scratch, []) == []


def _record(kind, name, block, *more):
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", *more, f"Content-Length: {len(block)}"]
    head += ["Content-Type: application/http"] if kind != "metadata" else []
    return ("WARC/1.0\r\n" + "\r\n".join(head) + "\r\n\r\n" + block + "\r\n\r\n").encode()


def test_captures_from_records_in_any_order(spark, scratch):
    """The records are made up for the test; some name their partner, some are named by it."""
    records = [
        _record("metadata", "m1", "about the request", "WARC-Concurrent-To: <urn:q1>"),
        _record("response", "r1", "HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nmore", "WARC-Concurrent-To: <urn:q1>"),
        _record("request", "q2", "GET /2 HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <urn:r2>", "WARC-Concurrent-To: <urn:m2>"),
        _record("request", "q3", "GET /lost HTTP/1.1\r\n\r\n"),
        _record("request", "q1", "GET /1 HTTP/1.1\r\n\r\n"),
        _record("response", "r2", "HTTP/1.1 404 Not Found\r\n\r\n"),
        _record("metadata", "m2", "more"),
        _record("response", "r3", "HTTP/1.1 200 OK\r\n\r\nalone"),
    ]
    for name, data in (("a.warc.gz", b"".join(map(gzip.compress, records[:5]))), ("b.warc", b"".join(records[4:]))):
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    found = {r.record_id: r for r in web_archives.read_captures(spark, scratch).collect()}
    parts = {k: (bytes(r.payload), [x.record_id for x in r.requests or []], [bytes(x.payload) for x in r.metadata or []]) for k, r in found.items()}
    assert parts == {
        "<urn:r1>": (b"body\r\n\r\nmore", ["<urn:q1>"], [b"about the request"]),
        "<urn:r2>": (b"", ["<urn:q2>"], [b"more"]),
        "<urn:r3>": (b"alone", [], []),
    }


def test_damaged_archives_are_refused():
    whole = _record("response", "r", "HTTP/1.1 200 OK\r\n\r\nbody")
    with pytest.raises(ValueError, match="ends inside"):
        list(web_archives.parse_archive(whole[:-10]))
    with pytest.raises(ValueError, match="no record"):
        list(web_archives.parse_archive(b"junk\r\n" + whole))
