"""Web archives: whole round trips, and recovery from archives that the test damages on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from quire.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, key string, digest string"
PAGES = {
    1: "<p>one</p>", 2: None, 3: "", 4: "<p>one</p>", 5: "WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n", 6: "é" * 3_000_000, 7: "<p>one</p>", 8: "\r\n\r\n\0",
}


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(k, f"http://a.example/{k} x\n", t, "x", "y", "z") for k, t in PAGES.items()], SCHEMA)


def test_pages_come_back_from_archives(spark, pages, tmp_path):
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(pages).collect()}
    first: dict[bytes, int] = {}
    for k, text in PAGES.items():
        payload = (text or "").encode()
        first.setdefault(payload, k)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[k] == (len(payload), digest, *(("response", None) if first[payload] == k else ("revisit", first[payload])))
    warc.write_archives(pages, str(tmp_path / "archives"), least_bytes=1)
    read = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert not [r.problem for r in read if r.problem] and len(read) == len(PAGES)
    assert {r.type for r in read if r.payload_bytes == 0} == {"response"}
    assert {r.payload.decode() for r in read} == {t or "" for t in PAGES.values()}
    assert all(r.url == f"http://a.example/{r.record_id[10:-1]}%20x%20".replace("x%0A", "x%20") for r in read)


def test_odd_tables(spark, pages):
    assert warc.archived_pages(pages.limit(0)).count() == 0
    rows = [(None, None, "a", "", "", ""), (None, None, "a", "", "", ""), (5, None, "a", "", "", ""), (5, None, "a", "", "", ""), (5, None, "b", "", "", "")]
    found = warc.archived_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, ((r.page_id, r.record_type, r.refers_to) for r in found))) == sorted(
        map(repr, [(None, "revisit", 5)] * 2 + [(5, "response", None)] * 3)
    )


def record(k: int) -> bytes:
    body = f"page {k} ".encode() * 40
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{k}>\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_records_behind_damage_are_recovered(packed):
    parts = [gzip.compress(record(k)) if packed else record(k) for k in range(6)]
    starts = [sum(map(len, parts[:k])) for k in range(7)]
    whole = b"".join(parts)
    names = lambda found: [r.record_id[10:-1] for r in found if not r.problem]
    gaps = lambda found: [(r.start, r.end) for r in found if r.problem]
    assert names(warc.salvaged(whole)) == list("012345")

    broken = bytearray(whole)  # one changed byte in the middle of record 2
    broken[starts[2] + len(parts[2]) // 2] ^= 1
    found = list(warc.salvaged(bytes(broken)))
    assert names(found) == list("01345") and gaps(found) == [(starts[2], starts[3])]

    found = list(warc.salvaged(whole[: starts[1] + 50] + whole[starts[2] :]))  # the rest of record 1 is lost
    assert names(found) == list("02345") and gaps(found) == [(starts[1], starts[1] + 50)]

    found = list(warc.salvaged(b"noise" + whole[: starts[5] + 60]))  # rubbish before, cut off behind
    assert names(found) == list("01234") and gaps(found) == [(0, 5), (starts[5] + 5, starts[5] + 65)]
    assert list(warc.salvaged(b"")) == [] and gaps(warc.salvaged(b"no archive")) == [(0, 10)]


def test_one_member_may_hold_many_records():
    found = list(warc.salvaged(gzip.compress(record(1) + record(2))))
    assert [r.record_id for r in found] == ["<urn:page:1>", "<urn:page:2>"]
