import base64
import gzip
import hashlib

import pytest

from riskbook.llm.warc import (archive_round_trip, normalise_archives, read_archives, split_records, write_archives)

SCHEMA = "page_id long, url string, html string"
PAGES = [(3, "http://a/1", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, "http://a/2", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (9, None, None),
         (4, "http://b/\r\nWARC-Type: x", ""), (5, "u", "x" * 3_000_000), (6, "u", "same"), (6, "u", "same"),
         (7, "u", "same"), (None, "u", "\n")]


def expected(pages):
    rows, first = [], {}
    for page, _, html in pages:
        first.setdefault(html or "", []).append(page)
    seen = set()
    for page, _, html in pages:
        body = (html or "").encode()
        least = min(first[html or ""], key=lambda p: (p is not None, p))
        is_response = page == least and html not in seen
        seen |= {html} if is_response else set()
        rows.append((page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "response" if is_response else "revisit", None if is_response else least))
    return sorted(rows, key=repr)


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "1 AS _row", "2 AS payload_digest")
    got = [tuple(r)[:5] for r in archive_round_trip(pages).collect()]
    assert sorted(got, key=repr) == expected([(p, u, h if h else "") for p, u, h in PAGES])


def test_each_record_is_a_member_and_payloads_survive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(2)
    write_archives(pages, f"{tmp_path}/streams")
    normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/records")
    rows = read_archives(spark, f"{tmp_path}/records").collect()
    assert {bytes(r["payload"]).decode() for r in rows if r["payload"] is not None} == {h or "" for *_, h in PAGES}
    archives = list((tmp_path / "records").glob("*.warc.gz"))
    whole = b"".join(gzip.decompress(a.read_bytes()) for a in archives)
    streams = b"".join(gzip.decompress(a.read_bytes()) for a in (tmp_path / "streams").glob("*.gz"))
    assert sorted(split_records(iter([whole]))) == sorted(split_records(iter([streams])))


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError):
        list(split_records(iter([b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"])))


def test_empty_table(spark):
    assert archive_round_trip(spark.createDataFrame([], SCHEMA)).count() == 0
