"""Archived pages: round trips, revisits and lookups, on small made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from epizone.llm import captures
from epizone.llm.runtime import ship_package

# Made-up pages: copies, null and empty payloads, a repeated and a null id, odd addresses.
PAGES = [(1, "http://www.a.example/x", "same"), (2, "https://b.example:443/x?q=1#top", "same"),
         (3, "http://WWW.a.example/x", "été\r\n\r\n日本"), (4, None, None), (5, "", ""), (6, "no scheme\nat all", "x" * 9000),
         (7, "http://user:pw@a.example", "same"), (7, "http://a.example", "same"), (8, "http://a.example:8080/ü", "y"),
         (None, "http://c.example/", "same"), (None, "http://c.example/", "alone")]
SCHEMA = "page_id long, url string, html string, payload string"


@pytest.fixture(scope="module")
def pages(spark):
    ship_package(spark)
    return spark.createDataFrame([(*p, "other") for p in PAGES], SCHEMA).repartition(3)


def expected(least):
    rows = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        latest = max((i for i, _, h in PAGES if (h or "").encode() == data and i is not None), default=None)
        alone = len(data) < least or latest in (page_id, None)
        rows.append((str(page_id), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if alone else "revisit", None if alone else f"<urn:page:{latest}>"))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("least", "block"), [(0, 2), (5, 3000)])
def test_every_page_is_found_and_read_back(spark, pages, tmp_path, monkeypatch, least, block):
    monkeypatch.setattr(captures, "BLOCK_CAPTURES", block)
    path = captures.write_archives(pages, f"{tmp_path}/web", least)
    rows = captures.read_captures(spark, path, captures.lookup(spark, path, pages)).collect()
    assert sorted(((r.record_id[10:-1], r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                   for r in rows), key=str) == expected(least)
    payloads = {r.record_id: r.payload for r in rows if r.record_type == "response"}
    assert payloads["<urn:page:3>"] == "été\r\n\r\n日本".encode()


def test_a_lookup_reads_only_its_own_captures(spark, pages, tmp_path):
    path = captures.write_archives(pages, f"{tmp_path}/web")
    urls = spark.createDataFrame([("http://www.a.example/x#y",), ("http://none.example/",)], "url string")
    found = captures.lookup(spark, path, urls)
    assert {r.record_id for r in found.collect()} == {"<urn:page:1>", "<urn:page:3>"}
    assert {r.address for r in found.collect()} == {"example,a,www)/x"}


def test_archives_are_plain_records(pages, tmp_path):
    path = captures.write_archives(pages, f"{tmp_path}/web")
    text = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "web/archives").iterdir())
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES) and path == f"{tmp_path}/web"


def test_no_pages_give_no_captures(spark, pages, tmp_path):
    pages.limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    assert captures.archived_pages(spark, str(tmp_path)).collect() == []
