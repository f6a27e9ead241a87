"""Web archive round trip and URL rules against plain Python."""

from __future__ import annotations

import collections
import hashlib
import re

from claimfeatures.llm import url_filter, web_archive
from claimfeatures.sources.tables import work_dir

URLS = ["http://a.example.com/x", "https://B.Example.NET/en/1?q=//", "net", None, "http://x.org", "http://x.org/fr/#a", "http://net/"]


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 3)
    rows = [(i, URLS[i % 7], [None, "é" * 600, "short", "z" * 999, "<p>" * 400][i % 5]) for i in range(60)]
    rows += rows[:3]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    largest = {}
    for page, _, html in rows:
        largest[html] = max(page, largest.get(html, 0))
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        stored = largest[html] if len(data) >= 1000 else page
        kind = ("response", None) if stored == page else ("revisit", stored)
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(), *kind))
    found = web_archive.archive_pages(spark, pages, work_dir(spark, "archive"), "2020-01-01T00:00:00Z").collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter(expected)


def test_longest_rule_wins(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    for row in url_filter.judge_urls(pages, url_filter.rule_table(spark, rules)).collect():
        rest = row.url.split("://", 1)[1] if row.url and "://" in row.url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [
            (len(r), r, v) for v, r in rules
            if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])
        ]
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "allow"))
