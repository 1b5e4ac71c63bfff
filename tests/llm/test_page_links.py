"""Aliases of pages by the links in them; all addresses are made up for the tests."""

from __future__ import annotations

from tallyspark.llm import url_aliases


def verdicts(spark, pages):
    rules = spark.createDataFrame([("block", "bad.example.net", "/")], "action string, host string, path string")
    pages = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)], "page_id long, url string, html string")
    return [r.verdict for r in url_aliases.judge_urls(pages, rules, url_aliases.page_links(pages)).orderBy("page_id").collect()]


def test_pages_that_differ_in_their_query_are_not_aliases(spark):
    link = '<link rel="canonical" href="https://{}">'
    pages = [
        ("https://a.example.org/?p=1", link.format("bad.example.net/1")), ("https://a.example.org/?p=2", link.format("good.example.org/2")),
        ("https://a.example.org?p=1#top", ""), ("https://a.example.org/", ""), ("https://good.example.org/2", ""),
        ("https://b.example.org/", link.format("c.example.org/?x=1&amp;y=2")), ("https://c.example.org/?x=1&y=2", link.format("bad.example.net/1")),
        ("https://bad.example.net/1", ""),
    ]
    assert verdicts(spark, pages) == ["block", "allow", "block", "allow", "allow", "block", "block", "block"]


def test_links_are_resolved_against_their_page(spark):
    page = "https://a.example.org/b/c?q"
    links = {
        "/es/1": "https://a.example.org/es/1", "//host/x": "https://host/x", "d?e#f": "https://a.example.org/b/d?e#f", "../../../x": "https://a.example.org/x",
        "./y": "https://a.example.org/b/y", "?r": "https://a.example.org/b/c?r", "#t": page, "http://h/z": "http://h/z",
    }
    rows = spark.createDataFrame([(link, page) for link in links], "link string, page string")
    assert {r.link: r.to for r in rows.select("link", url_aliases.resolve(rows.link, rows.page).alias("to")).collect()} == links
    pages = [
        ("https://a.example.org/1", '<meta http-equiv="refresh" content="0; url=//bad.example.net/x">'), ("https://a.example.org/2", '<link rel="canonical" href="/1">'),
        ("https://a.example.org/3", '<base href="https://bad.example.net/"><link rel="canonical" href="x">'), ("https://a.example.org/4", '<base href="https://bad.example.net/">'),
    ]
    assert verdicts(spark, pages) == ["block", "block", "block", "allow"]
