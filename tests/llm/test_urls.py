"""URL rules and what they mean for other addresses of a page. All pages are made up."""

from __future__ import annotations

from slatrack.llm import urls
from slatrack.llm.urls import Rule

RULES = [Rule("block", "bad.example"), Rule("allow", "good.example", "/ok/"), Rule("block", "good.example", "/"),
         Rule("allow", "sub.bad.example", "/fine/")]


def judge(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, host string")
    return {r["url"]: r for r in urls.judge_urls(table, RULES).collect()}


def test_longest_rule_wins(spark):
    found = judge(spark, [(u, None) for u in (
        "http://BAD.example/x?y#z", "https://sub.bad.example/fine/1", "http://notbad.example/", "http://bad.example",
        "http://good.example/ok/", "http://good.example/no", None, "", "no scheme/x", "a://b://c/d")])
    short = {u: (r["host"], r["path"], r["rule"], r["verdict"]) for u, r in found.items()}
    assert short == {
        "http://BAD.example/x?y#z": ("bad.example", "/x", "bad.example/", "block"),
        "https://sub.bad.example/fine/1": ("sub.bad.example", "/fine/1", "sub.bad.example/fine/", "allow"),
        "http://notbad.example/": ("notbad.example", "/", None, "allow"),
        "http://bad.example": ("bad.example", "", None, "allow"),
        "http://good.example/ok/": ("good.example", "/ok/", "good.example/ok/", "allow"),
        "http://good.example/no": ("good.example", "/no", "good.example/", "block"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no scheme/x": ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }


def test_verdicts_reach_aliases(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    canonical = "<LINK href='{}' rel='canonical'>"
    found = judge(spark, [
        ("http://one.example/a", refresh.format("http://two.example/b")),
        ("https://two.example/b/", canonical.format("http://bad.example/c")),
        ("http://three.example/a", refresh.format("http://four.example/b")),
        ("http://four.example/b#top", canonical.format("http://good.example/ok/")),
        ("http://five.example/a", refresh.format("http://bad.example/") + canonical.format("http://three.example/a")),
        ("http://bad.example/z", canonical.format("http://good.example/ok/")),
        ("http://six.example/a", canonical.format("/b")), ("http://six.example/b", "text")])
    assert {u: r["verdict"] for u, r in found.items()} == {
        "http://one.example/a": "block", "https://two.example/b/": "block", "http://three.example/a": "allow",
        "http://four.example/b#top": "allow", "http://five.example/a": "allow", "http://bad.example/z": "block",
        "http://six.example/a": "allow", "http://six.example/b": "allow"}


def test_relative_links_are_completed(spark):
    link = "<link rel=canonical href='{}'>"
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [("http://a.example", "es/index.html", "a.example/es/index.html"),
             ("http://a.example/x/y.html?q=/z", "../fr/./a.html", "a.example/fr/a.html"),
             ("http://a.example/x/y", "?id=3", "a.example/x/y?id=3"), ("http://a.example/x/y", "../../../b/", "a.example/b"),
             ("http://a.example/x/", "z?u=http://b.example/", "a.example/x/z?u=http://b.example/"),
             ("http://a.example/x/y", "/v/../w", "a.example/w"), ("http://a.example/x", "//b.example/c", "b.example/c"),
             ("http://a.example/x", "mailto:me@b.example", None)]
    for form in (link, refresh):
        for base, folder in (("", ""), ("<base href='/deep/er/'>", "deep")):
            table = spark.createDataFrame([(u, base + form.format(t)) for u, t, _ in pages], "url string, html string")
            found = {r["b"] for r in urls.page_links(table).collect()}
            if not folder:
                assert found == {b for _, _, b in pages if b}
            else:
                assert {"a.example/deep/er/es/index.html", "a.example/deep/fr/a.html", "a.example/deep/er?id=3"} <= found


def test_a_relative_redirect_carries_its_verdict(spark):
    found = judge(spark, [("http://seven.example/a/", '<meta http-equiv="refresh" content="0; url=b/c">'),
                          ("http://seven.example/a/b/c", "<link rel=canonical href='http://bad.example/c'>")])
    assert {r["verdict"] for r in found.values()} == {"block"}


def test_every_link_counts_with_its_references_decoded(spark):
    link = "<link rel=canonical href='{}'>"
    found = judge(spark, [
        ("http://a.example/?x=1&y=2", link.format("http://bad.example/")),
        ("http://b.example/", link.format("http://a.example/?x=1&amp;y=2")),
        ("http://c.example/", link.format("http://a.example/&#x3F;x&#61;1&#38;y=2")),
        ("http://d.example/", link.format("http://a.example/?x=1&amp;amp;y=2")),
        ("http://e.example/", link.format("http://e.example/2") + link.format("http://bad.example/e"))])
    assert {u[7]: r["verdict"] for u, r in found.items()} == {
        "a": "block", "b": "block", "c": "block", "d": "allow", "e": "block"}


def test_empty_table(spark):
    assert judge(spark, []) == {}
