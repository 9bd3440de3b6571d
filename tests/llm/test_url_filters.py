"""URL parts and rules case by case, and segmentation against all possible cuts."""

from __future__ import annotations

import math
from itertools import combinations

from tablescout.llm import url_filters

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]

#: Made-up addresses with the expected host, path, rule and, where a rule fits, verdict.
URLS = [
    ("http://A.Example.NET/en/1?x=/fr/#t", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("https://notexample.org/fr/É?q", "notexample.org", "/fr/É", "org/fr/", "allow"),
    ("http://internet", "internet", "", None, None), ("http://x.net", "x.net", "", None, None),
    ("http://h.org#a/fr/", "h.org", "", None, None), ("no scheme.net/", "", "", None, None),
    (None, "", "", None, None), ("", "", "", None, None), ("://net/", "net", "/", "net/", "block"),
    ("http://a.net/x://b.org/fr/", "a.net", "/x://b.org/fr/", "net/", "block")]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, row[0], "x") for i, row in enumerate(URLS)],
                                  "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filters.judge_urls(pages, RULES, ["casino"]).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or "allow")


def test_segmentation_is_the_most_probable_cut():
    words = {"cheap": -5.0, "pills": -6.0, "chea": -9.0, "ppills": -9.0, "a": -2.0, "p": -4.0}
    cost = lambda part: words.get(part, -12.0 - len(part) * math.log(url_filters.UNKNOWN_LETTER))
    for name in ("cheappills", "cheap", "zzz", "apap", "acheap"):
        cuts = [[name[i:j] for i, j in zip((0, *at), (*at, len(name)))]
                for k in range(len(name)) for at in combinations(range(1, len(name)), k)]
        best = max(sum(map(cost, cut)) for cut in cuts)
        found = url_filters.segmented(name, words, -12.0)
        assert "".join(found) == name and math.isclose(sum(map(cost, found)), best)


def test_classifier_blocks_unwanted_hosts_and_their_like(spark):
    hosts = ["bestcasinowin.com", "casinowin.com", "winwin.com"] * 5 + ["news.com", "blog.info"] * 40
    pages = spark.createDataFrame([(i, f"http://{host}/{i}") for i, host in enumerate(hosts)],
                                  "page_id long, url string")
    words = spark.createDataFrame([("news blog best win",)] * 9, "text string")
    found = url_filters.judge_urls(pages, [], ["casino"], words).collect()
    assert {r.host for r in found if r.verdict == "block"} >= {"bestcasinowin.com", "casinowin.com"}
    assert {r.host for r in found if r.verdict == "allow"} >= {"news.com", "blog.info"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert url_filters.judge_urls(empty, RULES, ["casino"]).count() == 0
