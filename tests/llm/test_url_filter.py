"""Addresses against every rule one by one."""

from __future__ import annotations

import random

from feedloom.llm.url_filter import CRAWL_RULES, HostPathTrie, Rule, judge_urls, page_url_verdicts


def _expected(rules, host, path):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host) + len(r.path), r.verdict == "block"), default=None)


def test_trie_equals_trying_every_rule():
    rng = random.Random(1)
    host = lambda: ".".join(rng.choice(["a", "b", "ab"]) for _ in range(rng.randint(1, 4)))
    path = lambda: "".join(rng.choice(["/", "a", "b/", "ab", "//"]) for _ in range(rng.randint(0, 4)))
    for _ in range(200):
        rules = [Rule(rng.choice(["allow", "block"]), host(), path()) for _ in range(8)]
        trie = HostPathTrie(rules)
        for _ in range(20):
            h, p = host(), path()
            want, got = _expected(rules, h, p), trie.match(h, p)
            rank = lambda r: r and (len(r.host) + len(r.path), r.verdict)
            assert rank(got) == rank(want), (rules, h, p)


def test_verdicts_of_urls(spark):
    urls = {
        "http://WWW.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://m.example.com/en": ("m.example.com", "/en", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/fr/2://b.com/": ("a.net", "/fr/2://b.com/", "net/fr/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rows = [(u, "old") for u in [*urls, None]]
    pages = spark.createDataFrame(rows, "url string, verdict string")
    found = judge_urls(pages, "url", CRAWL_RULES).collect()
    assert len(found) == len(rows)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]] for r in found)
    assert judge_urls(pages.limit(0), "url", []).count() == 0


def test_rules_of_the_crawl(spark, tmp_path):
    urls = ["https://WWW.Example.com/en/a?b", "http://m.example.com/en/a", "http://a.net/es/x#y", "http://a.net/de/x", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(map(tuple, page_url_verdicts(spark, str(tmp_path)).select("page_id", "host", "path", "rule", "verdict").collect()))
    assert found[:3] == [(0, "www.example.com", "/en/a", "www.example.com/en/", "allow"),
                         (1, "m.example.com", "/en/a", "example.com/en/", "block"), (2, "a.net", "/es/x", "net/es/", "block")]
    assert [r[:4] for r in found[3:]] == [(3, "a.net", "/de/x", None), (4, "", "", None)]
