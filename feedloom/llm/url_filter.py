"""Allow and block lists for web addresses, matched in a trie of host labels and path segments.

A rule names a host and the start of a path. The trie holds the host's labels from the top-level
domain inwards, then the path's segments, so one walk finds every rule that fits an address. The
longest rule decides; of two equally long ones, the blocking one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
SEGMENT = re.compile(r"[^/]*/|[^/]+")  # a segment keeps its slash, so "/en/" fits "/en/1" and not "/en"
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str


class _Node:
    __slots__ = ("labels", "segments", "starts", "rule")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        self.starts: list[tuple[str, Rule]] = []  # rules that end inside a segment
        self.rule: Rule | None = None


def _stronger(a: Rule | None, b: Rule) -> Rule:
    rank = lambda r: (len(r.host) + len(r.path), r.verdict == "block")
    return b if a is None or rank(b) > rank(a) else a


class HostPathTrie:
    """All rules, searchable by host and path."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.labels.setdefault(label, _Node())
            segments = SEGMENT.findall(rule.path)
            open_end = segments.pop() if segments and not segments[-1].endswith("/") else None
            for segment in segments:
                node = node.segments.setdefault(segment, _Node())
            if open_end is None:
                node.rule = _stronger(node.rule, rule)
            else:
                node.starts.append((open_end, rule))

    def match(self, host: str, path: str) -> Rule | None:
        best, node = None, self.root
        segments = SEGMENT.findall(path)
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            best = self._along_path(node, segments, best)
        return best

    @staticmethod
    def _along_path(node: _Node, segments: list[str], best: Rule | None) -> Rule | None:
        for segment in [*segments, ""]:
            if node.rule:
                best = _stronger(best, node.rule)
            for start, rule in node.starts:
                if segment.startswith(start):
                    best = _stronger(best, rule)
            node = node.segments.get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, url: str | Column, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path text of the deciding rule) and ``verdict``.

    An address without ``://``, or null, has an empty host and path. No rule fits it, nor any host
    outside the list: ``rule`` is then null and ``verdict`` is ``otherwise``. Repeated rows are judged
    alike. Columns that ``pages`` already has under the four added names are replaced. Rules come
    as a list that the caller holds in memory; more than a million of them raise an error instead of
    being sent to every executor.
    """
    rules = [Rule(*r) for r in rules]
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit into every executor's memory")
    shared = pages.sparkSession.sparkContext.broadcast(rules)

    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = HostPathTrie(shared.value)
        for hosts, paths in batches:
            found = [trie.match(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                                "verdict": [r.verdict if r else otherwise for r in found]}, dtype="object")

    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), UPPER, LOWER)
    kept = F.struct(*[pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")])
    split = pages.select(kept.alias("row"), host.alias("host"), F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"))
    judged = split.withColumn("judged", decide("host", "path"))
    return judged.select("row.*", "host", "path", "judged.rule", "judged.verdict")


# Which parts of the crawl to keep: the .com hosts, without the English sections of example.com other
# than its www host, and without the Spanish and French sections of .net hosts.
CRAWL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every crawled page's address by the crawl's rules."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, "url", CRAWL_RULES).drop("url")
