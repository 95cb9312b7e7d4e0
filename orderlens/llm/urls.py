"""Allow and block lists of URLs, matched by a trie over hosts and paths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


class UrlRule(NamedTuple):
    """Holds for a host with all its subdomains, where the URL's path starts with `path`."""

    host: str
    path: str
    verdict: str


def rank(rule: UrlRule) -> tuple[int, int]:
    """Orders the rules that fit one URL: by length of host and path, then by length of the host.

    Two of them are equal only if they have the same host and path.
    """
    return len(rule.host) + len(rule.path), len(rule.host)


class Node:
    """A step of the trie: next labels or segments, paths that may start here, and rules that end here."""

    __slots__ = ("below", "longest_start", "paths", "starts")

    def __init__(self) -> None:
        self.below: dict[str, Node] = {}
        self.paths: Node | None = None
        self.starts: dict[str, UrlRule] = {}
        self.longest_start = 0


class UrlTrie:
    """Host labels from the last to the first, then path segments; the rule of the greatest `rank` wins.

    The last segment of a rule's path may be the beginning of a longer
    segment of the URL.  Of two rules for the same host and path the first
    one counts.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.root = Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.below.setdefault(label, Node())
            node.paths = node.paths or Node()
            node = node.paths
            *segments, start = rule.path.split("/")
            for segment in segments:
                node = node.below.setdefault(segment, Node())
            node.starts.setdefault(start, rule)
            node.longest_start = max(node.longest_start, len(start))

    def longest(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits, counting host and path together; see `rank`."""
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            at = node.paths
            for segment in segments:
                if at is None:
                    break
                longest = min(len(segment), at.longest_start)
                start = next((segment[:n] for n in range(longest, -1, -1) if segment[:n] in at.starts), None)
                if start is not None and (best is None or rank(at.starts[start]) > rank(best)):
                    best = at.starts[start]
                at = at.below.get(segment)
        return best


def _slices(rules: Iterable[UrlRule], size: int) -> Iterator[list[UrlRule]]:
    rules = iter(rules)
    while part := list(islice(rules, size)):
        yield part


def _longest_rule(trie: Broadcast) -> Column:
    """Rank, text and verdict of the longest rule of a trie for the columns host and path."""

    @F.pandas_udf("length int, host_length int, rule string, verdict string")
    def decide(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        fits = [trie.value.longest(h, p) for h, p in zip(host, path)]
        return pd.DataFrame(
            [(*rank(r), r.host + r.path, r.verdict) if r else (-1, -1, None, None) for r in fits],
            columns=["length", "host_length", "rule", "verdict"],
        )

    return decide("host", "path")


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", rules_at_once: int = 200_000
) -> DataFrame:
    """One row per page: page_id, host, path, the rule that decided and its verdict.

    The host lies between the first `://` and the next `/`, `?` or `#`, in
    ASCII lower case; the path goes on to `?` or `#`.  The longest rule that
    fits decides, whether it allows or blocks; a page that no rule fits gets
    the `default` verdict and a null rule.

    Of equally long rules the one with the longer host counts, and of
    repeated ones the first.

    At most `rules_at_once` rules are sent to the executors as one trie.  A
    longer list takes several passes over the pages, each with a trie of its
    own and a stored result, so memory does not grow with the list; the
    verdicts are the same.

    pages needs page_id and url; other columns are ignored.  A null URL, or
    one without `://`, has an empty host and path.  Repeated rows each get a
    row, and an empty table gives an empty result.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    context = pages.sparkSession.sparkContext
    none = F.lit(None).cast("struct<length: int, host_length: int, rule: string, verdict: string>")
    found = found.withColumn("best", none)
    trie = None
    for part in _slices(rules, rules_at_once):
        if trie is not None:
            found = stored(found)
            trie.destroy()
        trie = context.broadcast(UrlTrie(part))
        found = found.withColumn("new", _longest_rule(trie))
        better = F.col("best").isNull() | (
            F.struct("new.length", "new.host_length") > F.struct("best.length", "best.host_length")
        )
        found = found.withColumn("best", F.when(better, F.col("new")).otherwise(F.col("best"))).drop("new")
    return found.select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
