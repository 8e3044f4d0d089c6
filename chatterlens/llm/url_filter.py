"""Allow and block rules for URLs.

Rules lie in a trie: first the labels of a host from its end, then the segments
of a path. A lookup walks a URL down the trie once, whatever the number of
rules, and the deepest rule on its way wins.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.session import ship_package

ALLOW, BLOCK = "allow", "block"


class RuleTrie:
    def __init__(self, rules: Iterable[tuple[str, str]], default: str = ALLOW):
        """``rules`` are pairs of a verdict and a host with a path, like ``("block", "net/es/")``.

        A rule holds for its host and all hosts below it, and for all paths
        that start with its path. Of equal rules, a block wins.
        """
        self.default = default
        # Hosts: label -> node; a node's paths: segment -> node; tails: open last segment -> rule.
        self.root: dict = {"below": {}, "paths": None}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")) if host else ():
                node = node["below"].setdefault(label, {"below": {}, "paths": None})
            node["paths"] = node["paths"] or {"below": {}, "tails": {}}
            *full, tail = (slash + path).split("/")
            node = node["paths"]
            for segment in full:
                node = node["below"].setdefault(segment, {"below": {}, "tails": {}})
            if node["tails"].get(tail, (ALLOW,))[0] != BLOCK:
                node["tails"][tail] = (verdict, rule)

    @staticmethod
    def _in_path(paths: dict, path: str) -> tuple[str, str] | None:
        found, node = None, paths
        for segment in path.split("/"):
            fits = [tail for tail in node["tails"] if segment.startswith(tail)]
            if fits:
                found = node["tails"][max(fits, key=len)]
            node = node["below"].get(segment)
            if node is None:
                break
        return found

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The winning rule (or none) and the verdict."""
        found, node = None, self.root
        labels = host.split(".")[::-1]
        for label in [None, *labels]:
            node = node if label is None else node["below"].get(label)
            if node is None:
                break
            if node["paths"]:
                found = self._in_path(node["paths"], path) or found
        return (found[1], found[0]) if found else (None, self.default)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(host, capitals, capitals.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, the winning ``rule`` and the ``verdict`` of every row.

    A URL that no rule fits has a null rule and the default verdict, as has a
    null URL. The rules are broadcast; they come from the caller, not from data.
    """
    ship_package(pages.sparkSession)
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules, default))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trie.value.judge(h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"])

    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select(id_col, "host", "path", "judged.*")
