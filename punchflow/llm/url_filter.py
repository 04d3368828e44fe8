"""URL block and allow rules that reach the aliases of a page.

A rule names a host and the start of a path.  It holds for the host and all its
subdomains, and the longest fitting rule decides.  Pages without a rule follow
their aliases: redirects and canonical links join URLs to groups, found as
distributed connected components, and a blocked URL blocks its whole group, but
never a URL that a rule of its own allows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchflow.llm.components import connected_components

EDGES = "source string, target string"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, ASCII letters in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """A URL without its fragment, which names a place in the same page."""
    return F.substring_index(url, "#", 1)


class _Links(HTMLParser):
    """Collects the targets of canonical links and immediate redirects."""

    def __init__(self) -> None:
        super().__init__()
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = {name: value or "" for name, value in attrs}
        if tag == "link" and "canonical" in named.get("rel", "").lower().split():
            self.targets.append(named.get("href", ""))
        elif tag == "meta" and named.get("http-equiv", "").lower() == "refresh":
            _, _, target = named.get("content", "").partition("=")
            self.targets.append(target.strip(" '\""))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` begins a comment that ends at the next ``>``, as in browsers; the base class fails at unknown ones."""
        return self.parse_bogus_comment(i, report)


def alias_links(url: str, html: str) -> list[str]:
    """The absolute URLs that a page names as its canonical address or redirects to."""
    parser = _Links()
    parser.feed(html)
    found = []
    for target in filter(None, parser.targets):
        try:
            found.append(urljoin(url, target))
        except ValueError:  # a malformed address links to nothing
            continue
    return found


def alias_edges(pages: DataFrame) -> DataFrame:
    """``source, target``: the redirects and canonical links of all pages."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(url, target) for url, html in zip(*(c.to_pylist() for c in batch.columns))
                    for target in alias_links(url, html)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)],
                                             names=["source", "target"])

    marked = pages.where("url is not null").where(F.col("html").rlike("(?i)canonical|http-equiv"))
    return marked.select(F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(read, EDGES)


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for each distinct URL that a rule fits; the longest rule decides.

    ``rules`` has ``rule`` (a host and the start of a path, like ``example.org/en/``)
    and ``verdict``.  Each URL meets the rules of its host and of every parent domain.
    """
    named = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"),
                         F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    split = urls.select("url").distinct().select("url", path_of(F.col("url")).alias("path"), F.split(host_of(F.col("url")), r"\.").alias("parts"))
    suffixes = split.select("url", "path", "parts", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("at")).select(
        "url", "path", F.array_join(F.expr("slice(parts, at, size(parts))"), ".").alias("domain"))
    fitting = suffixes.join(named, "domain").where(F.col("path").startswith(F.col("start")))
    best = fitting.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict``: allow or block for every page.

    ``redirects`` may add known ``source, target`` URLs to those found in the pages.
    Without a rule of its own, a page is blocked if any of its aliases is, and else
    allowed.  Null URLs and those without ``://`` have an empty host, fit no rule and
    are allowed.  Repeated pages stay repeated.
    """
    links = alias_edges(pages) if redirects is None else alias_edges(pages).unionByName(redirects)
    groups = connected_components(links.select(page_key(F.col("source")).alias("source"), page_key(F.col("target")).alias("target")))
    own = ruled(pages.select("url"), rules)
    of_aliases = ruled(groups.select(F.col("node").alias("url")), rules)
    blocked = groups.join(of_aliases.where("verdict = 'block'"), F.col("node") == F.col("url")).select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("node").alias("key"), F.lit("block").alias("by_alias"))
    known = pages.select("page_id", F.col("url").alias("page_url")).join(own, F.col("page_url") == F.col("url"), "left")
    return known.join(aliases, page_key(F.col("page_url")) == F.col("key"), "left").select(
        "page_id", host_of(F.col("page_url")).alias("host"), path_of(F.col("page_url")).alias("path"), "rule",
        F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict"))
