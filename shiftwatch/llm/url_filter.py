"""URL rules whose decisions also reach the aliases of a page.

The longest fitting rule decides. An address without one takes the decision of
the addresses that redirect to it, that it redirects to, or that share a
canonical link with it, over any number of steps: allow if a rule allows one of
them, else block if a rule blocks one, else allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without `://`."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def address(url: Column) -> Column:
    """What identifies a page: host, path and query, without scheme and fragment; null without `://`."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host_and_path(url)[0], rest))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule (verdict, host, path) that fits; null without one.

    A rule fits its host and the host's subdomains where the path starts with
    its own. Of two equal rules with different verdicts, allow wins.
    """
    fitting = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (source, target) between addresses from each page's canonical link and refresh redirect.

    Full targets, `//host/path` and `/path` are followed; other relative targets aren't.
    """
    target = lambda tag, at: F.trim(F.regexp_extract(F.regexp_extract(html, tag, 0), at, 1))
    raw = pages.select(
        F.col(url).alias("from_"),
        F.explode(F.array(target(_CANONICAL, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"), target(_REFRESH, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"))).alias("to_"),
    )
    to = F.col("to_")
    full = F.when(to.startswith("//"), F.concat(F.lit("http:"), to)).when(to.startswith("/"), F.concat(F.lit("http://"), host_and_path(F.col("from_"))[0], to)).when(F.contains(to, F.lit("://")), to)
    return raw.where(full.isNotNull()).select(address(F.col("from_")).alias("source"), address(full).alias("target"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: key, host, path, rule (null without one), verdict and by_alias.

    `redirects` adds observed redirects as pairs of URLs. by_alias tells that
    the verdict comes from an alias. Pages without a URL have no rule and no
    alias, and are allowed. Repeated rows each keep their row.
    """
    links = declared_links(pages, url, html)
    if redirects is not None:
        links = links.union(redirects.select(*(address(F.col(c)) for c in redirects.columns[:2])))
    groups = connected_components(links)
    node = F.concat(F.lit("http://"), F.col("node"))
    ruled = groups.select("component", rule_for(*host_and_path(node), rules)["verdict"].alias("verdict"))
    decided = ruled.groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # "allow" sorts before "block"
    aliases = groups.join(decided.where("alias_verdict is not null"), "component").select(F.col("node").alias("address"), "alias_verdict")
    host, path = host_and_path(F.col(url))
    judged = pages.select(key, host.alias("host"), path.alias("path"), address(F.col(url)).alias("address")).withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    by_alias = F.col("found").isNull() & F.col("alias_verdict").isNotNull()
    verdict = F.coalesce("found.verdict", "alias_verdict", F.lit("allow"))
    return judged.join(aliases, "address", "left").select(key, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), by_alias.alias("by_alias"))
