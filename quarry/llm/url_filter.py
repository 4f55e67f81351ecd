"""URL filter: host and path rules, with block decisions carried over to aliases.

Pages that redirect to each other or name each other as canonical are one page under
several addresses.  A block found for one address holds for all of them, except where
a rule allows an address outright.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.sources.tables import read_table

#: Action, host and path of each rule.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: Query parameters that only record where a visitor came from.
TRACKING = r"(?<=[?&])(utm_[^=&]*|gclid|fbclid)(=[^&]*)?(&|$)"

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """A URL without scheme, fragment, tracking parameters and closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.concat(host(url), F.regexp_replace(path(url), "/$", ""), F.regexp_replace(query, "[?&]$", ""))


def rule_for(host_: Column, path_: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest rule (action, host, path) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains if the path starts with its path.
    Of equally long rules, one that allows wins.
    """
    found = F.lit(None)
    for action, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host_ == h) | host_.endswith("." + h)) & path_.startswith(p)
        found = F.when(fits, F.struct(F.lit(action).alias("action"), F.lit(h + p).alias("rule"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links that pages declare, as columns ``source`` and ``target`` (URLs)."""
    found = pages.select(F.col(url).alias("source"), F.explode(F.array(
        F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1),
    )).alias("target")).where("target <> ''")
    root = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    whole = (
        F.when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").startswith("/"), F.concat(root, "target"))
        .otherwise(F.concat(F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*[^?#]*/|.*?://[^/?#]*)", 1), "target"))
    )
    return found.select("source", whole.alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the one that fits, or null) and ``verdict`` to every page.

    A rule decides for its page.  A page without one is blocked if a rule blocks any of
    its aliases: the URLs with its address, and those connected to it by ``links``
    (columns ``source`` and ``target``), however many steps away.  All others are
    allowed.  A null URL has an empty host and path and no aliases.  Columns of
    ``pages`` with the new names are replaced.
    """
    rules = list(rules)
    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in new]
    found = pages.select(*kept, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), address(F.col(url)).alias("__address"))
    found = found.withColumn("__rule", rule_for(F.col("host"), F.col("path"), rules))

    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    blocked = found.where("__rule.action = 'block'").select("__address").union(
        ends.where(rule_for(host(F.col("url")), path(F.col("url")), rules)["action"] == "block").select(address(F.col("url")))
    ).where("__address <> ''").distinct()
    groups = connected_components(links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))
    bad = blocked.join(groups, blocked["__address"] == groups["node"]).select("component").distinct()
    aliases = groups.join(bad, "component").select(F.col("node").alias("__address"))
    blocked = blocked.union(aliases).distinct().withColumn("__blocked", F.lit(True))
    verdict = F.coalesce("__rule.action", F.when(F.col("__blocked"), "block"), F.lit("allow"))
    return found.join(blocked, "__address", "left").select(*kept, "host", "path", F.col("__rule.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the rules and by the links that the pages declare."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages))
