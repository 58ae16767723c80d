"""Allow and block rules for page addresses, passed on to redirects and canonical copies.

A page's own rule always decides for it. A page without one is judged with its aliases: the
addresses that redirects and canonical links connect with it, over any number of steps. If
a rule allows one of them the page is allowed, else if a rule blocks one it is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashline.llm.components import components
from hashline.llm.scratch import stored


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # fits this host and all below it
    path: str  # start of the path


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*['"]?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query; the same for any scheme and fragment. Null without a host."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.when(host_of(url) != "", F.concat(F.lit("//"), host_of(url), path_of(url), query))


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``rule, verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        given = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, given).otherwise(found)
    return found


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``a, b``: each page's address and the address it redirects to or names as canonical."""
    url = F.col(url_col)
    targets = F.filter(
        F.array(F.regexp_extract(html_col, _CANONICAL, 1), F.regexp_extract(html_col, _REFRESH, 1)), lambda t: t != ""
    )
    here = F.concat(F.lit("//"), host_of(url))
    to = F.replace(F.col("to"), F.lit("&amp;"), F.lit("&"))
    full = (
        F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
        .when(to.startswith("//"), F.concat(F.lit("x:"), to))
        .when(to.startswith("/"), F.concat(F.lit("x:"), "here", to))
        .otherwise(F.concat(F.lit("x:"), "here", F.regexp_extract("path", "(?s)^(.*/)?", 0), to))
    )
    found = pages.select(address_of(url).alias("a"), here.alias("here"), path_of(url).alias("path"), F.explode(targets).alias("to"))
    return found.select("a", address_of(full).alias("b")).where("a is not null and b is not null")


def judged(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col, host, path, rule, verdict``, one row for each row of ``pages``.

    ``rules`` is a list short enough to stand in a query. A url without ``://``, or null, has
    an empty host and path, fits no rule, has no aliases and is allowed. Null html has no
    links. Repeated rows each have a result; pages that share an address share its aliases. Other
    columns are not read.
    """
    aliases = stored(components(alias_links(pages, url_col, html_col)), "aliases")
    node = F.col("node")
    ruled = aliases.withColumn("own", best_rule(host_of(F.concat(F.lit("x:"), node)), path_of(F.concat(F.lit("x:"), node)), rules))
    # "allow" sorts before "block", so the smallest verdict of a component takes precedence.
    given = stored(ruled.groupBy("component").agg(F.min("own.verdict").alias("passed_on")).where("passed_on is not null"), "passed-on")
    passed = stored(aliases.join(given, "component").select(node.alias("address"), "passed_on"), "alias-verdicts")

    url = F.col(url_col)
    own = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    own = own.withColumn("own", best_rule(F.col("host"), F.col("path"), rules))
    return own.join(passed, "address", "left").select(
        id_col, "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "passed_on", F.lit("allow")).alias("verdict"),
    )
