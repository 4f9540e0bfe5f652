"""Allowing and blocking pages by rules on their addresses.

A rule covers a host with its subdomains and a path prefix; the longest rule that
fits decides.  Pages without a rule of their own take the decision of their
aliases: addresses that a redirect or a canonical link declares to be the same
page form connected components, and a block on one address blocks them all.  An
explicit allow in the component takes precedence over that.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


_QUOTED = r"""\s*=\s*["']?([^"'\s>]+)"""
#: Tags that declare another address for the page, each with the address as its only group.
_CANONICAL = (
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref""" + _QUOTED,
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?\s*\d+\s*;\s*url\s*=\s*["']?([^"'\s>]+)""",
)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/ ? #``, with A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The fitting rule with the longest text as ``struct(rule, verdict)``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    return F.regexp_replace(url, "(?s)#.*", "")


def _resolved(link: Column, url: Column) -> Column:
    """A link as found on a page, as a full address."""
    scheme, site = F.regexp_extract(url, r"^([^:/?#]+:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), link))
    )


def declared_aliases(pages: DataFrame) -> DataFrame:
    """``url, alias`` for each canonical link and refresh redirect in the pages' markup."""
    links = F.array(*[F.regexp_extract("html", tag, 1) for tag in _CANONICAL])
    found = pages.where("url like '%://%'").select("url", F.explode(F.array_remove(links, "")).alias("link"))
    link = F.regexp_replace("link", "&amp;", "&")
    return found.select(_address(F.col("url")).alias("url"), _address(_resolved(link, F.col("url"))).alias("alias"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``rule`` is the page's own rule or null.  A null address, or one without
    ``://``, has an empty host and path, fits no rule and gets the default.
    """
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("own", longest_rule(F.col("host"), F.col("path"), rules))
    nodes = connected_components(declared_aliases(pages))
    named = nodes.withColumn("own", longest_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    said = named.groupBy("component").agg(F.bool_or(F.col("own") == "allow").alias("allowed"), F.bool_or(F.col("own") == "block").alias("blocked"))
    shared = F.when(F.col("allowed"), "allow").when(F.col("blocked"), "block")
    inherited = nodes.join(said.select("component", shared.alias("shared")).where("shared is not null"), "component").select("node", "shared")
    out = judged.join(inherited, _address(F.col("url")) == F.col("node"), "left")
    verdict = F.coalesce(F.col("own.verdict"), "shared", F.lit(default))
    return out.select("page_id", "url", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
