"""Allow or block web pages by URL rules that reach their aliases, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrecon.llm.components import connected_components
from tillrecon.llm.scratch import keep

#: Host, start of the path, verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def usual_form(host: Column, path: Column) -> tuple[Column, Column]:
    """Where sites send a URL's common variants: no ``www.`` or ``m.``, no ending ``/``, ``.html`` or index page."""
    return F.regexp_replace(host, r"^(www|m)\.(?=.*\.)", ""), F.regexp_replace(path, r"(/index)?(\.html?)?/?$", "")


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, path, to_host, to_path``: a page's redirects, its canonical link, and its usual form."""
    url = F.col(url_col)
    host, path = host_and_path(url)
    targets = F.flatten(F.array(*[F.regexp_extract_all(F.coalesce(html_col, F.lit("")), F.lit(p), F.lit(1)) for p in (_CANONICAL, _REFRESH)]))
    read = pages.select(host.alias("host"), path.alias("path"), F.explode_outer(F.transform(targets, lambda t: F.replace(t, F.lit("&amp;"), F.lit("&")))).alias("target")).where("host <> ''")
    target = F.col("target")
    whole = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(F.lit("http://"), "host", target))
        .otherwise(F.concat(F.lit("http://"), "host", F.regexp_extract("path", r"^(.*/)?", 1), target))
    )
    to_host, to_path = host_and_path(whole)
    stated = read.where("target is not null").select("host", "path", to_host.alias("to_host"), to_path.alias("to_path"))
    ends = read.select("host", "path").unionByName(stated.select(F.col("to_host").alias("host"), F.col("to_path").alias("path")))
    usual_host, usual_path = usual_form(F.col("host"), F.col("path"))
    return stated.unionByName(ends.select("host", "path", usual_host.alias("to_host"), usual_path.alias("to_path"))).distinct()


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of the longest rule that fits each of ``urls`` (``host, path``); those without one are left out.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), F.col("verdict").alias("rule_verdict"))
    fitting = urls.select("host", "path", F.explode(parents).alias("parent")).join(named, "parent").where(F.col("path").startswith(F.col("start")))
    rule = F.concat("parent", "start")
    best = F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = RULES,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A page that a rule fits gets the verdict of the longest one. Others get that of
    their aliases: URLs joined by redirects, canonical links or common variants, through
    any number of steps and also where the alias itself was not fetched. An explicit
    allow among the aliases goes before a block; without any rule a page is allowed.
    URLs that are null or have no host have no aliases. Rows that repeat are judged alike.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    links = keep(alias_links(pages, url_col, html_col), "aliases")
    name = lambda host, path: F.concat(host, F.lit(" "), path)
    groups = connected_components(links.select(name("host", "path").alias("a"), name("to_host", "to_path").alias("b")))
    host, path = host_and_path(F.col(url_col))
    read = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = read.select("host", "path").unionByName(links.select(F.col("to_host").alias("host"), F.col("to_path").alias("path"))).distinct()
    ruled = keep(match_rules(urls, rules), "ruled")
    member = keep(urls.withColumn("node", name("host", "path")).join(groups, "node").drop("node"), "members")
    said = member.join(ruled, ["host", "path"]).groupBy("component").agg(F.min("verdict").alias("spread"))  # allow sorts before block
    spread = member.join(keep(said, "spread"), "component").select("host", "path", "spread")
    judged = keep(ruled.join(spread, ["host", "path"], "full"), "judged")
    verdict = F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict")
    return read.join(judged, ["host", "path"], "left").select("page_id", "host", "path", "rule", verdict)
