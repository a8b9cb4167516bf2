"""Judging urls by rules that also hold for their aliases.

A page is known by many urls: redirects, canonical links, mobile hosts, tracking
parameters.  Urls linked this way are equivalent, so a decision on one of them
holds for all, unless a rule speaks of the page's own url.  An alias that is
allowed outweighs those that are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import connected_components


class Rule(NamedTuple):
    """A verdict on a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

# Names of query parameters that only tell where a visitor came from.
TRACKING = (r"(?i)^(utm_\w*|gclid|gclsrc|dclid|gbraid|wbraid|fbclid|msclkid|yclid|twclid|ttclid|igshid|mc_cid|mc_eid"
            r"|_ga|_gl|_hsenc|_hsmi|mkt_tok|ref_src|ref_url)(=|$)")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """(``rule``, ``verdict``) of the longest rule that fits; null if none does."""
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        result = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(result)
    return result


def usual_form(url: Column) -> Column:
    """The url a site would redirect to: https, no ``www.`` or ``m.``, no tracking parameters, fragment,
    closing slash or ``.html``.  The rest of the query stays, as it may name the page."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.array_join(F.filter(F.split(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), "&"),
                                  lambda part: (part != "") & ~part.rlike(TRACKING)), "&")
    return F.when(host != "", F.concat(
        F.lit("https://"), host, F.regexp_replace(path_of(url), r"(\.html?|/)$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` followed."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    return F.array_join(F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done).when(
            step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(
            F.concat(done, F.array(step)))), "/")


def resolved(page: Column, target: Column) -> Column:
    """The url that a link on ``page`` leads to; null if that is no other page."""
    path, own = path_of(page), F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    to, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*$", ""))
    whole = F.when(to == "", path).otherwise(_without_dots(F.when(to.startswith("/"), to).otherwise(F.concat(folder, to))))
    return (F.when((target == "") | target.startswith("#"), None)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (own == ""), None)
            .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), target))
            .otherwise(F.concat(own, whole, rest)))


def page_aliases(pages: DataFrame) -> DataFrame:
    """(``url``, ``alias``) pairs: usual forms, canonical links and immediate redirects of pages.

    Relative targets are resolved against the page's url.
    """
    html = F.coalesce("html", F.lit(""))
    def linked(pattern: str) -> Column:
        return F.replace(F.regexp_extract(html, pattern, 1), F.lit("&amp;"), F.lit("&"))
    found = pages.where("url is not null").select("url", linked(CANONICAL).alias("one"), linked(REFRESH).alias("two"))
    targets = F.array("url", *[resolved(F.col("url"), F.col(c)) for c in ("one", "two")])
    return (found.select("url", F.explode(targets).alias("target"))
            .where("target is not null")
            .select("url", F.explode(F.array("target", usual_form(F.col("target")))).alias("alias"))
            .where("alias is not null"))


def judge(pages: DataFrame, aliases: DataFrame, rules: tuple[Rule, ...] = RULES,
          otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``aliases`` has two columns of urls that lead to the same page.  A page
    whose own url no rule fits takes the verdict of its aliases, ``allow`` before
    ``block``; if there is none either, ``otherwise``.  Null urls and those without
    ``://`` have neither host nor path.  Columns of the new names in ``pages`` are replaced.
    """
    one, two = aliases.columns
    groups = connected_components(aliases)
    urls = aliases.select(F.col(one).alias("node")).unionAll(aliases.select(F.col(two).alias("node"))).distinct()
    placed = urls.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("group"))
    ruled = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    # allow sorts before block
    verdicts = placed.groupBy("group").agg(F.min(ruled).alias("shared")).where("shared is not null")
    shared = placed.join(verdicts, "group").select(F.col("node").alias("_url"), F.col("shared").alias("_shared"))

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.withColumns({"_rule": matching_rule(host, path, rules), "host": host, "path": path})
    return (judged.join(shared, F.col("url") == F.col("_url"), "left")
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", "_shared", F.lit(otherwise)))
            .drop("_rule", "_url", "_shared"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on every page's url."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge(pages.select("page_id", "url"), page_aliases(pages)).select("page_id", "host", "path", "rule", "verdict")
