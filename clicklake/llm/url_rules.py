"""Allow and block verdicts for web pages, shared by all addresses that lead to the same page.

A page's own rule decides first. Pages without one take the decision of their aliases: addresses that
redirect to each other or name each other as canonical, found as connected components over those
links. One explicitly allowed alias allows the whole group; else one blocked alias blocks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.components import connected_components
from clicklake.llm.scratch import Scratch

#: (verdict, host, path) of the standing policy.
POLICY = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def policy_table(spark, policy=POLICY) -> DataFrame:
    """The policy as a table (verdict, rule_host, rule_path)."""
    return spark.createDataFrame(list(policy), "verdict string, rule_host string, rule_path string")


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the longest rule for each distinct address that has one.

    A rule fits its host and all subdomains where the path starts with the rule's path. Of rules of
    one length an allowing one wins. The join is on the host's endings, so the rules may be many.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (
        addresses.select("host", "path").distinct().withColumn("rule_host", F.explode(endings))
        .join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
    )
    order = F.struct(F.length("rule"), F.col("verdict") == "allow", F.col("rule"))
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def _linked(to: Column, host: Column, path: Column) -> Column:
    """The full address that a link on a page leads to."""
    site = F.concat(F.lit("http://"), host)
    folder = F.regexp_extract(path, r"(?s)^(.*/)", 1)
    relative = F.concat(F.when(folder == "", "/").otherwise(folder), to)
    names = F.split(F.regexp_extract(relative, r"^/([^?#]*)", 1), "/")
    # ``..`` takes the folder before it away.
    steps = F.aggregate(
        F.filter(names, lambda n: n != "."), F.array().cast("array<string>"),
        lambda a, n: F.when(n == "..", F.slice(a, F.lit(1), F.greatest(F.size(a) - 1, F.lit(0)))).otherwise(F.concat(a, F.array(n))),
    )
    return (
        F.when(to.startswith("//"), F.concat(F.lit("http:"), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to)
        .when(to.rlike("^[?#]"), F.concat(site, path))
        .otherwise(F.concat(site, F.lit("/"), F.array_join(steps, "/")))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """(src, dst) between addresses of one page: a url and its address without scheme, query and
    fragment, and that address and those of its canonical and refresh links."""
    address = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    known = pages.where(address != "").select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address.alias("address"), "html")
    variants = known.select(F.col("url").alias("src"), F.col("address").alias("dst"))
    targets = known.select(
        "host", "path", "address",
        F.explode(F.concat(*[F.regexp_extract_all("html", F.lit(link), F.lit(1)) for link in (_CANONICAL, _REFRESH)])).alias("to"),
    ).where("to <> ''")
    full = _linked(F.col("to"), F.col("host"), F.col("path"))
    named = targets.select(F.col("address").alias("src"), F.concat(host_of(full), path_of(full)).alias("dst")).where("dst <> ''")
    return variants.unionAll(named)


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    ``rule`` is the page's own rule, null without one. A page without a rule is allowed unless an
    alias is blocked and none is allowed. A null url, or one without ``://``, has an empty host and
    path, no rule and no aliases, so it is allowed. Repeated rows are judged alike and all returned.
    """
    scratch = Scratch(pages.sparkSession, "url_rules")
    pages = pages.select("page_id", "url", "html")
    addressed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = scratch.keep(matched_rules(addressed, rules), "own_rules")
    groups = connected_components(alias_links(pages), scratch)
    address = F.concat("host", "path")
    decided = own.select(address.alias("node"), F.col("verdict").alias("v")).join(groups, "node")
    groups_decided = decided.groupBy("component").agg(F.min("v").alias("shared"))  # "allow" sorts before "block"
    by_address = groups.join(groups_decided, "component").select("node", "shared")
    judged = addressed.join(own, ["host", "path"], "left").join(by_address, address == F.col("node"), "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))
