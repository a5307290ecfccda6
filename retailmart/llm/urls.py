"""Allow and block rules for URLs, with block decisions carried over to aliases.

A page that redirects to a blocked page, or names it as its canonical address,
is the same page under another name. Redirects and canonical links are edges
between addresses; each connected component is judged as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.components import connected_components
from retailmart.session import written

# (verdict, host, path): fits the host and its subdomains where the path starts so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_ADDRESS = r"^(?s)(.*?)://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 3), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL if none does. Of equally long ones an allow wins."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0] != "allow"))
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in reversed(ordered):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        choice = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def node_of(url: Column) -> Column:
    """One name for an address whatever its scheme, letter case of the host, or fragment."""
    return F.concat(host_of(url), F.regexp_replace(F.regexp_replace(url, r"^(?s).*?://[^/?#]*", ""), r"(?s)#.*$", ""))


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target): addresses that a page redirects to or names as canonical."""
    found = pages.where(F.col(url).contains("://") & F.col(html).rlike(r"(?i)canonical|http-equiv"))
    shown = F.regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", "")
    tags = F.explode(F.regexp_extract_all(shown, F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0)))
    tags = found.select(F.col(url).alias("source"), tags.alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"),
                       F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"),
                     F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    # An ampersand is the only character of an address that pages must write as a reference.
    target = F.regexp_replace(F.coalesce(canonical, refresh), "(?i)&(?:amp|#38|#x26);", "&")
    links = tags.select("source", target.alias("target")).where("target != ''")
    scheme, site = F.regexp_extract("source", r"^(?s)(.*?):", 1), F.regexp_extract("source", r"^(?s)(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(F.regexp_replace("source", r"(?s)[?#].*$", ""), r"^(?s)(.*?://[^/]*(?:/.*/|/)?)", 1)
    folder = F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))
    target = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, F.lit(":"), "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .otherwise(F.concat(folder, "target"))
    )
    return links.select("source", target.alias("target"))


def judged_urls(pages: DataFrame, links: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """pages with the columns host, path, rule and verdict.

    A page's own rule decides first. Without one, the page is blocked if its
    component over `links` (source, target) holds a blocked address; otherwise
    it is allowed. An allow rule protects the addresses it fits, not their aliases. A NULL url, or one without "://",
    has an empty host and path, fits no rule and is allowed. Repeated rows get
    the same verdict; columns of pages named like a new one are replaced.
    """
    edges = links.select(node_of(F.col("source")).alias("a"), node_of(F.col("target")).alias("b"),
                         F.col("source"), F.col("target"))
    edges = written(edges, "url-links")
    members = edges.select(F.col("a").alias("node"), F.col("source").alias("url")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("target").alias("url")))
    own = rule_for(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"]
    members = members.groupBy("node").agg(F.min(own).alias("verdict"))
    components = connected_components(edges, "a", "b")
    # "block" sorts after "allow", so the greatest verdict tells whether any address is blocked.
    groups = components.join(members, "node").groupBy("component").agg(F.max("verdict").alias("group_verdict"))
    aliases = components.join(groups.where("group_verdict = 'block'"), "component").select(F.col("node").alias("__node"))
    aliases = written(aliases.distinct(), "blocked-aliases").withColumn("__alias", F.lit(True))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("__rule", rule_for(F.col("host"), F.col("path"), rules))
    rows = rows.join(aliases, node_of(F.col(url)) == F.col("__node"), "left")
    verdict = F.coalesce("__rule.verdict", F.when(F.col("__alias"), "block"), F.lit("allow"))
    return rows.select(*kept, "host", "path", F.col("__rule.rule").alias("rule"), verdict.alias("verdict"))
