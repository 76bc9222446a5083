"""Block and allow decisions for URLs, carried over to their aliases.

A rule names a host and the start of a path, and covers the host's subdomains.
Redirects and canonical links make URLs aliases of each other: they span a graph
whose connected components share a decision. A URL's own rule comes first; a URL
without one is allowed if any alias is allowed by a rule, blocked if one is
blocked, and allowed otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.corpus import pinned

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that say where a visitor came from, not what is shown.
TRACKING = r"(?<=[?&])(?:utm_[^&#]*|ref=[^&#]*|gclid=[^&#]*|fbclid=[^&#]*)(?:&|(?=#)|$)"


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), CAPITALS, SMALL), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_address(url: Column) -> Column:
    """Where sites commonly redirect to: https, without ``www.``, fragment, tracking parameters and a slash at the end."""
    bare = F.regexp_replace(F.regexp_replace(url, TRACKING, ""), r"#.*$", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?&]$", ""), r"/$", "")
    return F.regexp_replace(bare, r"^(?i:https?)://(?:www\.)?", "https://")


def whole_address(link: Column, url: Column) -> Column:
    """``link`` as it stands in the page at ``url``, made absolute; null if it is empty or names no page."""
    root, page = F.regexp_extract(url, r"^[^:]*://[^/?#]*", 0), F.regexp_extract(url, r"^[^?#]*", 0)
    folder = F.when(page == root, F.concat(root, F.lit("/"))).otherwise(F.regexp_extract(page, r"^.*/", 0))
    # Steps such as ``../`` stand in front of a relative link; those beyond the root lead nowhere.
    up = F.size(F.regexp_extract_all(F.regexp_extract(link, r"^(?:\.\.?/)+", 0), F.lit(r"\.\./"), F.lit(0)))
    parts = F.split(F.substring(folder, F.length(root) + 2, F.length(folder)), "/")
    above = F.array_join(F.concat(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1 - up, F.lit(0))), F.array(F.lit(""))), "/")
    return (F.when((link == "") | link.startswith("#"), None)
            .when(link.startswith("//"), F.concat(F.regexp_extract(url, "^[^:]*:", 0), link))
            .when(link.startswith("/"), F.concat(root, link)).when(link.startswith("?"), F.concat(page, link))
            .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(F.contains(link, F.lit("://")), link))
            .otherwise(F.concat(root, F.lit("/"), above, F.regexp_replace(link, r"^(?:\.\.?/)+", ""))))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (source, target) between the URLs of raw pages (url, html).

    They are the page's canonical link, its refresh redirect, and the usual
    redirect of the page and of both targets.
    """
    html = F.coalesce("html", F.lit(""))
    found = [F.regexp_extract(html, pattern, 1) for pattern in (
        r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""",
        r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""")]
    named = (pages.where(F.contains("url", F.lit("://")))
             .select("url", F.explode(F.array(*found, F.col("url"))).alias("link")).where("link <> ''")
             .select("url", whole_address(F.replace("link", F.lit("&amp;"), F.lit("&")), F.col("url")).alias("link"), F.col("link").alias("raw"))
             .select("url", F.when(F.col("raw") == F.col("url"), F.col("url")).otherwise(F.col("link")).alias("link")))
    return (named.where("link is not null").select(F.explode(F.array(
        F.struct(F.col("url").alias("source"), F.col("link").alias("target")),
        F.struct(F.col("link").alias("source"), usual_address(F.col("link")).alias("target")))).alias("edge"))
        .select("edge.*").where("source <> target").distinct())


def own_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for distinct ``url`` values that a rule (host, path, verdict) fits; the longest wins, then allow."""
    labels = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("n")).first()["n"] or 0
    if not labels:
        return urls.select("url", F.lit("").alias("rule"), F.lit("").alias("verdict")).where("false")
    ends = F.array_distinct(F.array(*[F.substring_index("own_host", ".", -k) for k in range(1, labels + 1)]))
    named = rules.select(F.col("host").alias("end"), F.col("path").alias("start"), "verdict")
    best = F.max(F.struct((F.length("end") + F.length("start")).alias("size"), (F.col("verdict") == "allow").alias("allow"),
                          F.concat("end", "start").alias("rule"), "verdict")).alias("best")
    return (urls.select("url", host(F.col("url")).alias("own_host"), path(F.col("url")).alias("own_path"))
            .select("url", "own_path", F.explode(ends).alias("end"))
            .join(named, "end").where("startswith(own_path, start)")
            .groupBy("url").agg(best).select("url", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (``allow`` or ``block``).

    ``pages`` has page_id and url, ``links`` source and target. ``rule`` is the
    URL's own rule or null. A null URL, or one without ``://``, has an empty host
    and path, fits no rule and is allowed. Repeated pages stay repeated.
    """
    groups = pinned(connected_components(links, "source", "target"))
    urls = (pages.select("url").where("url is not null")
            .unionByName(groups.select(F.col("node").alias("url"))).distinct())
    own = pinned(own_rules(urls, rules))
    shared = (groups.join(own, groups["node"] == own["url"]).groupBy("component")
              .agg(F.min("verdict").alias("inherited")))  # allow comes before block
    aliases = groups.join(shared, "component").select(F.col("node").alias("url"), "inherited")
    return (pages.select("page_id", "url").join(own, "url", "left").join(aliases, "url", "left")
            .select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")))
