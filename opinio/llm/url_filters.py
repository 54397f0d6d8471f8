"""URL filters that also reach a blocked page's other addresses.

A rule names a host with all its subdomains and the start of a path; the
longest rule that fits an address decides. Redirects and canonical links make
addresses equivalent, and the classes are the connected components over all
these links. An address without a rule of its own is blocked if any address of
its class is; a rule that allows an address always holds for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.components import connected_components
from opinio.llm.scratch import Scratch

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """One spelling for all URLs that lead to the same place: without scheme and fragment, the host lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host(url), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``from_url, to_url`` for every canonical link and every redirect that a page itself declares.

    Targets may be whole URLs or start with ``//`` or ``/``; others are left
    out, as are pages without a URL or text.
    """
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^<>]*>"), F.lit(0))
    value = lambda tag, name: F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*["']?([^"'>]*)""", 1)
    word = lambda tag, name: F.lower(F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*["']?\s*([\w-]*)""", 1))
    target = F.transform(tags, lambda tag: F.when(word(tag, "rel") == "canonical", value(tag, "href")).when(
        word(tag, "http-equiv") == "refresh", F.regexp_extract(value(tag, "content"), r"(?i)url\s*=\s*(.*)", 1)))
    found = pages.where(F.col(url).contains("://")).select(
        F.col(url).alias("from_url"), F.explode(F.array_distinct(F.array_compact(target))).alias("target"))
    goal = F.replace(F.trim("target"), F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract("from_url", r"(?s)^.*?://[^/?#]*", 0)
    return found.select("from_url", F.when(goal.startswith("//"), F.concat(F.lit("http:"), goal)).when(
        goal.startswith("/"), F.concat(site, goal)).when(goal.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), goal).alias("to_url")).where("to_url is not null")


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each of the distinct ``urls`` (columns ``url, host, path``), if any: ``url, rule, verdict``."""
    split = rules.where("rule is not null and verdict is not null").select(
        "rule", "verdict", F.lower(F.regexp_extract("rule", r"(?s)^([^/]*)", 1)).alias("end"), F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1).alias("start"))
    by_host = split.groupBy("end").agg(F.collect_set(F.struct(F.length("rule").alias("size"), "start", "verdict", "rule")).alias("rules"))
    # Only as many last parts of a host are looked up as any rule has.
    parts = split.agg(F.max(F.size(F.split("end", r"\.")))).first()[0] or 0
    ends = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, parts + 1))))
    return (urls.select("url", "path", F.explode(ends).alias("end")).join(by_host, "end")
            .select("url", F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r.start))).alias("best"))
            .where("best is not null").groupBy("url").agg(F.max("best").alias("best")).select("url", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every page: ``page_id, host, path, rule, verdict``.

    ``rules`` has the columns ``rule`` (a host and the start of a path, like
    ``example.org/news/``) and ``verdict`` (``allow`` or ``block``). A rule fits
    its host and all subdomains; of equally long ones, the last in order holds.
    ``links`` has the columns ``from_url`` and ``to_url``. ``rule`` is the rule
    that fits the page's own URL, or null. Without one, ``verdict`` is ``block``
    if a linked address, over any number of links, is blocked by its rule, else
    ``allow``. A URL that is null or has no ``://`` has an empty host and path
    and no links. Rows that repeat a key or a URL each get a row.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"))
    edges = scratch.keep(links.where("from_url is not null and to_url is not null"), "links")
    ends = edges.select(F.col("from_url").alias("url")).union(edges.select("to_url"))
    distinct = rows.select("url").where("url is not null").union(ends).distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = scratch.keep(_ruled(distinct, rules), "ruled")
    pairs = edges.select(_address(F.col("from_url")).alias("left"), _address(F.col("to_url")).alias("right")).where("left <> right")
    classes = connected_components(pairs, scratch, "aliases")
    blocked = ruled.where("verdict = 'block'").select(_address(F.col("url")).alias("node")).distinct()
    reached = classes.join(blocked, "node").select("component").distinct()
    spread = classes.join(reached, "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    return rows.join(ruled, "url", "left").withColumn("address", _address(F.col("url"))).join(spread, "address", "left").select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
