"""Block or allow web addresses by rules that also reach their aliases.

A rule names a host and the start of a path, and fits the host's subdomains
too. Redirects and canonical links make addresses aliases of each other: all
addresses that such edges connect are one resource. A page without a rule of its
own is blocked if an alias is, unless another alias is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payback.llm import tables

#: Host, path start and verdict of each rule.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(url: Column) -> Column:
    """The address without what leaves the resource unchanged.

    Drops the scheme, a leading ``www.`` or ``m.``, the fragment, ``utm_`` and
    ``ref`` parameters, and a closing slash or ``.html``. Sites redirect such
    forms to one of them.
    """
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), F.lit(""))
    query = F.regexp_replace(F.regexp_replace(query, r"([?&])(?:utm_[^&]*|ref=[^&]*)(?=&|$)", "$1"), r"[?&]+$", "")
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    return F.concat(F.lit("//"), host, F.regexp_replace(url_path(url), r"(?:/|\.html)$", ""), query)


def resolve_link(link: Column, base: Column) -> Column:
    """The full address of a link on a page with the address ``base``; null if it leads to no address, like ``mailto:``."""
    origin = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    own_path = url_path(base)
    path = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    full = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_replace(own_path, r"[^/]*$", ""), path))
    full = F.when(full.startswith("/"), full).otherwise(F.concat(F.lit("/"), full))
    # Steps of one or two dots are walked; the first part is the empty one before the leading slash.
    steps = F.split(F.regexp_replace(full, r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("#"), F.regexp_replace(base, r"(?s)#.*$", ""))
        .when(link.startswith("?"), F.concat(origin, own_path, link))
        .otherwise(F.concat(origin, F.array_join(walked, "/"), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Alias edges (``source``, ``target``) of pages: canonical links, refresh redirects and address forms.

    Links count from the page's address, or from its ``<base>`` if it has one. Their targets have address forms too.
    """
    tag = r"(?is)<{0}\b(?=[^>]*\b{1}\s*=\s*[\"']?{2}\b)[^>]*\b{3}\s*=\s*[\"']?{4}([^\"'\s>]+)"
    canonical = F.regexp_extract("html", tag.format("link", "rel", "canonical", "href", ""), 1)
    refresh = F.regexp_extract("html", tag.format("meta", "http-equiv", "refresh", "content", r"[^\"'>]*?url="), 1)
    base = F.regexp_extract("html", r"(?is)<base\s(?:[^>]*\s)?href\s*=\s*[\"']?([^\"'\s>]+)", 1)
    known = pages.where(F.col("url").contains("://"))
    links = known.select("url", base.alias("base"), F.explode(F.array(canonical, refresh)).alias("link")).where("link != ''")
    start = F.when(F.col("base") != "", resolve_link(F.col("base"), F.col("url")))
    links = links.select("url", "link", F.coalesce(start, "url").alias("base"))
    links = links.select(F.col("url").alias("source"), resolve_link(F.col("link"), F.col("base")).alias("target"))
    forms = known.select(F.col("url").alias("source"), canonical_address(F.col("url")).alias("target"))
    return forms.unionByName(_with_forms(links)).where("target != source")


def _with_forms(links: DataFrame) -> DataFrame:
    """``links`` and the edge from each target to its address form."""
    form = F.when(F.col("target").contains("://"), canonical_address(F.col("target")))
    edges = F.array(F.struct("source", "target"), F.struct(F.col("target").alias("source"), form.alias("target")))
    return links.select(F.inline(edges))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each row's ``host`` and ``path``, by ``url``; rows without a rule are left out."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    near = urls.select("url", "path", F.explode(suffixes).alias("rule_host")).join(rules, "rule_host")
    near = near.where(F.col("path").startswith(F.col("rule_path")))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), "rule", "verdict")
    return near.groupBy("url").agg(F.max(rank).alias("_r")).select("url", "_r.rule", F.col("_r.verdict").alias("rule_verdict"))


def filter_urls(pages: DataFrame, rules=RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page's address.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` may add edges of
    ``source`` and ``target`` addresses from a crawl log. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (of the longest fitting rule, else null), ``verdict`` (``allow`` or ``block``) and ``via_alias``.
    An address that is null or has no ``://`` has an empty host and path, no rule and no aliases,
    and is allowed. Repeated rows get the same verdict. Other columns play no part.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(
        [(h, p, h + p, v) for h, p, v in rules], "rule_host string, rule_path string, rule string, verdict string"
    )
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.unionByName(_with_forms(redirects.select("source", "target")).where("source != target"))
    resources = tables.connected_components(edges, "source", "target").select(F.col("node").alias("url"), "component")

    urls = pages.select("url").where(F.col("url").isNotNull()).distinct()
    urls = urls.unionByName(resources.select("url")).distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = tables.store(fitting_rules(urls, table), "url-rules")
    by_resource = ruled.join(resources, "url").groupBy("component")
    decided = by_resource.agg(
        (F.bool_or(F.col("rule_verdict") == "block") & ~F.bool_or(F.col("rule_verdict") == "allow")).alias("blocked")
    )
    aliases = resources.join(decided.where("blocked"), "component").select("url", "blocked")
    judged = pages.select("page_id", "url").join(ruled, "url", "left").join(aliases, "url", "left")
    by_alias = F.col("rule").isNull() & F.coalesce("blocked", F.lit(False))
    return judged.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("rule_verdict", F.when(by_alias, "block").otherwise("allow")).alias("verdict"),
        by_alias.alias("via_alias"),
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every address of ``pages``."""
    return filter_urls(tables.read(spark, folder, "pages"))
