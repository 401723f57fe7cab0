"""Filter pages by URL rules, and carry block decisions over to aliases.

Pages are aliases when redirects or canonical links connect them, over any number of
steps. A page that no rule covers follows its aliases: it is blocked if a rule blocks one
of them, unless a rule explicitly allows one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.sources.staging import parquet_stage, stage_dir

# Host and path prefix -> verdict. A rule covers its host and all subdomains.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Query parameters that only say where a visitor came from.
TRACKING = "(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"
ATTRIBUTE = r"""\s*=\s*["']?([^"'>\s]+)"""


def url_host(url: Column) -> Column:
    """The host, with A-Z in lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path: after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers host and path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def page_key(url: Column) -> Column:
    """What identifies a page: host, path and query without scheme, fragment, tracking and a trailing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}(?=&|$)", ""), "^&+", "")
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                    .otherwise(F.lit("")))


def absolute_url(url: Column, link: Column) -> Column:
    """A link of the page at ``url`` with scheme and host; null if the link is."""
    return F.when(link.contains("://"), link) \
        .when(link.startswith("//"), F.concat(F.lit("http:"), link)) \
        .when(link.startswith("/"), F.concat(F.lit("http://"), url_host(url), link)) \
        .when(link.isNotNull(), F.concat(F.lit("http://"), url_host(url), F.regexp_replace(url_path(url), "[^/]*$", ""), link))


def declared_targets(url: Column, html: Column) -> Column:
    """The absolute URLs that a page names as canonical and redirects to; null for each that is missing."""
    tag = F.regexp_extract(html, r"(?i)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)", 1)
    href = F.regexp_extract(tag, r"(?i)\bhref" + ATTRIBUTE, 1)
    refresh = F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*\burl" + ATTRIBUTE, 1)
    return F.array(*[absolute_url(url, F.when(link != "", link)) for link in (href, refresh)])


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """One row per row of ``pages(page_id, url, html)``: page_id, host, path, rule, verdict.

    ``redirects(source_url, target_url)`` may add redirects known from crawling. The longest
    rule that covers a page decides. Other pages follow their aliases, an explicit allow
    before a block, and are allowed if that says nothing. A null or relative URL has an
    empty host and path and no aliases.
    """
    spark = pages.sparkSession
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), page_key(url).alias("key"),
                          F.transform(declared_targets(url, F.col("html")), page_key).alias("targets"))
    judged = parquet_stage(judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)),
                           stage_dir(spark, "judged-pages"))
    links = judged.where(F.col("host") != "").select(F.col("key").alias("a"), F.explode("targets").alias("b")).where(F.col("b") != "")
    if redirects is not None:
        links = links.unionByName(redirects.select(page_key(F.col("source_url")).alias("a"), page_key(F.col("target_url")).alias("b"))
                                  .where((F.col("a") != "") & (F.col("b") != "")))
    aliases = connected_components(links).withColumnRenamed("node", "key")
    verdicts = F.element_at(F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]), F.col("rule")) \
        if rules else F.lit(None).cast("string")
    placed = judged.withColumn("own", verdicts).join(aliases, "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    blocked = placed.where((F.col("host") != "") & F.col("own").isNotNull()).groupBy("component") \
        .agg(F.bool_and(F.col("own") == "block").alias("blocked")).where("blocked")
    return placed.join(blocked, "component", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("own", F.when(F.col("blocked"), F.lit("block")), F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the ``pages`` table by ``RULES``."""
    return filter_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
