"""Block or allow URLs by host and path rules, and carry decisions over to their aliases.

Pages that redirect to each other, or name each other as canonical, are one
page under several addresses. A rule decides the addresses it matches; every
other address takes the decision of its aliases, where an explicit allow wins
over any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import corpus_table

# Rules of the ready-to-run query: action, host with its subdomains, path prefix.
DEFAULT_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""


def _rest(url: Column) -> Column:
    """What follows the first ``://``, or empty text."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """The part after ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One name for all spellings of an address: host, path and query without scheme, fragment or the path's closing slash."""
    query = F.regexp_extract(_rest(url), r"^[^?#]*(\?[^#]+)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), query))


def resolve(link: Column, page: Column) -> Column:
    """The full url that a link on a page leads to, also where it leaves out the scheme, host or folder."""
    path, rest = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"^[^?#]*(.*)", 1)
    folder = F.concat(F.regexp_replace(url_path(page), r"/?[^/]*$", ""), F.lit("/"))
    whole = F.when(path == "", url_path(page)).when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(folder, path))
    # '..' takes back the step before it, but never the empty one before the first slash.
    steps = F.aggregate(
        F.split(whole, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.rlike("^(#|$)"), page)
        .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(page, "^[^:/?#]*:", 0), link))
        .otherwise(F.concat(F.regexp_extract(page, "^[^:/?#]*://[^/?#]*", 0), F.array_join(steps, "/"), rest))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Alias edges ``source, target`` between addresses, from the canonical links and refresh redirects in the pages."""
    own = address(F.col(url))
    named = F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1))
    named = F.transform(named, lambda link: F.regexp_replace(link, "(?i)&(amp|#38|#x26);", "&"))
    base = resolve(F.regexp_extract(html, _BASE, 1), F.col(url))
    linked = pages.select(own.alias("source"), base.alias("base"), F.explode(named).alias("link")).filter("link <> ''")
    linked = linked.select("source", address(resolve(F.col("link"), F.col("base"))).alias("target"))
    return linked.filter("source <> target").distinct()


def match_rules(urls: DataFrame, rules: DataFrame, key: str = "address_key") -> DataFrame:
    """The longest rule that fits each ``key, host, path`` row, as ``key, rule, action``.

    A rule fits its host and every subdomain, where the path starts with the
    rule's. Each host meets the rules by an equal join on its own suffixes, so
    a long rule list is shuffled rather than broadcast.
    """
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), "action").distinct()
    fits = (
        urls.select(key, "path", F.explode(suffixes).alias("suffix"))
        .join(rules, "suffix")
        .filter(F.expr("startswith(path, prefix)"))
        .withColumn("rule", F.concat("suffix", "prefix"))
    )
    # 'allow' sorts before 'block': of two equal rules with opposite actions, allow holds.
    best = F.max_by(F.struct("rule", "action"), F.struct(F.length("rule"), "rule", F.when(F.col("action") == "allow", 1).otherwise(0)))
    return fits.groupBy(key).agg(best.alias("best")).select(key, "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One verdict per page row: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``; ``links``
    has ``source, target`` addresses as :func:`page_links` returns them. A page
    without a rule takes its aliases' decision, else it is allowed. Null urls
    and urls without ``://`` have an empty host and path, no aliases, and are
    allowed. Repeated pages give repeated rows; other columns are not read.
    """
    at = pages.select(
        F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), address(F.col(url)).alias("address")
    )
    at = at.withColumn("place", F.struct("host", "path", F.coalesce("address", F.lit("")).alias("address")))
    places = at.select("host", "path", "address", "place").distinct()
    groups = connected_components(links, "source", "target")
    # Rules also decide addresses that pages only link to; these have lost their closing slash.
    full = F.concat(F.lit("://"), "address")
    unseen = groups.select(F.col("node").alias("address")).join(places, "address", "left_anti").select(url_host(full).alias("host"), F.concat(url_path(full), F.lit("/")).alias("path"), "address")
    places = places.unionByName(unseen.withColumn("place", F.struct("host", "path", "address")))
    ruled = match_rules(places, rules, "place")
    judged = places.join(ruled, "place", "left")
    group = F.coalesce("component", "address")
    judged = judged.join(groups, judged.address == groups.node, "left").withColumn("alias_group", group)
    decided = judged.filter("action is not null and alias_group is not null").groupBy("alias_group").agg(F.min("action").alias("shared"))
    verdicts = judged.join(decided, "alias_group", "left").select(
        "place", "rule", F.coalesce("action", "shared", F.lit("allow")).alias("verdict")
    )
    return at.join(verdicts, "place", "left").select("page_id", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of the folder by the default rules and the links between the pages."""
    pages = corpus_table(spark, folder, "pages")
    rules = spark.createDataFrame(DEFAULT_RULES, "action string, host string, path string")
    return judge_urls(pages, rules, page_links(pages))
