"""Allow and block verdicts for URLs, carried over redirects and canonical links.

Rules name a host, with all its subdomains, and a path prefix; the longest that fits wins.
URLs that lead to each other are aliases: over the connected components of redirect and
canonical links, a rule's verdict on one of them holds for those that no rule fits.  Where
that decides nothing, the rules decide that fit another spelling of the same address.  An
explicit allow takes precedence over blocks, among aliases and among spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetflow.llm.components import connected_components
from tweetflow.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Verdict, host and path prefix.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without a host."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column | str) -> Column:
    """What all spellings of an address share; they differ in scheme, ``www.``, query, fragment or a final slash."""
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""))


def resolved(target: Column, base: Column) -> Column:
    """The full url that a link's ``target`` means on the page ``base``."""
    scheme, host = F.regexp_extract(base, "^([^/?#]*:)//", 1), F.regexp_extract(base, "^[^/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(target, "^[^?#]*", 0)
    folder = F.coalesce(F.regexp_extract(path_of(base), "^.*/", 0), F.lit(""))
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    # Steps such as '..' are taken one by one.
    steps = F.aggregate(
        F.split(whole, "/", -1),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    rest = F.substring(target, F.length(path) + 1, F.length(target))
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(base, "^[^#]*", 0), target))
        .when(path == "", F.concat(F.regexp_extract(base, "^[^?#]*", 0), target))
        .otherwise(F.concat(host, F.array_join(steps, "/"), rest))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` where a page's html names a canonical address or a refresh target."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*+>"), F.lit(0))
    tag = pages.select("url", F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""), F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?([^"'\s>]++)""", 1))
    refresh = F.when(F.col("tag").rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""), F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?([^"'\s>]++)""", 1))
    named = tag.select("url", F.coalesce(canonical, refresh).alias("target")).where("target != ''")
    return named.select("url", resolved(F.col("target"), F.col("url")).alias("target")).where("target LIKE '%://%'")


def rule_verdicts(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``rule_verdict`` to a table of distinct ``url``."""
    table = urls.sparkSession.createDataFrame([(v, h, p, h + p) for v, h, p in rules], "rule_verdict string, rule_host string, prefix string, rule string")
    parted = urls.withColumns({"host": host_of("url"), "path": path_of("url")})
    # The ends of the host that have as many parts as some rule's host.
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in sorted({h.count(".") + 1 for _, h, _ in rules})]))
    # The rules come from a list, so they fit every task.
    fits = parted.withColumn("suffix", F.explode(suffixes)).join(F.broadcast(table), (F.col("suffix") == F.col("rule_host")) & F.col("path").startswith(F.col("prefix")), "left")
    longest = F.struct(F.length("rule").alias("n"), "rule", "rule_verdict")
    best = fits.groupBy("url", "host", "path").agg(F.max(F.when(F.col("rule").isNotNull(), longest)).alias("best"))
    return best.select("url", "host", "path", "best.rule", "best.rule_verdict")


def url_verdicts(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    ``links`` holds ``(url, target)`` redirects and canonical links; their urls need not be
    pages.  Where no rule fits, the verdict is that of the url's aliases, else that of the rules
    for other spellings of it, else ``allow``.  A null url has an empty host and path and is
    allowed.  Repeated urls are judged once; urls and hosts are read whole, whatever their length.
    """
    links = stored(links.select("url", "target").where("url IS NOT NULL AND target IS NOT NULL"), "url-links")
    urls = pages.select("url").unionByName(links.select("url")).unionByName(links.select(F.col("target").alias("url")))
    judged = stored(rule_verdicts(urls.where("url IS NOT NULL").distinct(), rules or RULES), "urls")
    groups = connected_components(links, "url", "target").withColumnRenamed("node", "url")
    # 'allow' sorts before 'block', so the least verdict of a group is its decision.
    by_group = groups.join(judged, "url").groupBy("component").agg(F.min("rule_verdict").alias("group_verdict"))
    aliased = groups.join(by_group, "component").select("url", "group_verdict")
    addresses = judged.where("host != ''").select("url", address_of("url").alias("address"), "rule_verdict")
    by_address = addresses.groupBy("address").agg(F.min("rule_verdict").alias("address_verdict")).where("address_verdict IS NOT NULL")
    spelled = addresses.where("rule_verdict IS NULL").join(by_address, "address").select("url", "address_verdict")
    verdict = F.coalesce("rule_verdict", "group_verdict", "address_verdict", F.lit("allow"))
    verdicts = judged.join(aliased, "url", "left").join(spelled, "url", "left")
    verdicts = stored(verdicts.select(F.col("url").alias("_url"), "host", "path", "rule", verdict.alias("verdict")), "urls")
    found = pages.select("page_id", "url").join(verdicts, F.col("url") == F.col("_url"), "left")
    empty = F.lit("")
    return found.select("page_id", F.coalesce("host", empty).alias("host"), F.coalesce("path", empty).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
