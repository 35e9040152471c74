"""URL filter from the reputation of hosts, shrunk towards their domains.

Labelled pages give each host a share of bad pages. Hosts with few labels say
little by themselves, so the share is estimated in three beta-binomial steps:
a suffix (``com``) is shrunk towards all pages, a registered domain towards its
suffix, and a host towards its domain. The prior of a level counts as many
pages as fit the spread between the units of that level (method of moments).
A page is blocked when even the lower bound of its host's bad share is above
the limit. Hosts without labels take the estimate of their domain, its suffix,
or all pages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.plans.workspace import run_dir, written

#: Under most country codes, names are registered below one of these labels, as in ``co.uk``.
COUNTRY_SUFFIX = r"^(ac|co|com|ed|edu|gob|gouv|gov|go|ltd|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}$"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(ascii_lower, F.lit("")), F.coalesce(path, F.lit(""))


def read_suffixes(spark: SparkSession, path: str) -> list[str]:
    """Rules of a public suffix list file: one per line, ``//`` starts a comment.

    Such a list has some ten thousand rules. International names must be in the
    form in which the URLs have them.
    """
    lines = spark.read.text(path).select(F.substring_index(F.trim("value"), " ", 1).alias("rule"))
    return [r["rule"] for r in lines.where("rule <> '' AND NOT startswith(rule, '//')").distinct().collect()]


def domain_levels(host: Column, suffixes: Iterable[str] = ()) -> tuple[Column, Column]:
    """Public suffix and registered domain of a host name.

    ``suffixes`` are rules of a public suffix list: ``github.io``, ``*.ck`` for every
    name below ``ck``, ``!www.ck`` for an exception. The longest that fits wins. Besides
    them, ``COUNTRY_SUFFIX`` and single last labels are suffixes.
    """
    rules = set(suffixes)
    exceptions = [r[1:] for r in rules if r.startswith("!")]
    below = [r[2:] for r in rules if r.startswith("*.")]
    plain = [r for r in rules if r[:1] not in "!*"]

    def public(tail: Column) -> Column:
        fits = tail.rlike(COUNTRY_SUFFIX) | ~tail.contains(".")
        if plain:
            fits |= tail.isin(plain)
        if below:
            fits |= F.regexp_replace(tail, r"^[^.]*\.", "").isin(below) & tail.contains(".")
        return fits & ~tail.isin(exceptions) if exceptions else fits

    labels = F.split(host, r"\.")
    tails = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    at = F.array_position(F.transform(tails, public), True).cast("int")  # the longest is first
    return F.element_at(tails, at), F.element_at(tails, F.greatest(at - 1, F.lit(1)))


def _shrunk(units: DataFrame, level: str, parents: DataFrame, parent: str) -> DataFrame:
    """``(level, a, b)``: posterior of each unit under the prior of its parent's share."""
    joined = units.join(parents, parent)
    mean = F.col("a") / (F.col("a") + F.col("b"))
    expected = mean * (1 - mean)
    # Spread of the units' shares beyond what binomial sampling gives.
    fit = joined.agg(
        F.sum("pages").alias("n"),
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - mean, 2)).alias("seen"),
        F.sum(expected).alias("noise"),
        F.sum(F.col("pages") * expected).alias("most"),
    )
    between = F.greatest((F.col("seen") - F.col("noise")) / F.col("most"), F.lit(0.001))
    strength = fit.select(F.coalesce(F.least(1 / between - 1, F.lit(1000.0)), F.lit(1.0)).alias("strength"))
    strength = strength.select(F.greatest("strength", F.lit(1.0)).alias("strength"))
    return joined.join(F.broadcast(strength)).select(  # one row
        level,
        (F.col("bad") + F.col("strength") * mean).alias("a"),
        (F.col("pages") - F.col("bad") + F.col("strength") * (1 - mean)).alias("b"),
    )


def host_reputation(labelled: DataFrame, suffixes: Iterable[str] = ()) -> dict[str, DataFrame]:
    """Beta posteriors ``(level, a, b)`` by ``host``, ``domain`` and ``suffix``, and overall (``all``).

    ``labelled`` has ``url`` and ``bad`` (true, false or null; null rows say nothing).
    """
    host, _ = host_and_path(F.col("url"))
    suffix, domain = domain_levels(F.col("host"), suffixes)
    counts = (
        labelled.where("bad is not null").select(host.alias("host"), F.col("bad").cast("int").alias("bad"))
        .groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("pages"))
        .withColumns({"suffix": suffix, "domain": domain, "all": F.lit("")})
    )
    counts = written(counts, run_dir(labelled.sparkSession, "host-labels"))  # every level below reads it

    def total(*by: str) -> DataFrame:
        return counts.groupBy(*by).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))

    overall = counts.groupBy().agg(
        F.lit("").alias("all"),
        (F.coalesce(F.sum("bad"), F.lit(0)) + 1.0).alias("a"),
        (F.coalesce(F.sum("pages") - F.sum("bad"), F.lit(0)) + 1.0).alias("b"),
    )
    suffixes = _shrunk(total("all", "suffix"), "suffix", overall, "all")
    domains = _shrunk(total("suffix", "domain"), "domain", suffixes, "suffix")
    hosts = _shrunk(counts, "host", domains, "domain")
    return {"host": hosts, "domain": domains, "suffix": suffixes, "all": overall}


def judge_hosts(hosts: DataFrame, labelled: DataFrame, suffixes: Iterable[str] = (), limit: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """``(host, bad_share, bad_share_low, verdict)`` for every different ``host`` of ``hosts``.

    ``bad_share_low`` lies ``deviations`` posterior standard deviations below
    the mean; a host is blocked when it exceeds ``limit``.
    """
    suffix, domain = domain_levels(F.col("host"), suffixes)
    out = hosts.select(F.coalesce("host", F.lit("")).alias("host")).distinct().withColumns({"suffix": suffix, "domain": domain, "all": F.lit("")})
    levels = host_reputation(labelled, suffixes)
    for level, known in levels.items():
        out = out.join(known.select(level, F.struct("a", "b").alias(f"by_{level}")), level, "left")
    best = F.coalesce(*[F.col(f"by_{level}") for level in levels])
    a, b = best["a"], best["b"]
    mean = a / (a + b)
    low = mean - deviations * F.sqrt(mean * (1 - mean) / (a + b + 1))
    return out.select("host", mean.alias("bad_share"), low.alias("bad_share_low")).withColumn(
        "verdict", F.when(F.col("bad_share_low") > limit, "block").otherwise("allow")
    )


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null where none fits.

    A rule ``host/path`` fits that host and its subdomains where the page's
    path starts with the rule's.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, what in sorted(rules.items(), key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, what).otherwise(verdict)
    return found, verdict


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], suffixes: Iterable[str] = ()) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share)`` for every row of ``pages``.

    Rules decide first, the reputation of the host decides the rest. Null or
    malformed URLs have an empty host and path; repeated rows are judged alike.
    ``suffixes`` are the rules of a public suffix list (``read_suffixes``).
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    known = judge_hosts(judged, labelled, suffixes).select("host", "bad_share", F.col("verdict").alias("by_host"))
    return judged.join(known, "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, "by_host").alias("verdict"), "bad_share"
    )
