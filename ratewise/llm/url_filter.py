"""Decide by address which web pages to keep: explicit rules first, the host's reputation otherwise.

A host is judged by its labelled pages. Few of them say little, so a host's share of bad pages is drawn
towards that of its registered domain, a domain's towards that of its public suffix, and a suffix's
towards that of all pages. How strongly is read off the data: the more alike the members of a group
are, the more the group's share weighs (a beta prior fitted by the method of moments). A host is blocked
only if its share is above the limit almost certainly. Everything here is Spark SQL functions.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels before a two-letter country code that belong to the public suffix, as in co.uk.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]

# Site rules, each a host and the beginning of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Pages that a group's share weighs as at most and at least, however alike or unlike its members are.
MOST_WEIGHT, LEAST_WEIGHT = 1000.0, 1.0

# Tasks that the pages of one host are spread over.
SALTS = 32


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: the host or one above it, and the beginning of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        inside = (host == site) | host.endswith("." + site)
        found = F.when(inside & path.startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def with_domains(hosts: DataFrame) -> DataFrame:
    """Hosts with ``domain`` (as registered) and ``suffix``; a numeric address is its own domain."""
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    labels = F.split(name, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(SECOND_LEVEL)
    size = F.when(country, 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    numeric = name.rlike(r"^[0-9.]+$")
    return (hosts.withColumn("domain", F.when(numeric, name).otherwise(last(size + 1)))
            .withColumn("suffix", F.when(numeric, F.lit("")).otherwise(last(size))))


def _weight(groups: DataFrame) -> float:
    """How many pages the share of a parent, ``prior``, weighs for the groups in it.

    The groups' shares scatter around the parent's more than chance explains; the surplus is the
    correlation of pages within a group, and a beta prior of this weight has the same correlation.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    scatter = F.pow(F.col("bad") - F.col("n") * F.col("prior"), F.lit(2)) / F.col("n")
    seen, expected, slope = groups.where(F.col("n") > 0).agg(
        F.sum(scatter), F.sum(chance), F.sum(chance * (F.col("n") - 1))).first()
    alike = (seen - expected) / slope if slope else 0.0
    # Rounded, so that the order of the sums does not show.
    return round(min(MOST_WEIGHT, max(LEAST_WEIGHT, 1 / alike - 1)) if alike > 0 else MOST_WEIGHT, 6)


def _shrink(groups: DataFrame) -> tuple[DataFrame, float]:
    """Groups with ``share``, their own share of bad pages drawn towards ``prior``."""
    weight = _weight(groups)
    share = (weight * F.col("prior") + F.col("bad")) / (weight + F.col("n"))
    return groups.withColumn("share", share), weight


def host_reputation(pages: DataFrame, sure: float = 0.95) -> DataFrame:
    """``(host, n, bad, share, low)`` for every host of ``pages``, which has ``host`` and ``bad``.

    ``bad`` is true, false or null (not labelled). ``share`` is the expected share of bad pages and
    ``low`` the bound it exceeds with probability ``sure`` (normal approximation). A host without
    labels has the share of its domain.
    """
    hosts = with_domains(pages.groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad"))).checkpoint()

    def total(groups: DataFrame, *by: str) -> DataFrame:
        return groups.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    domains = total(hosts, "suffix", "domain").checkpoint()
    suffixes = total(domains, "suffix").checkpoint()
    n, bad = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    suffixes, _ = _shrink(suffixes.withColumn("prior", F.lit((bad + 1) / (n + 2))))
    domains, _ = _shrink(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts, weight = _shrink(hosts.join(
        domains.select("suffix", "domain", F.col("share").alias("prior")), ["suffix", "domain"]))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (weight + F.col("n") + 1))
    return hosts.select("host", "n", "bad", "share",
                        (F.col("share") - NormalDist().inv_cdf(sure) * spread).alias("low"))


def judge_urls(pages: DataFrame, bad: Column, rules: dict[str, str] | None = None, limit: float = 0.5,
               sure: float = 0.95, url: str = "url", key: str = "page_id") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``bad`` tells labelled pages that should go (true) from good ones (false); null is no label. The
    longest matching rule decides; without one, a host is blocked if its share of bad pages exceeds
    ``limit`` with probability ``sure``. Null urls and those without ``://`` have an empty host and
    path, and are judged together like one host. Repeated rows stay and count each time. Columns of
    these four names are replaced, all others pass through; no rows give no rows.
    """
    rules = RULES if rules is None else rules
    added = ("host", "path", "rule", "verdict")
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in added])
    address = F.col(f"`{url}`").cast("string")
    judged = pages.select(row.alias("_page"), F.xxhash64(F.col(f"`{key}`")).alias("_key"),
                          url_host(address).alias("host"), url_path(address).alias("path"))
    known = host_reputation(pages.select(url_host(address).alias("host"), bad.alias("bad")), sure)
    # Every blocked host is there once for each salt, so that the pages of a large host are spread.
    blocked = known.where(F.col("low") > limit).select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"), F.lit(True).alias("_bad"))
    met = judged.withColumn("_salt", F.pmod("_key", F.lit(SALTS)).cast("int")).join(
        blocked, ["host", "_salt"], "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules \
        else F.lit(None)
    return (met.withColumn("rule", rule)
            .select("_page.*", "host", "path", "rule", F.coalesce(
                verdict, F.when(F.col("_bad"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict")))
