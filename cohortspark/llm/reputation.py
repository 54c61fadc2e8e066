"""Judge URLs by explicit rules first and by the reputation of their host otherwise.

A host with few labelled pages says little about itself, so its share of bad pages is shrunk towards
that of its registered domain, which is shrunk towards its suffix, and that towards all pages. How
strongly is estimated from the spread between the groups of each level. A host without labelled pages
has the share that its domain, suffix or all pages suggest. A host is blocked only if even the lower
bound of its bad share is above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Second-level names under which country domains register sites, as in example.co.uk.
SHARED_NAMES = ("ac", "co", "com", "edu", "gov", "net", "org")


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty for a null url or one without ://."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def suffix_of(host: Column) -> Column:
    return F.substring_index(_bare(host), ".", -1)


def domain_of(host: Column) -> Column:
    """The registered domain: the last two names, or three under a shared name of a country."""
    bare = _bare(host)
    shared = bare.rlike(rf"\.({'|'.join(SHARED_NAMES)})\.[a-z]{{2}}$")
    return F.when(shared, F.substring_index(bare, ".", -3)).otherwise(F.substring_index(bare, ".", -2))


def _bare(host: Column) -> Column:
    return F.regexp_replace(host, r"^.*@|:\d*$", "")


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (name, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """How many pages the prior of a level weighs, by the method of moments: groups that differ no more
    than chance allows get a strong prior, groups far apart a weak one."""
    share = F.col("bad") / F.col("n")
    row = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("squares"), F.count("*").alias("groups"),
                     F.sum(F.col("n") * (share - F.col("prior")) ** 2).alias("spread"),
                     F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("chance")).first()
    if not row["n"] or row["groups"] < 2 or not row["chance"]:
        return 1.0
    # Expected: spread = chance * (groups / n + rho * (1 - groups / n)), rho being 1 / (1 + strength).
    free = 1 - row["groups"] / row["n"]
    rho = (row["spread"] / row["chance"] - row["groups"] / row["n"]) / free if free > 0 else 0.0
    return 1 / min(max(rho, 1e-3), 0.5) - 1


def host_reputation(outcomes: DataFrame, z: float = 1.645, others: DataFrame | None = None) -> DataFrame:
    """Posterior share of bad pages per host, from rows (host, bad: 0 or 1). Rows with a null are left
    out. Hosts that only `others` has (a column host) get n = 0 and the nearest prior: their domain's, else their
    suffix's, else that of all pages. Returns host, n, bad, mean and the one-sided lower and upper bounds
    `z` deviations away."""
    hosts = (outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
             .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    prior = F.lit(((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1))

    def shrunk(level: DataFrame, strength: float) -> Column:
        return (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)

    def doubt(strength: float, n: Column = F.lit(0)) -> Column:
        return 1 / (n + strength + 1)

    suffixes = suffixes.withColumn("prior", prior)
    by_suffix = _strength(suffixes)
    suffixes = suffixes.select("suffix", shrunk(suffixes, by_suffix).alias("prior"), doubt(by_suffix, F.col("n")).alias("doubt"))
    domains = domains.join(suffixes.drop("doubt"), "suffix")
    by_domain = _strength(domains)
    domains = domains.select("domain", shrunk(domains, by_domain).alias("prior"), doubt(by_domain, F.col("n")).alias("doubt"))
    labelled = hosts.select("host")
    hosts = hosts.join(domains.drop("doubt"), "domain")
    strength = _strength(hosts)
    hosts = hosts.select("host", "n", "bad", "prior", doubt(strength, F.col("n")).alias("doubt"))
    if others is not None:
        # Nothing of their own narrows down how far these hosts, or their whole domain, are from the prior.
        wider = suffixes.select("suffix", F.col("prior").alias("wider"), F.col("doubt").alias("wider_doubt"))
        new = (others.select("host").where("host <> ''").distinct().join(labelled, "host", "left_anti")
               .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})
               .join(domains, "domain", "left").join(wider, "suffix", "left"))
        above = F.coalesce("doubt", doubt(by_domain) + F.coalesce("wider_doubt", doubt(by_suffix)))
        hosts = hosts.unionByName(new.select("host", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("bad"),
                                             F.coalesce("prior", "wider", prior).alias("prior"), (doubt(strength) + above).alias("doubt")))
    mean = shrunk(hosts, strength)
    deviation = F.sqrt(mean * (1 - mean) * F.col("doubt"))
    return hosts.select("host", "n", "bad", mean.alias("mean"), F.greatest(F.lit(0.0), mean - z * deviation).alias("lower"),
                        F.least(F.lit(1.0), mean + z * deviation).alias("upper"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), url: str = "url",
          worst: float = 0.5) -> DataFrame:
    """Add host, path, rule and verdict to every page. A rule's verdict stands; without one, a page is
    blocked if the lower bound of its host's bad share is above `worst`, and allowed otherwise, also
    when the url is null or malformed."""
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = judged.withColumn("__rule", rule_for(F.col("host"), F.col("path"), rules))
    bad = host_reputation(outcomes, others=judged).where(F.col("lower") > worst).select("host", F.lit(True).alias("__bad"))
    return judged.join(bad, "host", "left").select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
        F.col("__rule.name").alias("rule"),
        F.coalesce("__rule.verdict", F.when(F.col("__bad"), "block").otherwise("allow")).alias("verdict"))
