"""URL filtering by explicit rules and by the reputation of hosts.

Where no rule speaks, a host is judged by the labelled outcomes of its pages.
Few hosts have many labels, so rates are shrunk through beta-binomial priors:
a public suffix towards all pages, a registered domain towards its suffix, a
host towards its domain. How strongly follows from how much the rates of a
level differ (empirical Bayes). A url is blocked if the posterior of its host
lies above the tolerated rate with near certainty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Endings under which domains are registered one label further down.
SECOND_LEVEL = r"(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def host_levels(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host; both the host itself if it has one label."""
    bare = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    suffix = F.regexp_extract(bare, rf"(?:^|\.)({SECOND_LEVEL}|[^.]+)$", 1)
    domain = F.regexp_extract(bare, rf"([^.]+\.(?:{SECOND_LEVEL}|[^.]+))$", 1)
    return F.when(domain == "", bare).otherwise(domain), suffix


def _shrunk(level: DataFrame, n: str, bad: str, prior: str) -> DataFrame:
    """``level`` with the strength of its prior, by the method of moments, and its posterior mean ``rate``.

    The strength is what makes a beta-binomial as spread out as the observed
    rates; it stays between 2 and 1,000 observations.
    """
    spread = level.filter(F.col(n) > 0).agg(
        F.sum(n).cast("double").alias("all_n"), F.count("*").alias("groups"),
        F.sum(F.col(n) * (F.col(bad) / F.col(n) - F.col(prior)) ** 2).alias("between"),
        F.sum(F.col(n) * F.col(prior) * (1 - F.col(prior))).alias("within"))
    # Each group adds its binomial variance; what exceeds it is real difference.
    noise = F.col("within") / F.col("all_n") * F.col("groups")
    excess = F.greatest(F.col("between") - noise, F.lit(0.0)) / F.greatest(F.col("within"), F.lit(1e-9))
    strength = spread.select(F.coalesce(F.least(F.greatest(1 / F.greatest(excess, F.lit(1e-9)) - 1, F.lit(2.0)), F.lit(1000.0)), F.lit(1000.0)).alias("strength"))
    rate = (F.coalesce(bad, F.lit(0)) + F.col("strength") * F.col(prior)) / (F.coalesce(n, F.lit(0)) + F.col("strength"))
    return level.crossJoin(F.broadcast(strength)).withColumn("rate", rate)


def host_reputation(outcomes: DataFrame, certainty: float = 1.645) -> DataFrame:
    """``host, labelled, rate, low, high`` for every host of ``outcomes``.

    ``outcomes`` has a ``host`` per page and ``bad``, true, false or null where
    the page has no label. ``rate`` is the posterior mean, ``low`` and ``high``
    its bounds at ``certainty`` standard deviations. Pages are counted per host
    before anything else, so a host with very many pages is one row.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("k"))
    domain, suffix = host_levels(F.col("host"))
    hosts = hosts.select("host", "n", "k", domain.alias("domain"), suffix.alias("suffix"))
    everything = hosts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("overall"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).crossJoin(F.broadcast(everything))
    suffixes = _shrunk(suffixes, "n", "k", "overall").select("suffix", F.col("rate").alias("suffix_rate"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).join(suffixes, "suffix")
    domains = _shrunk(domains, "n", "k", "suffix_rate").select("domain", "suffix", F.col("rate").alias("domain_rate"))
    hosts = _shrunk(hosts.join(domains, ["domain", "suffix"]), "n", "k", "domain_rate")
    spread = F.lit(certainty) * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("strength") + 1))
    return hosts.select("host", F.col("n").alias("labelled"), "rate", F.greatest(F.col("rate") - spread, F.lit(0.0)).alias("low"), F.least(F.col("rate") + spread, F.lit(1.0)).alias("high"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], tolerated: float = 0.5) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, bad_rate``.

    Of the rules that fit, the one with the longest host and path decides, the
    first of equals; ``rule`` is its host and path, else null. Otherwise a page
    is blocked if the lower posterior bound of its host's bad rate exceeds
    ``tolerated``. ``outcomes`` has ``page_id`` and ``bad``; a page may have
    none or several. Null urls and urls without ``://`` have an empty host and
    path and are judged together as one host.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = outcomes.select("page_id", F.col("bad").cast("boolean").alias("bad")).filter("page_id is not null and bad is not null")
    hosts = host_reputation(rows.join(labels, "page_id", "left").select("host", "bad"))
    judged = rows.join(hosts, "host")
    ordered = sorted(rules, key=lambda r: -len(r.name))
    none = F.lit(None).cast("string")
    pick = lambda value: F.coalesce(*[F.when(_fits(r, F.col("host"), F.col("path")), F.lit(value(r))) for r in ordered], none)
    by_host = F.when(F.col("low") > tolerated, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", pick(lambda r: r.name).alias("rule"), F.coalesce(pick(lambda r: r.verdict), by_host).alias("verdict"), F.col("rate").alias("bad_rate"))
