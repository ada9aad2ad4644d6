"""Small per-request expressions: visitor hashes, referrer hosts, latency
buckets, status classes and threat categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of a URL: optional scheme, then '//', optional user info up to the
# last '@' of the authority, then the host up to '/', '?' or '#'. Port,
# brackets and case are kept.
REFERRER_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)"

# Latency buckets: (label, inclusive upper bound in ms); the last is open.
LATENCY_BUCKETS = (
    ("0-10ms", 10),
    ("10-50ms", 50),
    ("50-100ms", 100),
    ("100-500ms", 500),
    ("500-1000ms", 1000),
    ("1000+ms", None),
)
BUCKET_ORDER = tuple(label for label, _ in LATENCY_BUCKETS)

# Value reported for a percentile that falls in each bucket.
BUCKET_REPRESENTATIVE_MS = {
    "0-10ms": 5,
    "10-50ms": 30,
    "50-100ms": 75,
    "100-500ms": 300,
    "500-1000ms": 750,
    "1000+ms": 2000,
}

# Threat categories of probed paths: (label, substrings), compared ignoring
# ASCII case; the first match wins, else 'Other'.
THREAT_RULES = (
    ("WordPress", ("wp-", "wordpress", "xmlrpc")),
    ("Environment", (".env", ".git", ".aws", "config")),
    ("Admin Panels", ("admin", "manager", "cpanel")),
    ("Scripts", (".php", ".asp", ".cgi")),
)

STATUS_CLASSES = ("2xx", "3xx", "4xx", "5xx")


def ip_hash(ip: Column, salt: str) -> Column:
    """First 16 hex digits of SHA-256 over the UTF-8 bytes of salt then ip."""
    return F.substring(F.sha2(F.concat(F.lit(salt), ip), 256), 1, 16)


def referrer_host(referer: Column) -> Column:
    """The referring host, or '' when the referer has none."""
    return F.regexp_extract(referer, REFERRER_HOST_PATTERN, 1)


def latency_bucket(duration_ms: Column) -> Column:
    chain = None
    for label, upper in LATENCY_BUCKETS:
        if upper is None:
            return chain.otherwise(F.lit(label))
        cond = duration_ms <= upper
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    raise AssertionError("the last bucket is open")


def bucket_rank(bucket: Column) -> Column:
    """1-based position of a bucket label in fastest-first order, 0 if unknown."""
    return F.array_position(F.array(*[F.lit(b) for b in BUCKET_ORDER]), bucket)


def bucket_representative(rank: Column) -> Column:
    """Representative ms of the bucket at a 1-based rank."""
    values = F.array(*[F.lit(BUCKET_REPRESENTATIVE_MS[b]).cast("bigint") for b in BUCKET_ORDER])
    return F.element_at(values, rank.cast("int"))


def status_class(status: Column) -> Column:
    return (
        F.when(status.between(200, 299), F.lit("2xx"))
        .when(status.between(300, 399), F.lit("3xx"))
        .when(status.between(400, 499), F.lit("4xx"))
        .when(status.between(500, 599), F.lit("5xx"))
        .otherwise(F.lit("other"))
    )


def page_of(path: Column) -> Column:
    """The path without its query string."""
    return F.substring_index(path, "?", 1)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def threat_category(path: Column) -> Column:
    p = ascii_lower(path)
    chain = None
    for label, needles in THREAT_RULES:
        cond = F.lit(False)
        for n in needles:
            cond = cond | p.contains(n)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit("Other"))
