"""logweave: web access-log analytics as Spark DataFrame jobs.

Raw Traefik and Apache/Nginx access-log lines become typed requests, get
labelled (bot, browser, operating system, country, pseudonymous visitor) and
are folded into eight hourly rollups. Reports over those rollups (traffic,
content, status codes, audience, latency, security) are lazy DataFrames.

Sub-packages:

- ``functions``: column expressions (line patterns, label rules, hashing,
  URL hosts, IP addresses, UTC time arithmetic).
- ``sources``: readers for log tables, plain and gzipped log files, and
  rotated log generations.
- ``operators``: parsing, classification, geolocation and the rollups.
- ``plans``: the reports built on the rollups.
- ``store``: the rollup store (versioned Parquet tables, idempotent batch
  writes, merge, compaction, retention, backfill).
- ``streaming``: Structured Streaming ingest into the store.
- ``jobs``: one ready-to-run job per report or maintenance task, each taking
  a Spark session and a folder of input tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
