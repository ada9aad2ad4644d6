SELECT r.hits, v.visitors, r.bytes, r.avg_ms FROM (
  SELECT CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
         CAST(CASE WHEN coalesce(sum(hits), 0) = 0 THEN 0 ELSE trunc(sum(duration) / sum(hits)) END AS BIGINT) AS avg_ms
  FROM hourly_requests WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted') r,
 (SELECT count(DISTINCT ip_hash) AS visitors FROM hourly_visitors WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted') v
