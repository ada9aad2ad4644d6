SELECT CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
  CAST(CASE WHEN coalesce(sum(hits), 0) = 0 THEN 0 ELSE trunc(sum(duration) / sum(hits)) END AS BIGINT) AS avg_ms,
  CAST(coalesce(min(trunc(duration / hits)), 0) AS BIGINT) AS min_ms,
  CAST(coalesce(max(trunc(duration / hits)), 0) AS BIGINT) AS max_ms
FROM (
  SELECT sum(hits) AS hits, sum(bytes) AS bytes, sum(duration) AS duration FROM hourly_requests
  WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' GROUP BY hour, router, path, method, status
)
