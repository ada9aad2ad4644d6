SELECT path, hits, avg_ms, bytes FROM (
  SELECT path, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(bytes) AS BIGINT) AS bytes,
         CAST(CASE WHEN sum(hits) = 0 THEN 0 ELSE trunc(sum(duration) / sum(hits)) END AS BIGINT) AS avg_ms
  FROM hourly_requests WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND status BETWEEN 500 AND 599 GROUP BY path 
) ORDER BY hits DESC, path LIMIT 10
