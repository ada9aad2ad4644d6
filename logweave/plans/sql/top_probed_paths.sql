SELECT path, hits, avg_ms FROM (
  SELECT path, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(bytes) AS BIGINT) AS bytes,
         CAST(CASE WHEN sum(hits) = 0 THEN 0 ELSE trunc(sum(duration) / sum(hits)) END AS BIGINT) AS avg_ms
  FROM hourly_requests WHERE router = 'unrouted' GROUP BY path 
) ORDER BY hits DESC, path LIMIT 10
