SELECT bucket, hits, CAST(hits AS DOUBLE) / sum(hits) OVER () * 100 AS pct FROM (
  SELECT bucket, CAST(sum(hits) AS BIGINT) AS hits FROM hourly_latency
  WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' AND bucket IN ('0-10ms', '10-50ms', '50-100ms', '100-500ms', '500-1000ms', '1000+ms') GROUP BY bucket
) ORDER BY list_position(['0-10ms', '10-50ms', '50-100ms', '100-500ms', '500-1000ms', '1000+ms'], bucket)
