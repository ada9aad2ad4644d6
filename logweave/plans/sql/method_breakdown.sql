SELECT method, hits, CAST(hits AS DOUBLE) / sum(hits) OVER () * 100 AS pct FROM (
  SELECT method, CAST(sum(hits) AS BIGINT) AS hits FROM hourly_requests WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' GROUP BY method
) ORDER BY hits DESC, method
