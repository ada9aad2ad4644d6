SELECT m AS mobile_hits, d AS desktop_hits,
  CASE WHEN m + d > 0 THEN CAST(m AS DOUBLE) / (m + d) * 100 ELSE 0.0 END AS mobile_pct,
  CASE WHEN m + d > 0 THEN CAST(d AS DOUBLE) / (m + d) * 100 ELSE 0.0 END AS desktop_pct
FROM (SELECT CAST(coalesce(sum(CASE WHEN os IN ('iOS', 'Android') THEN hits END), 0) AS BIGINT) AS m,
             CAST(coalesce(sum(CASE WHEN os IN ('Windows', 'macOS', 'Linux', 'ChromeOS') THEN hits END), 0) AS BIGINT) AS d
      FROM hourly_systems WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted')
