SELECT CAST(timezone('UTC', hour) AS DATE) AS day, CAST(sum(bytes) AS BIGINT) AS bytes FROM hourly_requests WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' GROUP BY 1 ORDER BY 1
