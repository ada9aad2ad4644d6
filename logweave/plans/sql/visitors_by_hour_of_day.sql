SELECT CAST(hour(timezone('UTC', hour)) AS INTEGER) AS hour_of_day, count(DISTINCT ip_hash) AS visitors FROM hourly_visitors WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' GROUP BY 1 ORDER BY 1
