SELECT r.day, r.hits, coalesce(v.visitors, 0) AS visitors FROM
 (SELECT CAST(timezone('UTC', hour) AS DATE) AS day, CAST(sum(hits) AS BIGINT) AS hits FROM hourly_requests WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' GROUP BY 1) r
 LEFT JOIN (SELECT CAST(timezone('UTC', hour) AS DATE) AS day, count(DISTINCT ip_hash) AS visitors FROM hourly_visitors WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' GROUP BY 1) v
 ON r.day = v.day ORDER BY r.day
