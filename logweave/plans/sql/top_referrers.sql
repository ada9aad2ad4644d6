SELECT referrer, CAST(sum(hits) AS BIGINT) AS hits FROM hourly_referrers
WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' AND router <> 'unrouted' GROUP BY referrer ORDER BY hits DESC, referrer LIMIT 10
