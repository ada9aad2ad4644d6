SELECT category, is_bot, hits,
  CAST(sum(CASE WHEN NOT is_bot THEN hits ELSE 0 END) OVER () AS BIGINT) AS human_hits,
  CAST(sum(CASE WHEN is_bot THEN hits ELSE 0 END) OVER () AS BIGINT) AS bot_hits
FROM (SELECT category, (lower(category) LIKE '%bot%' OR lower(category) LIKE '%crawl%' OR lower(category) LIKE '%spider%' OR lower(category) = 'scraper') AS is_bot, CAST(sum(hits) AS BIGINT) AS hits FROM hourly_agents WHERE hour BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-20 23:00:00+00' GROUP BY category)
ORDER BY hits DESC, category
