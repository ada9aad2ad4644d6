WITH s AS (
  SELECT hour, router, 0 AS src, hits FROM hourly_requests
  UNION ALL SELECT hour, router, 1, hits FROM hourly_agents
  UNION ALL SELECT hour, router, 2, hits FROM hourly_browsers
  UNION ALL SELECT hour, router, 3, hits FROM hourly_systems
  UNION ALL SELECT hour, router, 4, hits FROM hourly_latency
), t AS (
  SELECT hour, router,
    CAST(coalesce(sum(CASE WHEN src = 0 THEN hits END), 0) AS BIGINT) AS requests_hits,
    CAST(coalesce(sum(CASE WHEN src = 1 THEN hits END), 0) AS BIGINT) AS agents_hits,
    CAST(coalesce(sum(CASE WHEN src = 2 THEN hits END), 0) AS BIGINT) AS browsers_hits,
    CAST(coalesce(sum(CASE WHEN src = 3 THEN hits END), 0) AS BIGINT) AS systems_hits,
    CAST(coalesce(sum(CASE WHEN src = 4 THEN hits END), 0) AS BIGINT) AS latency_hits
  FROM s GROUP BY hour, router
)
SELECT * FROM t WHERE NOT (requests_hits = agents_hits AND requests_hits = browsers_hits
  AND requests_hits = systems_hits AND requests_hits = latency_hits) ORDER BY hour, router
