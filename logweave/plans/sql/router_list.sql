SELECT DISTINCT router FROM hourly_requests WHERE router <> '' ORDER BY router
