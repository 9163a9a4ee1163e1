WITH flows AS (FROM @final_sessions)
FROM @hosts_by_address
