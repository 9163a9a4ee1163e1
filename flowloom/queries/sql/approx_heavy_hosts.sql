WITH flows AS (SELECT *, count(*) OVER () AS total_flows FROM @clean_flows)
SELECT CASE WHEN sent THEN 'src' ELSE 'dst' END AS side, ip, count(*) AS approx_flows, total_flows
FROM @ends GROUP BY sent, ip, total_flows HAVING 200 * count(*) >= total_flows
