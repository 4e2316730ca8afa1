-- popular_routes: result rows, for DuckDB over the input tables.
SELECT row_number() OVER (ORDER BY requests DESC, origin, dest)::INTEGER AS rank, origin, dest, requests
FROM (SELECT origin, dest, count(*) AS requests FROM resolved WHERE status = 'ok' GROUP BY 1, 2)
ORDER BY requests DESC, origin, dest LIMIT 20
