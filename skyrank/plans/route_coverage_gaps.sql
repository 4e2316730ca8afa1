-- route_coverage_gaps: result rows, for DuckDB over the input tables.
SELECT r.origin, r.dest, count(*) AS requests
FROM resolved r
WHERE r.status = 'ok'
  AND NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE k.FlightDate >= 1483254000 AND k.Origin = r.origin AND k.Dest = r.dest
  )
GROUP BY 1, 2
