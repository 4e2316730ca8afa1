-- one_stop_connections: result rows, for DuckDB over the input tables.
SELECT r.origin, r.dest, a.Dest AS via, count(*) AS connections, count(*) FILTER (missed) AS missed,
  count(*) FILTER (missed) / count(*) AS missed_share, any_value(coalesce(d.flights, 0)) AS direct_flights
FROM (SELECT DISTINCT origin, dest FROM resolved WHERE status = 'ok' AND origin <> dest) r
JOIN timed_legs a ON a.Origin = r.origin AND a.Dest <> r.origin AND a.Dest <> r.dest
JOIN timed_legs b ON b.Origin = a.Dest AND b.Dest = r.dest AND b.leaves BETWEEN a.due + 45 AND a.due + 240,
  LATERAL (SELECT a.failed OR b.failed OR a.due + a.arrival_delay > b.leaves + b.departure_delay AS missed)
LEFT JOIN (SELECT Origin AS o, Dest AS d, count(*) AS flights FROM timed_legs GROUP BY ALL) d ON d.o = r.origin AND d.d = r.dest
GROUP BY ALL
