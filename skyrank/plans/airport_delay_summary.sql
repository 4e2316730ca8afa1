-- airport_delay_summary: result rows, for DuckDB over the input tables.
SELECT Origin, count(*) AS departures, count(DISTINCT Dest) AS destinations, avg(isDelayed) AS delay_rate,
  avg(NonAirlineDelay::DOUBLE) AS avg_non_airline_delay,
  count(*)::DOUBLE / (SELECT count(*) FROM features) AS share_of_flights
FROM features GROUP BY 1
