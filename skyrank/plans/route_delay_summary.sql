-- route_delay_summary: result rows, for DuckDB over the input tables.
SELECT Origin, Dest, count(*) AS flights, count(DISTINCT AirlineId) AS carriers, avg(isDelayed) AS delay_rate,
  avg(AirlineDelay::DOUBLE) AS avg_airline_delay, avg(NonAirlineDelay::DOUBLE) AS avg_non_airline_delay
FROM features GROUP BY 1, 2
