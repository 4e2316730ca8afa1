-- carrier_delay_summary: result rows, for DuckDB over the input tables.
SELECT Reporting_Airline, year(FlightDate)::INTEGER AS year, count(*) AS flights,
  count(*) FILTER (WHERE isDelayed = 1.0) AS delayed,
  (count(*) FILTER (WHERE isDelayed = 1.0))::DOUBLE / count(*) AS delay_rate,
  avg(AirlineDelay::DOUBLE) AS avg_airline_delay, avg(NonAirlineDelay::DOUBLE) AS avg_non_airline_delay,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled
FROM measured WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL
GROUP BY 1, 2
