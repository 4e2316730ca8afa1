-- monthly_delay_trend: result rows, for DuckDB over the input tables.
SELECT Reporting_Airline, date_trunc('month', FlightDate)::DATE AS month, count(*) AS flights,
  avg(isDelayed) AS delay_rate,
  avg(CASE WHEN NOT isnan(ArrDelayMinutes) THEN ArrDelayMinutes::DOUBLE END) AS avg_arrival_delay
FROM measured WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL
GROUP BY 1, 2
