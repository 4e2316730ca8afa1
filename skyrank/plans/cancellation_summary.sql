-- cancellation_summary: result rows, for DuckDB over the input tables.
SELECT Reporting_Airline, year, CancellationCode, cancelled,
  cancelled::DOUBLE / sum(rows_in) OVER (PARTITION BY Reporting_Airline, year) AS rate
FROM (
  SELECT Reporting_Airline, year(FlightDate)::INTEGER AS year, CancellationCode,
    count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) AS rows_in
  FROM typed_flights WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL GROUP BY 1, 2, 3
) QUALIFY cancelled > 0
