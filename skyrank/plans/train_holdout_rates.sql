-- train_holdout_rates: result rows, for DuckDB over the input tables.
SELECT AirlineId, any_value(Reporting_Airline) AS Reporting_Airline,
  count(*) FILTER (WHERE FlightDate < 1483254000) AS train_flights,
  count(*) FILTER (WHERE FlightDate >= 1483254000) AS holdout_flights,
  avg(isDelayed) FILTER (WHERE FlightDate < 1483254000) AS train_rate,
  avg(isDelayed) FILTER (WHERE FlightDate >= 1483254000) AS holdout_rate,
  avg(AirlineDelay::DOUBLE) FILTER (WHERE FlightDate < 1483254000) AS train_avg_delay,
  avg(AirlineDelay::DOUBLE) FILTER (WHERE FlightDate >= 1483254000) AS holdout_avg_delay
FROM kept GROUP BY 1
