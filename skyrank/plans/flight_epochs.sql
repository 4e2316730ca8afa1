-- flight_epochs: result rows, for DuckDB over the input tables.
SELECT FlightDate_text AS FlightDate, FlightDate AS flight_day,
  epoch(timezone('America/Denver', FlightDate::TIMESTAMP))::BIGINT AS epoch_seconds
FROM (SELECT DISTINCT FlightDate_text, FlightDate FROM typed_flights)
