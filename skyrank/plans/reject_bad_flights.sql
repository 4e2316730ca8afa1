-- reject_bad_flights: result rows, for DuckDB over the input tables.
SELECT FlightDate_text AS FlightDate, Reporting_Airline, Origin, Dest, ArrDelayMinutes_text AS ArrDelayMinutes,
  CarrierDelay_text AS CarrierDelay, WeatherDelay_text AS WeatherDelay, NASDelay_text AS NASDelay,
  SecurityDelay_text AS SecurityDelay, LateAircraftDelay_text AS LateAircraftDelay, Cancelled_text AS Cancelled,
  CancellationCode, source_file
FROM typed_flights WHERE FlightDate IS NULL
