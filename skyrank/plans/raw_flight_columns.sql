-- raw_flight_columns: result rows, for DuckDB over the input tables.
SELECT FlightDate, Reporting_Airline, Origin, Dest, ArrDelayMinutes, CarrierDelay, WeatherDelay, NASDelay,
  SecurityDelay, LateAircraftDelay, Cancelled, CancellationCode FROM flight_records
