-- delay_totals: result rows, for DuckDB over the input tables.
SELECT FlightDate_text AS FlightDate, Reporting_Airline, source_file,
  c_carrier AS CarrierDelay, c_weather AS WeatherDelay, c_nas AS NASDelay, c_security AS SecurityDelay,
  c_late AS LateAircraftDelay, AirlineDelay, NonAirlineDelay, isDelayed
FROM measured
