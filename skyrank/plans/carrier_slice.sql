-- carrier_slice: result rows, for DuckDB over the input tables.
SELECT AirlineDelay::DOUBLE AS label,
  [FlightDate::DOUBLE, AirlineId::DOUBLE, OriginId::DOUBLE, DestId::DOUBLE] AS features
FROM kept WHERE FlightDate < 1483254000 AND AirlineId = (SELECT id FROM carrier_dict WHERE Reporting_Airline = 'AS')
