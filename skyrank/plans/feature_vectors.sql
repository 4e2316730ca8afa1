-- feature_vectors: result rows, for DuckDB over the input tables.
SELECT [FlightDate::DOUBLE, AirlineId::DOUBLE, OriginId::DOUBLE, DestId::DOUBLE] AS features,
  AirlineDelay, NonAirlineDelay, isDelayed FROM features
