-- encode_with_supplied_dictionaries: result rows, for DuckDB over the input tables.
SELECT FlightDate, Reporting_Airline, AirlineId, Origin, OriginId, Dest, DestId, AirlineDelay, NonAirlineDelay, isDelayed FROM supplied_features
