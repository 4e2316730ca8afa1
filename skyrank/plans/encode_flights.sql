-- encode_flights: result rows, for DuckDB over the input tables.
SELECT m.FlightDate, m.Reporting_Airline, c.id AS AirlineId, m.Origin, o.id AS OriginId, m.Dest, d.id AS DestId
FROM typed_flights m
JOIN carrier_dict c ON m.Reporting_Airline = c.Reporting_Airline
JOIN airport_dict o ON m.Origin = o.Origin
JOIN airport_dict d ON m.Dest = d.Origin
