-- attach_carrier_names: result rows, for DuckDB over the input tables.
SELECT c.AirlineId, k.Reporting_Airline, n.AirlineName FROM candidates c
LEFT JOIN carrier_codes k ON k.id = c.AirlineId LEFT JOIN carrier_names n ON n.AirlineId = c.AirlineId
