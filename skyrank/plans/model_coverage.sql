-- model_coverage: result rows, for DuckDB over the input tables.
SELECT c.Reporting_Airline, c.id,
  EXISTS (SELECT 1 FROM stored_models m WHERE m.kind = 'amount' AND m.AirlineId = c.id) AS has_amount,
  EXISTS (SELECT 1 FROM stored_models m WHERE m.kind = 'probability' AND m.AirlineId = c.id) AS has_probability,
  EXISTS (SELECT 1 FROM carrier_names n WHERE n.AirlineId = c.id) AS has_name,
  c.Reporting_Airline IN ('US', 'FL', 'YX', 'OH', 'G4') AS excluded
FROM carrier_codes c
