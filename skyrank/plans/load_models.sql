-- load_models: result rows, for DuckDB over the input tables.
SELECT m.kind, m.AirlineId, m.n, m.intercept, m.feature_names, m.coefficients, m.feature_means,
  CASE
    WHEN m.kind IS NULL OR m.kind NOT IN ('amount', 'probability', 'pooled')
      OR (m.kind = 'pooled' AND m.AirlineId IS NOT NULL) OR (m.kind <> 'pooled' AND m.AirlineId IS NULL) THEN 'bad_kind'
    WHEN NOT coalesce(m.feature_names = ['FlightDate', 'AirlineId', 'OriginId', 'DestId'], false)
      OR NOT coalesce(len(m.coefficients) = 4 AND list_count(m.coefficients) = 4, false)
      OR NOT coalesce(len(m.feature_means) = 4 AND list_count(m.feature_means) = 4, false) THEN 'bad_shape'
    WHEN m.AirlineId IS NOT NULL AND m.AirlineId NOT IN (SELECT id FROM carrier_codes) THEN 'unknown_carrier'
    WHEN count(*) OVER (PARTITION BY m.kind, m.AirlineId) > 1 THEN 'duplicate'
  END AS problem
FROM stored_models m
