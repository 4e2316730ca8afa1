-- stored_model_holdout_error: result rows, for DuckDB over the input tables.
SELECT kind, AirlineId, count(*) AS n, avg(abs(prediction - label)) AS mae,
  sqrt(avg((prediction - label) * (prediction - label))) AS rmse, avg(prediction - label) AS bias
FROM (
  SELECT m.kind, CASE WHEN m.kind = 'pooled' THEN NULL ELSE f.AirlineId END AS AirlineId,
    CASE m.kind WHEN 'amount' THEN f.AirlineDelay::DOUBLE WHEN 'probability' THEN f.isDelayed ELSE f.NonAirlineDelay::DOUBLE END AS label,
    m.intercept + m.coefficients[1] * f.FlightDate::DOUBLE + m.coefficients[2] * f.AirlineId::DOUBLE
      + m.coefficients[3] * f.OriginId::DOUBLE + m.coefficients[4] * f.DestId::DOUBLE AS prediction
  FROM supplied_features f
  JOIN models m ON (m.kind = 'pooled') OR (m.kind IN ('amount', 'probability') AND m.AirlineId = f.AirlineId)
  WHERE f.FlightDate >= 1483254000 AND f.Reporting_Airline NOT IN ('US', 'FL', 'YX', 'OH', 'G4')
) GROUP BY 1, 2
