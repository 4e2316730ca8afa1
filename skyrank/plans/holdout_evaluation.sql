-- holdout_evaluation: result rows, for DuckDB over the input tables.
SELECT kind, AirlineId, count(*) AS n, avg(abs(prediction - label)) AS mae,
  sqrt(avg((prediction - label) * (prediction - label))) AS rmse, avg(label) AS mean_label, avg(prediction) AS mean_prediction
FROM (
  SELECT m.kind, m.AirlineId,
    CASE m.kind WHEN 'amount' THEN f.AirlineDelay::DOUBLE WHEN 'probability' THEN f.isDelayed ELSE f.NonAirlineDelay::DOUBLE END AS label,
    m.intercept + m.coefficients[1] * f.FlightDate::DOUBLE + m.coefficients[2] * f.AirlineId::DOUBLE
      + m.coefficients[3] * f.OriginId::DOUBLE + m.coefficients[4] * f.DestId::DOUBLE AS prediction
  FROM kept f JOIN fitted m ON m.kind = 'pooled' OR m.AirlineId = f.AirlineId
  WHERE f.FlightDate >= 1483254000 AND m.kind <> 'cancellation'
) GROUP BY 1, 2
