-- recommendation_changes: result rows, for DuckDB over the input tables.
WITH versions AS (
  SELECT 'old' AS version, kind, AirlineId, intercept, coefficients FROM models
  UNION ALL SELECT 'new', kind, AirlineId, intercept, coefficients FROM retrained
),
answers AS (
  SELECT r.request_id, a.version, a.AirlineId,
    CASE WHEN p.AirlineId IS NULL THEN 100.0 ELSE a.intercept + a.coefficients[1] * r.epoch_seconds::DOUBLE
      + a.coefficients[2] * a.AirlineId::DOUBLE + a.coefficients[3] * r.OriginId::DOUBLE
      + a.coefficients[4] * r.DestId::DOUBLE END AS amount
  FROM resolved r CROSS JOIN versions a
  LEFT JOIN versions p ON p.version = a.version AND p.kind = 'probability' AND p.AirlineId = a.AirlineId
  WHERE r.status = 'ok' AND a.kind = 'amount' AND a.AirlineId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.request_id, a.version ORDER BY amount, a.AirlineId) = 1
)
SELECT o.AirlineId AS old_best, n.AirlineId AS new_best, count(*) AS requests,
  avg(o.amount) AS old_amount, avg(n.amount) AS new_amount
FROM answers o JOIN answers n ON n.request_id = o.request_id AND n.version = 'new'
WHERE o.version = 'old' GROUP BY 1, 2
