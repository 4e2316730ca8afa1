-- penalty_search: result rows, for DuckDB over the input tables.
WITH errors AS (
  SELECT m.kind, m.AirlineId, m.penalty, count(*) AS validation_rows,
    sqrt(avg(power(m.intercept + m.coefficients[1] * f.FlightDate::DOUBLE + m.coefficients[2] * f.AirlineId::DOUBLE
      + m.coefficients[3] * f.OriginId::DOUBLE + m.coefficients[4] * f.DestId::DOUBLE
      - CASE m.kind WHEN 'amount' THEN f.AirlineDelay::DOUBLE WHEN 'probability' THEN f.isDelayed
          ELSE f.NonAirlineDelay::DOUBLE END, 2))) AS rmse
  FROM kept f JOIN all_fits m ON m.kind = 'pooled' OR m.AirlineId = f.AirlineId
  WHERE m.family = 'before 2016' AND f.FlightDate >= 1451631600 AND f.FlightDate < 1483254000
  GROUP BY 1, 2, 3
),
compared AS (
  SELECT *, rmse <= min(rmse) OVER (PARTITION BY kind, AirlineId) * (1 + 1e-7) AS good FROM errors
)
SELECT kind, AirlineId, penalty, validation_rows, rmse,
  penalty = max(CASE WHEN good THEN penalty END) OVER (PARTITION BY kind, AirlineId) AS best
FROM compared
