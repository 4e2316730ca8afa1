-- recommendation_backtest: result rows, for DuckDB over the input tables.
WITH flown AS (
  SELECT f.FlightDate, f.Origin, f.Dest, f.AirlineId, avg(f.AirlineDelay::DOUBLE) AS outcome,
    min(CASE WHEN p.AirlineId IS NULL THEN 100.0 ELSE a.intercept + a.coefficients[1] * f.FlightDate::DOUBLE
      + a.coefficients[2] * f.AirlineId::DOUBLE + a.coefficients[3] * f.OriginId::DOUBLE
      + a.coefficients[4] * f.DestId::DOUBLE END) AS prediction
  FROM supplied_features f
  JOIN models a ON a.kind = 'amount' AND a.AirlineId = f.AirlineId
  LEFT JOIN models p ON p.kind = 'probability' AND p.AirlineId = f.AirlineId
  WHERE f.FlightDate >= 1483254000
  GROUP BY 1, 2, 3, 4
),
choices AS (
  SELECT FlightDate, first(outcome ORDER BY prediction, AirlineId) AS pick, min(outcome) AS best, avg(outcome) AS average
  FROM flown GROUP BY FlightDate, Origin, Dest HAVING count(*) >= 2
)
SELECT date_trunc('month', timezone('America/Denver', to_timestamp(FlightDate)))::DATE AS month, count(*) AS choices,
  count(*) FILTER (WHERE pick <= best) AS best_picks, avg(pick) AS pick_delay, avg(best) AS best_delay,
  avg(average) AS average_delay
FROM choices GROUP BY 1
