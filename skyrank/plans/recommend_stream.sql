-- recommend_stream: result rows, for DuckDB over the input tables.
SELECT r.request_id, r.rank, r.PredictedDelayAmount, r.AirlineId, r.AirlineChanceOfDelay,
  k.Reporting_Airline, n.AirlineName, r.status
FROM ranked r LEFT JOIN carrier_codes k ON k.id = r.AirlineId LEFT JOIN carrier_names n ON n.AirlineId = r.AirlineId
WHERE r.rank <= 20
