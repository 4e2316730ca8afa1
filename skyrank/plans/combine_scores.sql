-- combine_scores: result rows, for DuckDB over the input tables.
SELECT request_id, AirlineId, PredictedDelayAmount, AirlineChanceOfDelay, status FROM scored
