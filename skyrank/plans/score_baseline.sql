-- score_baseline: result rows, for DuckDB over the input tables.
SELECT request_id, AirlineId, amount_score AS PredictedDelayAmount, probability_score AS AirlineChanceOfDelay
FROM scored WHERE request_status = 'ok' AND is_baseline
