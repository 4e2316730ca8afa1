-- score_amount: result rows, for DuckDB over the input tables.
SELECT request_id, AirlineId, amount_score AS PredictedDelayAmount FROM scored
WHERE request_status = 'ok' AND NOT is_baseline AND amount_score IS NOT NULL
