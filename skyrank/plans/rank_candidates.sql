-- rank_candidates: result rows, for DuckDB over the input tables.
SELECT request_id, rank, AirlineId, PredictedDelayAmount, AirlineChanceOfDelay, status FROM ranked
