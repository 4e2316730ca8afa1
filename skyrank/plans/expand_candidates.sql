-- expand_candidates: result rows, for DuckDB over the input tables.
SELECT request_id, AirlineId, is_baseline FROM scored
