-- parse_requests: result rows, for DuckDB over the input tables.
SELECT request_id, travel_day, origin, dest,
  epoch_seconds, parsed FROM parsed
