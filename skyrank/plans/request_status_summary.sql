-- request_status_summary: result rows, for DuckDB over the input tables.
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS day, status, count(*) AS requests,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late
FROM resolved GROUP BY 1, 2
