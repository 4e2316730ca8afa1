-- resolve_request_airports: result rows, for DuckDB over the input tables.
SELECT request_id, OriginId, DestId, status FROM resolved
