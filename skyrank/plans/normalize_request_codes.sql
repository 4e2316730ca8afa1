-- normalize_request_codes: result rows, for DuckDB over the input tables.
SELECT token, upper(token) AS code, upper(token) IN (SELECT Origin FROM airport_codes) AS known
FROM (
  SELECT DISTINCT unnest([string_split(line, ' ')[2], string_split(line, ' ')[3]]) AS token
  FROM route_requests WHERE line IS NOT NULL AND len(string_split(line, ' ')) >= 3
)
