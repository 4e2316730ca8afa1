-- airport_code_suggestions: result rows, for DuckDB over the input tables.
SELECT code, s.suggestion, requests, s.popularity,
  CASE WHEN s.suggestion IS NOT NULL THEN (row_number() OVER (PARTITION BY code ORDER BY s.popularity DESC, s.suggestion))::INTEGER END AS rank
FROM (
  SELECT code, count(DISTINCT request_id) AS requests
  FROM (SELECT request_id, unnest([origin, dest]) AS code FROM resolved WHERE status = 'unknown_airport')
  WHERE code NOT IN (SELECT Origin FROM airport_codes)
  GROUP BY code
)
LEFT JOIN (
  SELECT c.code AS typed, a.Origin AS suggestion,
    (SELECT count(*) FROM resolved r WHERE r.status = 'ok' AND a.Origin IN (r.origin, r.dest)) AS popularity
  FROM (SELECT DISTINCT unnest([origin, dest]) AS code FROM resolved WHERE status = 'unknown_airport') c
  JOIN (SELECT DISTINCT Origin FROM airport_codes) a ON abs(length(c.code) - length(a.Origin)) <= 1
  WHERE CASE WHEN length(c.code) = length(a.Origin)
      THEN len(list_filter(range(1, length(c.code) + 1), lambda i: substr(c.code, i, 1) <> substr(a.Origin, i, 1))) = 1
    WHEN length(c.code) > length(a.Origin)
      THEN list_contains(list_transform(range(1, length(c.code) + 1), lambda i: left(c.code, i - 1) || substr(c.code, i + 1)), a.Origin)
    ELSE list_contains(list_transform(range(1, length(a.Origin) + 1), lambda i: left(a.Origin, i - 1) || substr(a.Origin, i + 1)), c.code) END
) s ON s.typed = code
