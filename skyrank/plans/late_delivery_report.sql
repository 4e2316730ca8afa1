-- late_delivery_report: result rows, for DuckDB over the input tables.
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE lag > 0) AS late_rows,
  CASE WHEN max(lag) IS NOT NULL THEN greatest(max(lag), 0) END::INTEGER AS max_lag_months,
  count(*) FILTER (WHERE FlightDate IS NULL) AS unreadable_dates
FROM (
  SELECT source_file, FlightDate,
    regexp_extract(source_file, 'ontime_([0-9]{4})_([0-9]{2})[.]csv', 1)::INTEGER * 12
      + regexp_extract(source_file, 'ontime_([0-9]{4})_([0-9]{2})[.]csv', 2)::INTEGER
      - (year(FlightDate) * 12 + month(FlightDate)) AS lag
  FROM typed_flights
) GROUP BY 1
