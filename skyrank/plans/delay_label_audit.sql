-- delay_label_audit: result rows, for DuckDB over the input tables.
SELECT Reporting_Airline, count(*) AS rows,
  count(*) FILTER (WHERE isDelayed = 1.0) AS flagged,
  count(*) FILTER (WHERE NOT isnan(ArrDelayMinutes) AND ArrDelayMinutes >= 15) AS late15,
  count(*) FILTER (WHERE isDelayed = 1.0 AND (ArrDelayMinutes IS NULL OR ArrDelayMinutes < 15)) AS flagged_not_late,
  count(*) FILTER (WHERE NOT isnan(ArrDelayMinutes) AND ArrDelayMinutes >= 15 AND isDelayed = 0.0) AS late_not_flagged,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
  count(*) FILTER (WHERE
       (CarrierDelay_text IS NOT NULL AND (CarrierDelay IS NULL OR isnan(CarrierDelay))) OR coalesce(NOT isnan(CarrierDelay) AND CarrierDelay < 0, false)
    OR (WeatherDelay_text IS NOT NULL AND (WeatherDelay IS NULL OR isnan(WeatherDelay))) OR coalesce(NOT isnan(WeatherDelay) AND WeatherDelay < 0, false)
    OR (NASDelay_text IS NOT NULL AND (NASDelay IS NULL OR isnan(NASDelay))) OR coalesce(NOT isnan(NASDelay) AND NASDelay < 0, false)
    OR (SecurityDelay_text IS NOT NULL AND (SecurityDelay IS NULL OR isnan(SecurityDelay))) OR coalesce(NOT isnan(SecurityDelay) AND SecurityDelay < 0, false)
    OR (LateAircraftDelay_text IS NOT NULL AND (LateAircraftDelay IS NULL OR isnan(LateAircraftDelay))) OR coalesce(NOT isnan(LateAircraftDelay) AND LateAircraftDelay < 0, false)
  ) AS bad_cause
FROM measured GROUP BY 1
