-- delay_cause_breakdown: result rows, for DuckDB over the input tables.
SELECT Reporting_Airline, cause, minutes,
  CASE WHEN total <> 0 THEN minutes / total END AS share
FROM (
  SELECT Reporting_Airline, carrier, weather, nas, security, late_aircraft,
    carrier + weather + nas + security + late_aircraft AS total
  FROM (
    SELECT Reporting_Airline, sum(c_carrier::DOUBLE) AS carrier, sum(c_weather::DOUBLE) AS weather, sum(c_nas::DOUBLE) AS nas,
      sum(c_security::DOUBLE) AS security, sum(c_late::DOUBLE) AS late_aircraft
    FROM measured WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL GROUP BY 1
  )
) UNPIVOT (minutes FOR cause IN (carrier, weather, nas, security, late_aircraft))
